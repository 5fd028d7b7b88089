"""Incremental upkeep for late-arriving events.

The user dimension is an aggregation whose parts all merge: the earliest
event time (min), per-value counts of platform and country (sums, from which
the most frequent value follows) and the earliest registration row holding
each attribute (min over the row order).  ``UserState`` keeps those parts per
player, so late rows are merged into a stored state instead of rebuilding it
from the whole log, and only players with late rows are touched.

Each state records ``covered_until``: every row received before that instant
is in it.  A merge applies only rows received at or after it and moves it
forward, so merging the same late rows twice changes nothing.

The daily dashboard is refreshed by rewriting only the dates late rows can
change; other dates keep their stored rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.scope import DEFAULT_SCOPE, Scope
from playtally.plans import activity
from playtally.plans.common import SEG, in_scope_rows, name_is, typed, windowed_rows
from playtally.functions.timefns import hour_start, month_start, week_start
from playtally.plans.users import other_if_blank

REGISTRATION_FIELDS = {"utm_campaign": "utm_campaign", "ab_jockers": "no_jokers", "app_version": "app_version"}
COUNTED_FIELDS = ("platform", "country")


@dataclass
class UserState:
    """Mergeable per-player parts of the user dimension."""

    firsts: DataFrame  # user_id, install_time, first_<field> structs of (event_time, event_id, value)
    counts: DataFrame  # user_id, field, value, n
    covered_until: dt.datetime


def _first_struct(value: str) -> Column:
    v = F.col(value)
    cond = name_is("registered") if value == "app_version" else name_is("registered") & v.isNotNull()
    return F.min(F.when(cond, F.struct(F.col("event_time").alias("t"), F.col("event_id").alias("id"), v.alias("v"))))


def _parts(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    firsts = rows.groupBy("user_id").agg(
        F.min("event_time").alias("install_time"),
        *[_first_struct(src).alias(f"first_{out}") for out, src in REGISTRATION_FIELDS.items()],
    )
    counts = (
        rows.select(
            "user_id",
            F.explode(
                F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in COUNTED_FIELDS])
            ).alias("kv"),
        )
        .filter(F.col("kv.value").isNotNull())
        .groupBy("user_id", F.col("kv.field").alias("field"), F.col("kv.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return firsts, counts


def build_user_state(
    events: DataFrame, received_before: dt.datetime, scope: Scope = DEFAULT_SCOPE
) -> UserState:
    """State from the in-scope rows received before ``received_before``."""
    rows = in_scope_rows(events, scope).filter(F.col("received_time") < F.lit(received_before))
    firsts, counts = _parts(rows)
    return UserState(firsts, counts, received_before)


def merge_user_state(
    state: UserState, events: DataFrame, received_before: dt.datetime, scope: Scope = DEFAULT_SCOPE
) -> UserState:
    """Merge rows received in [covered_until, received_before) into the state.

    Players without such rows keep their stored parts untouched; touched
    players get the union of stored and late parts re-reduced.
    """
    if received_before <= state.covered_until:
        return state
    late = in_scope_rows(events, scope).filter(
        (F.col("received_time") >= F.lit(state.covered_until))
        & (F.col("received_time") < F.lit(received_before))
    )
    late_firsts, late_counts = _parts(late)
    touched = late_firsts.select("user_id")

    firsts = (
        state.firsts.join(touched, "user_id", "left_semi")
        .unionByName(late_firsts)
        .groupBy("user_id")
        .agg(
            F.min("install_time").alias("install_time"),
            *[F.min(f"first_{out}").alias(f"first_{out}") for out in REGISTRATION_FIELDS],
        )
        .unionByName(state.firsts.join(touched, "user_id", "left_anti"))
    )
    counts = (
        state.counts.join(touched, "user_id", "left_semi")
        .unionByName(late_counts)
        .groupBy("user_id", "field", "value")
        .agg(F.sum("n").alias("n"))
        .unionByName(state.counts.join(touched, "user_id", "left_anti"))
    )
    return UserState(firsts, counts, received_before)


def user_data_from_state(state: UserState) -> DataFrame:
    """The user dimension the state describes (same rows as ``user_data``)."""
    top = (
        state.counts.groupBy("user_id", "field")
        .agg(F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("value"))
        .groupBy("user_id")
        .pivot("field", list(COUNTED_FIELDS))
        .agg(F.first("value"))
    )
    f = state.firsts.join(top, "user_id", "left")
    return f.select(
        "user_id",
        "install_time",
        other_if_blank(F.col("platform")).alias("platform"),
        other_if_blank(F.col("country")).alias("country"),
        other_if_blank(F.col("first_utm_campaign.v")).alias("utm_campaign"),
        other_if_blank(F.col("first_ab_jockers.v")).alias("ab_jockers"),
        F.coalesce(F.col("first_app_version.v"), F.lit("")).alias("app_version"),
    )


def changed_users(old: DataFrame, new: DataFrame) -> DataFrame:
    """Players whose user-dimension row differs (added, removed or changed)."""
    cols = [c for c in new.columns if c != "user_id"]
    o = old.select("user_id", F.struct(*cols).alias("o"))
    n = new.select("user_id", F.struct(*cols).alias("n"))
    return (
        o.join(n, "user_id", "full")
        .filter(~F.col("o").eqNullSafe(F.col("n")))
        .select("user_id")
    )


def affected_dates(
    events: DataFrame,
    old_users: DataFrame,
    new_users: DataFrame,
    received_from: dt.datetime,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Dates of the daily dashboard that late rows can change.

    The dates of the late rows themselves; every active date and the old and
    new install dates of players whose user-dimension row changed (their rows
    move between segments); and the install date of players with late rows,
    whose installer login flag may have changed.  At most one row per
    calendar date of the reporting window.
    """
    rows = windowed_rows(events, scope)
    late = rows.filter(F.col("received_time") >= F.lit(received_from))
    moved = changed_users(old_users, new_users)
    dates = [
        late.select(F.to_date("event_time").alias("date")),
        rows.join(moved, "user_id", "left_semi").select(F.to_date("event_time").alias("date")),
        old_users.join(moved, "user_id", "left_semi").select(F.to_date("install_time").alias("date")),
        new_users.join(moved, "user_id", "left_semi").select(F.to_date("install_time").alias("date")),
        new_users.join(late.select("user_id"), "user_id", "left_semi").select(
            F.to_date("install_time").alias("date")
        ),
    ]
    out = dates[0]
    for d in dates[1:]:
        out = out.unionByName(d)
    return out.distinct()


def refresh_dau_dates(
    stored: DataFrame,
    events: DataFrame,
    new_users: DataFrame,
    dates: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Stored daily rows outside ``dates`` plus rows rebuilt for ``dates``.

    ``dates`` holds at most one row per day of the reporting window, a size
    fixed by the calendar, so it is broadcast to both sides.
    """
    d = F.broadcast(dates)
    ev = typed(events)
    rebuilt = activity.dau_dashboard(
        ev.join(d, F.to_date(ev["event_time"]) == d["date"], "left_semi"), new_users, scope
    )
    # Installs and logins of rebuilt dates come from all rows, not just those dates.
    full_installs = activity.install_groups(ev, new_users, scope)
    rebuilt = rebuilt.drop("installs", "logins").join(full_installs, ["date", *SEG], "left").select(
        *activity.DAU_COLUMNS[:-2],
        F.coalesce("installs", F.lit(0)).cast("bigint").alias("installs"),
        F.coalesce("logins", F.lit(0)).cast("bigint").alias("logins"),
    )
    kept = stored.join(d, "date", "left_anti")
    return kept.select(*activity.DAU_COLUMNS).unionByName(rebuilt.select(*activity.DAU_COLUMNS))


# Incremental refresh of every dashboard.
#
# Each dashboard row is a sum of per-player contributions (a distinct-player
# count adds one per player), or belongs to one player.  When late rows
# arrive, only players with late rows or a changed user-dimension row
# ("affected players") change their contributions: the refresh subtracts
# what they contributed before (old rows, old dimension), adds what they
# contribute now (all rows, new dimension), and keeps everyone else's share
# of the stored tables as it is.


@dataclass(frozen=True)
class MartShape:
    keys: tuple[str, ...]
    measures: tuple[str, ...]
    exists: str  # a row exists while this measure is positive
    per_player: bool = False  # rows belong to one player (keyed by user_id)


MART_SHAPES = {
    "dau_dashboard": MartShape(
        ("date", *SEG), ("dau", "paying_users", "payments", "total_revenue", "total_events", "installs", "logins"), "dau"
    ),
    "mau_dashboard": MartShape(("month_start", "platform", "country", "app_version", "utm_campaign"), ("mau",), "mau"),
    "wau_dashboard": MartShape(("week_start", "platform", "country", "app_version", "utm_campaign"), ("wau",), "wau"),
    "retention_dashboard": MartShape(
        ("install_date", "day", "platform", "country", "app_version", "utm_campaign"), ("retained_users",), "retained_users"
    ),
    "hourly_tech_monitor": MartShape(
        ("time", "platform", "app_version"),
        (
            "active_users", "paying_users", "payments", "total_revenue", "total_events", "login", "battle_start",
            "battle_finish", "heroine_upgrade", "new_video", "new_photo", "battlepass_gain", "payment_started",
            "payment_completed",
        ),
        "active_users",
    ),
    "session_duration": MartShape(("user_id", "session_number"), (), "", per_player=True),
    "tutorial": MartShape(
        ("install_date", "platform", "country", "app_version", "utm_campaign", "step_name", "step"), ("count",), "count"
    ),
    "scene_progression": MartShape(("user_id", "scene_number"), (), "", per_player=True),
    "photo_progression": MartShape(("user_id", "photo_number"), (), "", per_player=True),
    "battles_progression": MartShape(
        ("install_date", "utm_campaign", "platform", "country", "app_version", "battle_number"),
        ("users", "time_to_reach"),
        "users",
    ),
    "heroines_by_battle": MartShape(("utm_campaign", "platform", "country", "app_version", "battle_number", "heroine"), ("users",), "users"),
    "heroines_upgrades": MartShape(("utm_campaign", "platform", "country", "app_version", "final_level", "heroine"), ("upgrades",), "upgrades"),
    "battle_stat": MartShape(
        ("utm_campaign", "platform", "country", "app_version", "battle_number", "result", "leaved"), ("battles",), "battles"
    ),
}


def merge_contributions(stored: DataFrame, old: DataFrame, new: DataFrame, shape: MartShape) -> DataFrame:
    """stored - old + new per key; rows whose existence measure drops to 0 disappear."""
    cols = stored.columns
    types = dict(stored.dtypes)
    neg = old.select(*shape.keys, *[(-F.col(m)).alias(m) for m in shape.measures])
    parts = stored.select(*shape.keys, *shape.measures).unionByName(neg).unionByName(new.select(*shape.keys, *shape.measures))
    merged = parts.groupBy(*shape.keys).agg(*[F.sum(m).cast(types[m]).alias(m) for m in shape.measures])
    return merged.filter(F.col(shape.exists) > 0).select(*[c for c in cols if c in merged.columns])


def dau_contributions(
    activity_events: DataFrame, install_events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """The daily dashboard as separate activity and install contribution rows.

    Activity rows (by date) come from ``activity_events``; install rows (by
    install date, with the installer's login flag) from ``install_events``.
    Summed by key they give the dashboard; a key without activity sums to
    dau 0 and is dropped, as install groups without activity have no row.
    """
    zero = F.lit(0).cast("bigint")
    act = activity._activity_by_segment(
        activity._daily_player_activity(windowed_rows(activity_events, scope)),
        users.filter(scope.version_ok(F.col("app_version"))).select("user_id", *SEG),
    ).select(
        "date", *SEG, "dau", "paying_users", "payments", "total_revenue", "total_events",
        zero.alias("installs"), zero.alias("logins"),
    )
    inst = activity.install_groups(install_events, users, scope).select(
        "date", *SEG, zero.alias("dau"), zero.alias("paying_users"), zero.alias("payments"),
        F.lit(0).cast("decimal(19,4)").alias("total_revenue"), zero.alias("total_events"), "installs", "logins",
    )
    return act.unionByName(inst)


def _time_buckets() -> dict[str, Column]:
    """Dashboards whose per-player contribution splits by a bucket of the row.

    For a player whose user-dimension row did not change, late rows can only
    change the buckets they fall in, so only those buckets are recomputed.
    Buckets are time spans, or for upgrades the (level, heroine) pair, hashed
    so that NULL levels and names still match.
    """
    return {
        "heroines_upgrades": F.xxhash64("final_level", "heroine"),
        "dau_dashboard": F.to_date("event_time"),
        "mau_dashboard": month_start("event_time"),
        "wau_dashboard": week_start("event_time"),
        "hourly_tech_monitor": hour_start("event_time"),
        "tutorial": hour_start("event_time"),
    }


def refresh_incrementally(
    stored: dict[str, DataFrame],
    events: DataFrame,
    old_users: DataFrame,
    new_users: DataFrame,
    received_from: dt.datetime,
    builders,
    keep: Callable[[str, DataFrame], DataFrame],
    scope: Scope = DEFAULT_SCOPE,
) -> dict[str, DataFrame]:
    """Updated dashboards after rows received at or after ``received_from``.

    ``stored`` holds the dashboards built from the rows received before it
    with ``old_users``; ``builders`` maps each name to its plan.  Players
    whose user-dimension row changed are recomputed in full; players with
    only late rows are recomputed in full for the per-player and sequence
    dashboards, and only in the touched time buckets for the others.

    Every dashboard reads the affected players and their rows several times:
    ``keep`` stores a table under a name and returns it as read from there.
    """
    moved, late = F.col("moved"), F.col("received_time") >= F.lit(received_from)
    ev = typed(events)
    changed = changed_users(old_users, new_users).withColumn("moved", F.lit(True))
    late_users = windowed_rows(ev, scope).filter(late).select("user_id").distinct()
    players = keep(
        "_affected_players",
        changed.join(late_users, "user_id", "full").select("user_id", F.coalesce(moved, F.lit(False)).alias("moved")),
    )
    affected = keep("_affected_events", ev.join(players, "user_id"))

    def part(rows: DataFrame, who: Column = F.lit(True)) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        r = rows.filter(who).drop("moved")
        return (
            r.filter(F.col("received_time") < F.lit(received_from)),
            r,
            old_users.join(players.filter(who), "user_id", "left_semi"),
            new_users.join(players.filter(who), "user_id", "left_semi"),
        )

    whole = part(affected)
    buckets = _time_buckets()
    out: dict[str, DataFrame] = {}
    for name, build in builders.items():
        shape = MART_SHAPES[name]
        if shape.per_player or name not in buckets:
            early, rows, old_u, new_u = whole
            new = build(rows, new_u, scope)
            if shape.per_player:
                kept = stored[name].join(players, "user_id", "left_anti")
                out[name] = kept.unionByName(new.select(*stored[name].columns))
                continue
            old = build(early, old_u, scope)
        else:
            bucketed = affected.withColumn("_bk", buckets[name])
            touched = windowed_rows(bucketed, scope).filter(late & ~moved).select("user_id", "_bk").distinct()
            in_touched = bucketed.join(touched, ["user_id", "_bk"], "left_semi").drop("_bk")
            f_early, f_rows, f_old, f_new = part(affected, moved)
            b_early, b_rows, b_old, b_new = part(in_touched, ~moved)
            if name == "dau_dashboard":
                # Installer login flags look at all of a player's login rows, not one bucket.
                a_early, a_rows, _, _ = part(affected.filter(F.col("event_name") == "login"), ~moved)
                old = dau_contributions(f_early, f_early, f_old, scope).unionByName(
                    dau_contributions(b_early, a_early, b_old, scope)
                )
                new = dau_contributions(f_rows, f_rows, f_new, scope).unionByName(
                    dau_contributions(b_rows, a_rows, b_new, scope)
                )
            else:
                old = build(f_early, f_old, scope).unionByName(build(b_early, b_old, scope))
                new = build(f_rows, f_new, scope).unionByName(build(b_rows, b_new, scope))
        out[name] = merge_contributions(stored[name], old, new, shape)
    if "retention_dashboard" in out:
        # cohort_size is a maximum, not a sum: derive it again from the merged rows.
        r = out["retention_dashboard"]
        cohort = Window.partitionBy("install_date", "utm_campaign")
        out["retention_dashboard"] = r.select(
            "install_date", "day", "platform", "country", "app_version", "utm_campaign",
            F.max("retained_users").over(cohort).alias("cohort_size"), "retained_users",
        )
    return out
