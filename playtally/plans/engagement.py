"""Engagement and retention analyses beyond the dashboards: calendar and
unbounded retention, trailing-30-day stickiness, lifetime summaries, new /
returning / reactivated splits, churn, event flow, version adoption, activity
without flagged accounts, the no-jokers A/B readout, tutorial completion,
first-day engagement and hourly volume anomalies.

Plans reduce the log to (player, day) or (player, hour) grain before any join
with the user dimension; windows run over per-player day lists (bounded by
the calendar) or over calendar series, never over raw rows of one player.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.payload import paid_amount, revenue_sum, step_number
from playtally.functions.scope import DEFAULT_SCOPE, Scope
from playtally.functions.timefns import DAY_SECONDS, hour_start, rolling_day, seconds_between
from playtally.operators.sequence import sequence_over
from playtally.plans.common import first_days, in_scope_rows, install_date, name_is, windowed_rows
from playtally.plans.sequences import numbered_sessions

TRANSITION_GAP_SECONDS = 1800
CHURN_SILENCE_DAYS = 14
REACTIVATION_DAYS = 7
ANOMALY_SIGMAS = 3.0
ANOMALY_LOOKBACK_DAYS = 7
TUTORIAL_LAST_STEP = 8


def active_days(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Distinct (player, UTC date) pairs of in-scope rows."""
    return in_scope_rows(events, scope).select("user_id", F.to_date("event_time").alias("date")).distinct()


def calendar_retention(events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Day-1, day-7 and day-30 retention on exact calendar dates per install date and platform."""
    u = users.select("user_id", install_date(), "platform")
    back = (
        active_days(events, scope)
        .join(u.select("user_id", "install_date"), "user_id")
        .withColumn("offset", F.datediff("date", "install_date"))
        .filter(F.col("offset").isin(1, 7, 30))
        .groupBy("user_id")
        .agg(*[F.max((F.col("offset") == d).cast("int")).alias(f"on_d{d}") for d in (1, 7, 30)])
    )
    return (
        u.join(back, "user_id", "left")
        .groupBy("install_date", "platform")
        .agg(
            F.count(F.lit(1)).alias("users"),
            *[F.count_if(F.col(f"on_d{d}") == 1).alias(f"d{d}") for d in (1, 7, 30)],
        )
        .withColumn("d1_rate", F.col("d1") / F.col("users"))
    )


def rolling_retention(events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Players seen again on or after day 1, 7 and 30 of their install date."""
    last = in_scope_rows(events, scope).groupBy("user_id").agg(
        F.to_date(F.max("event_time")).alias("last_date")
    )
    u = users.select("user_id", install_date(), "platform").join(last, "user_id", "left")
    gap = F.datediff("last_date", "install_date")
    return u.groupBy("install_date", "platform").agg(
        F.count(F.lit(1)).alias("users"),
        *[F.count_if(gap >= d).alias(f"back_d{d}") for d in (1, 7, 30)],
    )


def rolling_stickiness(events: DataFrame, scope: Scope = DEFAULT_SCOPE, days: int = 30) -> DataFrame:
    """Daily players against distinct players of the trailing 30 days, every date.

    Each active (player, date) covers the dates up to 29 days later until the
    player's next active date, so every covered date is counted once per
    player; a calendar running sum of +1/-1 marks gives the exact distinct
    trailing count.  Windows run over per-player date lists and over the
    calendar, whose size is bounded by the reporting window.
    """
    act = active_days(events, scope)
    per_player = Window.partitionBy("user_id").orderBy("date")
    cover = act.withColumn("next_date", F.lead("date").over(per_player)).withColumn(
        "cover_end",
        F.least(
            F.date_add("date", days),
            F.coalesce(F.col("next_date"), F.date_add("date", days)),
        ),
    )
    marks = cover.select(F.col("date").alias("d"), F.lit(1).alias("m")).unionByName(
        cover.select(F.col("cover_end").alias("d"), F.lit(-1).alias("m"))
    )
    delta = marks.groupBy("d").agg(F.sum("m").alias("m"))
    dau = act.groupBy(F.col("date").alias("d")).agg(F.count(F.lit(1)).alias("dau"))
    span = act.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("d"))
    cal = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        calendar.join(delta, "d", "left")
        .join(dau, "d", "left")
        .select(
            F.col("d").alias("date"),
            F.coalesce("dau", F.lit(0)).cast("bigint").alias("dau"),
            F.sum(F.coalesce("m", F.lit(0))).over(cal).cast("bigint").alias(f"mau_{days}"),
        )
        .withColumn(
            "stickiness",
            F.when(F.col(f"mau_{days}") > 0, F.col("dau") / F.col(f"mau_{days}")),
        )
    )


def user_lifetime_summary(events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """One row per player: span, active days, sessions, battles, wins, payments, revenue."""
    rows = in_scope_rows(events, scope)
    per_day = rows.groupBy("user_id", F.to_date("event_time").alias("date")).agg(
        F.max("event_time").alias("last_seen"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(name_is("battle_finish")).alias("battles"),
        F.count_if(name_is("battle_finish") & (F.col("result") == "win")).alias("wins"),
        F.count_if(name_is("payment_completed")).alias("payments"),
        F.sum(paid_amount()).alias("revenue"),
    )
    totals = per_day.groupBy("user_id").agg(
        F.max("last_seen").alias("last_seen"),
        F.sum("events").alias("events"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("battles").alias("battles"),
        F.sum("wins").alias("wins"),
        F.sum("payments").alias("payments"),
        revenue_sum(F.col("revenue")).alias("revenue"),
    )
    raw = rows.select("user_id", "event_time", "event_id", "row_hash", "event_name", "app_version")
    sessions = numbered_sessions(raw).groupBy("user_id").agg(F.max("session_number").alias("sessions"))
    return (
        users.select("user_id", F.col("install_time").alias("first_seen"))
        .join(totals, "user_id", "left")
        .join(sessions, "user_id", "left")
        .select(
            "user_id",
            "first_seen",
            "last_seen",
            "events",
            "active_days",
            F.col("sessions").cast("bigint").alias("sessions"),
            "battles",
            "wins",
            "payments",
            "revenue",
        )
    )


def reactivated_users(events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Each day's players split into new, returning (back within 6 days) and reactivated."""
    per_player = Window.partitionBy("user_id").orderBy("date")
    days = active_days(events, scope).withColumn("prev", F.lag("date").over(per_player))
    u = users.select("user_id", install_date(), "platform")
    gap = F.datediff("date", "prev")
    kind = (
        F.when(F.col("date") == F.col("install_date"), "new")
        .when(gap.between(1, REACTIVATION_DAYS - 1), "returning")
        .otherwise("reactivated")
    )
    return (
        days.join(u, "user_id", "left")
        .withColumn("kind", kind)
        .groupBy("date", "platform")
        .agg(
            F.count(F.lit(1)).alias("dau"),
            F.count_if(F.col("kind") == "new").alias("new_users"),
            F.count_if(F.col("kind") == "returning").alias("returning_users"),
            F.count_if(F.col("kind") == "reactivated").alias("reactivated_users"),
        )
    )


def player_lifetimes(events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Each player's last activity, whole days since then at the end of the window, and whole days played."""
    last = in_scope_rows(events, scope).groupBy("user_id").agg(F.max("event_time").alias("last_seen"))
    inactive = F.floor(seconds_between("last_seen", F.lit(scope.end)) / DAY_SECONDS).cast("bigint")
    return users.join(last, "user_id").select(
        "user_id",
        "platform",
        "utm_campaign",
        "last_seen",
        inactive.alias("days_inactive"),
        rolling_day("last_seen", "install_time").alias("lifetime_days"),
    )


def churned_users(events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Players silent for 14 days or more at the end of the reporting window."""
    return player_lifetimes(events, users, scope).filter(F.col("days_inactive") >= CHURN_SILENCE_DAYS)


def player_survival(events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Share of each campaign's players who still play after each day (Kaplan-Meier).

    Players silent for less than 14 days count as playing for as long as they
    were seen and then leave the reckoning, as their last day is not known yet.
    """
    lives = player_lifetimes(events, users, scope)
    ended = lives.groupBy("utm_campaign", F.col("lifetime_days").alias("day")).agg(
        F.count(F.lit(1)).alias("players"), F.count_if(F.col("days_inactive") >= CHURN_SILENCE_DAYS).alias("stopped")
    )
    every = ended.groupBy("utm_campaign").agg(F.max("day").alias("last_day"))
    every = every.select("utm_campaign", F.explode(F.sequence(F.lit(0).cast("bigint"), "last_day")).alias("day"))
    # At most one row per campaign and day of the reporting window.
    days = every.join(ended, ["utm_campaign", "day"], "left").na.fill(0, ["players", "stopped"])
    in_order = Window.partitionBy("utm_campaign").orderBy("day")
    onwards = in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    days = days.withColumn("at_risk", F.sum("players").over(onwards))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    survival = F.product(1 - F.col("stopped") / F.col("at_risk")).over(so_far)
    return days.select("utm_campaign", "day", "at_risk", "stopped", survival.alias("survival"))


def event_transitions(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """How often one event directly follows another within 30 minutes."""
    rows = (
        in_scope_rows(events, scope)
        .select("user_id", "event_time", "event_id", "row_hash", "event_name", "app_version")
        .dropDuplicates()
    )
    seq = sequence_over(
        rows, number=None, carry=F.struct("event_name", "event_time"), lags=1
    ).filter(F.col("prev_1").isNotNull())
    pairs = seq.filter(
        seconds_between(F.col("prev_1.event_time"), "event_time") <= TRANSITION_GAP_SECONDS
    ).select(
        "user_id",
        F.col("prev_1.event_name").alias("from_event"),
        F.col("event_name").alias("to_event"),
    )
    per_user = pairs.groupBy("from_event", "to_event", "user_id").agg(F.count(F.lit(1)).alias("n"))
    out = per_user.groupBy("from_event", "to_event").agg(
        F.sum("n").cast("bigint").alias("transitions"), F.count(F.lit(1)).alias("users")
    )
    leaving = Window.partitionBy("from_event")
    return out.withColumn("share", F.col("transitions") / F.sum("transitions").over(leaving))


def version_adoption(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Daily share of players on each client version, all builds except test traffic."""
    rows = windowed_rows(events, scope).filter(F.col("app_version") != scope.excluded_version)
    pairs = rows.select(F.to_date("event_time").alias("date"), "app_version", "user_id").distinct()
    per_version = pairs.groupBy("date", "app_version").agg(F.count(F.lit(1)).alias("users"))
    per_day = (
        pairs.select("date", "user_id").distinct().groupBy("date").agg(F.count(F.lit(1)).alias("day_users"))
    )
    return per_version.join(per_day, "date").select(
        "date", "app_version", "users", (F.col("users") / F.col("day_users")).alias("share")
    )


def flags_in_force(flags: DataFrame, kinds: tuple[str, ...] = ("bot", "qa_tester")) -> DataFrame:
    return flags.filter(F.col("flag").isin(*kinds)).select("user_id", "flagged_at", "revoked_at").distinct()


def standing_accounts(flags: DataFrame, kinds: tuple[str, ...] = ("bot", "qa_tester")) -> DataFrame:
    """Players who hold one of the flags and never had it revoked, each once."""
    return flags.filter(F.col("flag").isin(*kinds) & F.col("revoked_at").isNull()).select("user_id").distinct()


def dau_excluding_flagged(
    events: DataFrame, users: DataFrame, flags: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Daily players with bot and tester accounts in force that day taken out."""
    days = active_days(events, scope)
    day_start = F.to_timestamp(F.col("date"))
    day_end = F.to_timestamp(F.date_add("date", 1))
    flagged = (
        days.join(flags_in_force(flags), "user_id")
        .filter(
            (F.col("flagged_at") < day_end)
            & (F.col("revoked_at").isNull() | (F.col("revoked_at") > day_start))
        )
        .select("user_id", "date")
        .distinct()
        .withColumn("flagged", F.lit(True))
    )
    return (
        days.join(users.select("user_id", "platform"), "user_id", "left")
        .join(flagged, ["user_id", "date"], "left")
        .groupBy("date", "platform")
        .agg(F.count(F.lit(1)).alias("dau"), F.count_if(F.col("flagged")).alias("flagged_users"))
        .withColumn("clean_dau", F.col("dau") - F.col("flagged_users"))
    )


def player_outcomes(events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Per player: test arm, day-1 and day-7 return (1 or 0), payments, revenue and battles."""
    rows = in_scope_rows(events, scope)
    per_hour = rows.groupBy("user_id", hour_start("event_time").alias("hour")).agg(
        F.count_if(name_is("battle_finish")).alias("battles"),
        F.count_if(name_is("payment_completed")).alias("payments"),
        F.sum(paid_amount()).alias("revenue"),
    )
    u = users.select("user_id", F.col("ab_jockers").alias("arm"), hour_start("install_time").alias("ih"))
    day = rolling_day("hour", "ih")
    per_user = (
        per_hour.join(u.select("user_id", "ih"), "user_id")
        .groupBy("user_id")
        .agg(
            F.max((day == 1).cast("int")).alias("r1"),
            F.max((day == 7).cast("int")).alias("r7"),
            F.sum("payments").alias("payments"),
            F.sum("revenue").alias("revenue"),
            F.sum("battles").alias("battles"),
        )
    )
    return u.join(per_user, "user_id", "left").drop("ih")


def ab_test_readout(events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Size, day-1/day-7 retention, payers, revenue and battles per no-jokers arm."""
    return (
        player_outcomes(events, users, scope)
        .groupBy("arm")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.count_if(F.col("r1") == 1).alias("retained_d1"),
            F.count_if(F.col("r7") == 1).alias("retained_d7"),
            F.count_if(F.col("payments") > 0).alias("payers"),
            revenue_sum(F.col("revenue")).alias("revenue"),
            F.coalesce(F.sum("battles"), F.lit(0)).alias("battle_rows"),
        )
        .select(
            "arm",
            "users",
            "retained_d1",
            "retained_d7",
            "payers",
            "revenue",
            (F.col("revenue").cast("double") / F.col("users")).alias("arpu"),
            (F.col("battle_rows") / F.col("users")).alias("battles_per_user"),
        )
    )


def tutorial_completion(events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Distinct players of each install cohort reaching each tutorial step."""
    steps = (
        in_scope_rows(events, scope)
        .filter(name_is("tutorial"))
        .select("user_id", step_number(F.col("step")).alias("step"))
        .filter(F.col("step").isNotNull())
        .distinct()
    )
    u = users.select("user_id", install_date())
    cohorts = u.groupBy("install_date").agg(F.count(F.lit(1)).alias("cohort_users"))
    return (
        steps.join(u, "user_id")
        .groupBy("install_date", "step")
        .agg(F.count(F.lit(1)).alias("users"))
        .join(cohorts, "install_date")
        .withColumn("share", F.col("users") / F.col("cohort_users"))
    )


def first_day_engagement(events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Events, battles and tutorial completion in each player's first 24 hours."""
    u = users.select("user_id", "install_time", install_date(), "platform")
    rows = in_scope_rows(events, scope).select("user_id", "event_time", "event_name", "step")
    first_day = (
        first_days(rows, u, 1)
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(name_is("battle_finish")).alias("battles"),
            F.max(
                (name_is("tutorial") & (step_number(F.col("step")) == TUTORIAL_LAST_STEP)).cast("int")
            ).alias("done"),
        )
    )
    return (
        u.join(first_day, "user_id", "left")
        .groupBy("install_date", "platform")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.coalesce(F.sum("events"), F.lit(0)).cast("bigint").alias("events_day1"),
            F.coalesce(F.sum("battles"), F.lit(0)).cast("bigint").alias("battles_day1"),
            F.count_if(F.col("done") == 1).alias("tutorial_done"),
        )
        .withColumn("avg_events_day1", F.col("events_day1") / F.col("users"))
    )


def hourly_event_anomalies(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Hours whose volume departs from the same hour on the previous seven days.

    Works on the hourly series (one row per hour of the reporting window),
    whose length is fixed by the calendar, not by the data.
    """
    per_hour = in_scope_rows(events, scope).groupBy(hour_start("event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("events")
    )
    span = per_hour.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    hours = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    series = hours.join(per_hour, "hour", "left").select(
        "hour", F.coalesce("events", F.lit(0)).cast("bigint").alias("events")
    )
    w = Window.orderBy("hour")
    prior = [F.lag("events", 24 * k).over(w) for k in range(1, ANOMALY_LOOKBACK_DAYS + 1)]
    s = series.select("hour", "events", F.array(*prior).alias("prior"))
    s = s.filter(F.forall("prior", lambda x: x.isNotNull()))
    n = float(ANOMALY_LOOKBACK_DAYS)
    mean = F.aggregate("prior", F.lit(0.0), lambda acc, x: acc + x) / n
    s = s.withColumn("baseline", mean)
    var = F.aggregate(
        "prior", F.lit(0.0), lambda acc, x: acc + (x - F.col("baseline")) * (x - F.col("baseline"))
    ) / n
    s = s.withColumn("spread", F.sqrt(var))
    dev = F.col("events") - F.col("baseline")
    flagged = F.when(F.col("spread") > 0, F.abs(dev) > ANOMALY_SIGMAS * F.col("spread")).otherwise(dev != 0)
    return s.filter(flagged).select(
        "hour",
        "events",
        "baseline",
        "spread",
        F.when(F.col("spread") > 0, dev / F.col("spread")).alias("z"),
    )
