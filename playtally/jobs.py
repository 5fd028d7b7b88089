"""Runnable jobs: each takes a Spark session and the folder holding the input
tables (``game_events.parquet`` and friends) and returns a DataFrame.

Dashboard jobs also commit their table to the session's table store (see
``output_root``) and return the stored rows, so a standalone run of one mart
replaces that mart just as the full refresh does.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.payload import with_payload
from playtally.functions.scope import DEFAULT_SCOPE
from playtally.plans import (
    activation,
    activity,
    approximate,
    balance,
    battles,
    breaks,
    cohorts,
    concurrency,
    effects,
    engagement,
    forecasting,
    heroines,
    incremental,
    modeling,
    monetization,
    player_export,
    purchase_paths,
    quality,
    reach,
    receipts,
    sequences,
    snapshots,
    weekly_report,
    winback,
)
from playtally.plans import publish as publish_plan
from playtally.plans import refresh as refresh_plan
from playtally.plans.users import user_data as build_user_data
from playtally.session import checkpoint_root, apply_job_settings
from playtally.sources.event_log import land_events
from playtally.sources.tables import (
    read_account_flags,
    read_app_builds,
    read_arena_matches,
    read_campaign_spend,
    read_game_events,
    read_input,
    read_store_receipts,
    table_path,
)
from playtally.sources.warehouse import TableStore, new_run_id
from playtally.streaming import live
from playtally.streaming.sources import PartialSink, event_stream, run_until_caught_up

TABLES_FOLDER = "playtally_tables"


def output_root(spark: SparkSession, data_dir: str) -> str:
    """Where jobs store the tables derived from ``data_dir``.

    Under the cluster's checkpoint folder when it names one, otherwise under
    the session's warehouse folder; one sub-folder per input folder, so
    stored state built from one log never mixes with another's.
    """
    base = checkpoint_root(spark) or spark.conf.get("spark.sql.warehouse.dir")
    if base.startswith("file:"):
        base = base[len("file:") :]
    source = os.path.abspath(data_dir.rstrip("/"))
    tag = os.path.basename(source) + "-" + hashlib.sha1(source.encode()).hexdigest()[:10]
    return os.path.join(base, TABLES_FOLDER, tag)


def store_for(spark: SparkSession, data_dir: str) -> TableStore:
    """The table store for tables derived from ``data_dir``."""
    return TableStore(spark, output_root(spark, data_dir))


def publish(spark: SparkSession, data_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Commit ``df`` as the new content of table ``name`` and read it back."""
    path = store_for(spark, data_dir).write(name, refresh_plan.sorted_for_storage(name, df), new_run_id())
    return spark.read.parquet(path)


def events_and_users(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The raw event log and the user dimension built from it."""
    apply_job_settings(spark)
    events = read_game_events(spark, data_dir)
    return events, build_user_data(events, DEFAULT_SCOPE)


def landed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lasting typed event log, with files that have come since the last landing."""
    return spark.read.parquet(*land_events(spark, store_for(spark, data_dir), table_path(data_dir, "game_events")))


def _mart(name, build):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        events, users = events_and_users(spark, data_dir)
        return publish(spark, data_dir, name, build(events, users, DEFAULT_SCOPE))

    job.__name__ = name
    job.__doc__ = f"Build and store the {name} table. " + (build.__doc__ or "")
    return job


def user_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the user dimension."""
    apply_job_settings(spark)
    return publish(spark, data_dir, "user_data", build_user_data(read_game_events(spark, data_dir)))


dau_dashboard = _mart("dau_dashboard", activity.dau_dashboard)
mau_dashboard = _mart("mau_dashboard", activity.mau_dashboard)
wau_dashboard = _mart("wau_dashboard", activity.wau_dashboard)
retention_dashboard = _mart("retention_dashboard", cohorts.retention_dashboard)
hourly_tech_monitor = _mart("hourly_tech_monitor", activity.hourly_tech_monitor)
session_duration = _mart("session_duration", sequences.session_duration)
tutorial = _mart("tutorial", cohorts.tutorial)
scene_progression = _mart("scene_progression", sequences.scene_progression)
photo_progression = _mart("photo_progression", sequences.photo_progression)
battles_progression = _mart("battles_progression", sequences.battles_progression)
heroines_by_battle = _mart("heroines_by_battle", battles.heroines_by_battle)
heroines_upgrades = _mart("heroines_upgrades", battles.heroines_upgrades)
battle_stat = _mart("battle_stat", battles.battle_stat)


def sticky_factor_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily and monthly dashboards, then stickiness from the stored pair."""
    events, users = events_and_users(spark, data_dir)
    with ThreadPoolExecutor(max_workers=2) as pool:
        dau_job = pool.submit(publish, spark, data_dir, "dau_dashboard", activity.dau_dashboard(events, users))
        mau_job = pool.submit(publish, spark, data_dir, "mau_dashboard", activity.mau_dashboard(events, users))
        dau, mau = dau_job.result(), mau_job.result()
    return publish(spark, data_dir, "sticky_factor_dashboard", activity.sticky_factor_dashboard(dau, mau))


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly job over the whole log; returns row counts of the fifteen tables."""
    apply_job_settings(spark)
    return refresh_plan.refresh_from_path(spark, table_path(data_dir, "game_events"), store_for(spark, data_dir))


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fifteen tables apart from the live ones, and switch readers over if every check passes."""
    apply_job_settings(spark)
    return publish_plan.publish_marts(spark, landed_events(spark, data_dir), TableStore(spark, output_root(spark, data_dir) + "/releases"))


# Variants of the dashboards (returned, not stored).


def dau_dashboard_event_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily dashboard where each row's own version decides scope."""
    events, users = events_and_users(spark, data_dir)
    return activity.dau_dashboard_event_scope(events, users)


def session_duration_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions under plain 30-minute inactivity gaps."""
    events, users = events_and_users(spark, data_dir)
    return sequences.session_duration_gap(events, users)


def retention_full_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling-day retention with true cohort sizes."""
    events, users = events_and_users(spark, data_dir)
    return cohorts.retention_full_cohort(events, users)


def battle_abandonment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily battles, abandoned battles and abandonment rate."""
    events, users = events_and_users(spark, data_dir)
    return battles.battle_abandonment_daily(events, users)


# Landing and data quality.


def ingest_game_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw log as the typed event table (unreadable payloads kept, marked)."""
    apply_job_settings(spark)
    return publish(spark, data_dir, "typed_events", quality.typed_event_table(read_game_events(spark, data_dir)))


def quarantine_bad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rows failing validation, with their first failing check, to the quarantine table."""
    apply_job_settings(spark)
    return publish(spark, data_dir, "quarantine", quality.quarantine_bad_events(read_game_events(spark, data_dir)))


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log without repeated deliveries."""
    apply_job_settings(spark)
    return publish(spark, data_dir, "deduped_events", quality.dedupe_events(read_game_events(spark, data_dir)))


def scope_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows every dashboard counts."""
    apply_job_settings(spark)
    return quality.scope_events(read_game_events(spark, data_dir))


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily data-quality counts by arrival date."""
    apply_job_settings(spark)
    return quality.event_quality_report(read_game_events(spark, data_dir))


def receipt_current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge store notifications into the stored current-status table by receipt_id."""
    apply_job_settings(spark)
    store = store_for(spark, data_dir)
    stored = store.read("receipt_current_status") if store.exists("receipt_current_status") else None
    merged = receipts.merge_receipts(stored, read_store_receipts(spark, data_dir))
    return publish(spark, data_dir, "receipt_current_status", merged)


def refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund rate and refunded dollars per store, product and month."""
    apply_job_settings(spark)
    return receipts.refund_rates(read_store_receipts(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client payment events matched to store receipts by order id."""
    apply_job_settings(spark)
    return receipts.revenue_reconciliation(read_game_events(spark, data_dir), read_store_receipts(spark, data_dir))


# Engagement, retention and monetization analyses over events and the user dimension.


def _with_users(build):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        events, users = events_and_users(spark, data_dir)
        return build(events, users)

    job.__name__ = build.__name__
    job.__doc__ = build.__doc__
    return job


def _events_only(build):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        apply_job_settings(spark)
        return build(read_game_events(spark, data_dir))

    job.__name__ = build.__name__
    job.__doc__ = build.__doc__
    return job


calendar_retention = _with_users(engagement.calendar_retention)
rolling_retention = _with_users(engagement.rolling_retention)
user_lifetime_summary = _with_users(engagement.user_lifetime_summary)
reactivated_users = _with_users(engagement.reactivated_users)
churned_users = _with_users(engagement.churned_users)
ab_test_readout = _with_users(engagement.ab_test_readout)
tutorial_completion = _with_users(engagement.tutorial_completion)
first_day_engagement = _with_users(engagement.first_day_engagement)
rolling_stickiness = _events_only(engagement.rolling_stickiness)
event_transitions = _events_only(engagement.event_transitions)
version_adoption = _events_only(engagement.version_adoption)
hourly_event_anomalies = _events_only(engagement.hourly_event_anomalies)

payer_conversion = _with_users(monetization.payer_conversion)
checkout_funnel = _with_users(monetization.checkout_funnel)
revenue_rollup = _with_users(monetization.revenue_rollup)
arpu_daily = _with_users(monetization.arpu_daily)
cohort_ltv = _with_users(monetization.cohort_ltv)
top_spenders = _events_only(monetization.top_spenders)
revenue_concentration = _events_only(monetization.revenue_concentration)

heroine_win_rates = _events_only(heroines.heroine_win_rates)
heroine_pairs = _events_only(heroines.heroine_pairs)
heroine_level_state = _events_only(heroines.heroine_level_state)
win_streaks = _events_only(heroines.win_streaks)

session_length_distribution = _with_users(concurrency.session_length_distribution)
peak_concurrent_players = _events_only(concurrency.peak_concurrent_players)

approx_dau = _with_users(approximate.approx_dau)
approx_mau = _with_users(approximate.approx_mau)
approx_cohort_retention = _with_users(approximate.approx_cohort_retention)
approx_session_quantiles = _with_users(approximate.approx_session_quantiles)
approx_payment_quantiles = _with_users(approximate.approx_payment_quantiles)
approx_top_heroines = _events_only(approximate.approx_top_heroines)
sample_users = _events_only(approximate.sample_users)


def dau_excluding_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily players without bot and tester accounts flagged that day."""
    events, users = events_and_users(spark, data_dir)
    return engagement.dau_excluding_flagged(events, users, read_account_flags(spark, data_dir))


def campaign_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installs, spend, cost per install and 30-day ROAS per campaign and month."""
    events, users = events_and_users(spark, data_dir)
    return monetization.campaign_roas(events, users, read_campaign_spend(spark, data_dir))


def experiment_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difference between the no-jokers test's arms per metric, with interval and p-value."""
    events, users = events_and_users(spark, data_dir)
    return effects.experiment_decision(events, users, read_account_flags(spark, data_dir))


def release_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uptake, battles, wins and revenue of each client release against other versions."""
    apply_job_settings(spark)
    return effects.release_impact(
        read_game_events(spark, data_dir), read_app_builds(spark, data_dir), read_account_flags(spark, data_dir)
    )


activation_funnel = _with_users(activation.activation_funnel)


def heroine_balance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each heroine's own effect on winning arena matches."""
    apply_job_settings(spark)
    return balance.heroine_balance_model(read_arena_matches(spark, data_dir))


def player_feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the snapshots that have become final to the stored ones; return them with those still open."""
    apply_job_settings(spark)
    return snapshots.add_snapshots(store_for(spark, data_dir), with_payload(read_game_events(spark, data_dir)))


def weekly_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard tables, then report each week from the named tables."""
    refresh_marts(spark, data_dir)
    return weekly_report.weekly_kpi_report(*map(spark.table, ("wau_dashboard", "user_data", "hourly_tech_monitor")))


def player_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each campaign's players who still play after each day."""
    events, users = events_and_users(spark, data_dir)
    return engagement.player_survival(events, users)


def purchase_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which events lead players to a first purchase."""
    apply_job_settings(spark)
    return purchase_paths.purchase_drivers(read_game_events(spark, data_dir))


def kpi_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates on which a market's daily players or revenue moved to a new lasting level."""
    return breaks.kpi_breaks(dau_dashboard(spark, data_dir))


WINBACK_TIME = dt.datetime(2026, 12, 7, tzinfo=dt.timezone.utc)


def winback_audience(spark: SparkSession, data_dir: str, as_of: dt.datetime = WINBACK_TIME) -> DataFrame:
    """Store the win-back list of one week beside those of other weeks."""
    apply_job_settings(spark)
    audience = winback.winback_audience(read_game_events(spark, data_dir), read_account_flags(spark, data_dir), as_of)
    return publish(spark, data_dir, f"winback_audience/{as_of:%Y-%m-%d}", audience)


def player_reach(spark: SparkSession, data_dir: str, ranges: list[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Distinct players over ranges of dates (by default all runs of whole months), from stored daily summaries.

    Each part of the event log is summarised once, when it is new; the answers read summaries only.
    """
    apply_job_settings(spark)
    store = store_for(spark, data_dir)
    runs = [part.rsplit("/v=", 1)[1] for part in land_events(spark, store, table_path(data_dir, "game_events"))]
    done = {path.rsplit("/v=", 1)[1] for path in store.versions("player_days")}
    for run in runs:
        if run not in done:
            store.write("player_days", reach.summarize_days(spark.read.parquet(f"{store.table_dir('event_log')}/v={run}")), run)
    if ranges is None:
        starts = [dt.date(2026, month, 1) for month in range(2, 13)]
        ends = [start - dt.timedelta(days=1) for start in [*starts[1:], dt.date(2027, 1, 1)]]
        ranges = [(start, end) for start in starts for end in ends if start < end]
    days = spark.read.parquet(*[f"{store.table_dir('player_days')}/v={run}" for run in runs])
    return reach.player_reach(days, spark.createDataFrame(ranges, "range_start date, range_end date"))


def export_player_data(spark: SparkSession, data_dir: str, user_ids: list[int] | None = None) -> DataFrame:
    """Write the data held about each of these players to a folder of its own (by default all flagged players)."""
    apply_job_settings(spark)
    tables = {name: read_input(spark, data_dir, name) for name in player_export.RECORD_TIMES}
    players = tables["account_flags"] if user_ids is None else spark.createDataFrame([(i,) for i in user_ids], "user_id long")
    found = player_export.export_player_data(tables, players)
    # Small players' rows are put together for writing, those of large ones are split.
    parts = found.withColumn("player", F.col("user_id")).hint("rebalance", F.col("player"))
    path = store_for(spark, data_dir).write("player_exports", parts, new_run_id(), part="player")
    return spark.read.schema(parts.schema).parquet(path).select(*found.columns)


# Incremental upkeep for late-arriving rows.

LATE_CUTOFF = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def _store_user_state(store: TableStore, state: incremental.UserState, run_id: str) -> incremental.UserState:
    spark = state.firsts.sparkSession
    firsts = spark.read.parquet(store.write("user_state_firsts", state.firsts, run_id))
    counts = spark.read.parquet(store.write("user_state_counts", state.counts, run_id))
    cover = spark.createDataFrame([(state.covered_until,)], "covered_until timestamp")
    store.write("user_state_coverage", cover, run_id)
    return incremental.UserState(firsts, counts, state.covered_until)


def _load_user_state(store: TableStore) -> incremental.UserState:
    cover = store.read("user_state_coverage").first()["covered_until"]
    if cover.tzinfo is None:
        cover = cover.astimezone(dt.timezone.utc)
    return incremental.UserState(store.read("user_state_firsts"), store.read("user_state_counts"), cover)


def upsert_user_data(spark: SparkSession, data_dir: str, cutoff: dt.datetime = LATE_CUTOFF) -> DataFrame:
    """Store the user state of rows received before ``cutoff``, merge the later
    rows into it, store the merged state and return the user dimension."""
    apply_job_settings(spark)
    events = with_payload(read_game_events(spark, data_dir))
    store = store_for(spark, data_dir)
    _store_user_state(store, incremental.build_user_state(events, cutoff), new_run_id())
    newest = events.agg(F.max("received_time")).first()[0]
    state = _load_user_state(store)
    if newest is not None:
        until = newest.astimezone(dt.timezone.utc) + dt.timedelta(microseconds=1)
        state = _store_user_state(store, incremental.merge_user_state(state, events, until), new_run_id())
    return publish(spark, data_dir, "user_data", incremental.user_data_from_state(state))


def incremental_dau_refresh(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = LATE_CUTOFF
) -> DataFrame:
    """Store the daily dashboard of rows received before ``cutoff``, then rewrite
    only the dates the later rows affect."""
    apply_job_settings(spark)
    events = with_payload(read_game_events(spark, data_dir))
    early = events.filter(F.col("received_time") < F.lit(cutoff))
    early_users = build_user_data(early)
    stored = publish(spark, data_dir, "dau_dashboard", activity.dau_dashboard(early, early_users))
    new_users = build_user_data(events)
    dates = incremental.affected_dates(events, early_users, new_users, cutoff)
    refreshed = incremental.refresh_dau_dates(stored, events, new_users, dates)
    return publish(spark, data_dir, "dau_dashboard", refreshed)


# Live jobs: each runs its streaming query until it has caught up with the
# arrived files (restarts resume from the checkpoint) and returns the result.


# Bumped whenever a live job's sink layout changes, so a new layout never
# resumes from a checkpoint written for an old one.
STREAM_LAYOUT = "layout2"


def _stream_paths(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    base = os.path.join(output_root(spark, data_dir), "streams", STREAM_LAYOUT, name)
    return os.path.join(base, "sink"), os.path.join(base, "checkpoint")


def _run_partials(spark, data_dir, name, start, result, *extra):
    apply_job_settings(spark)
    sink, checkpoint = _stream_paths(spark, data_dir, name)
    partials = PartialSink(spark, sink)
    run_until_caught_up(start(event_stream(spark, data_dir), *extra, partials, checkpoint))
    return result(partials)


def stream_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land arriving event files as the typed event table, exactly once."""
    apply_job_settings(spark)
    sink, checkpoint = _stream_paths(spark, data_dir, "typed_events")
    run_until_caught_up(live.start_ingest(event_stream(spark, data_dir), sink, checkpoint))
    return spark.read.parquet(sink).select(*quality.TYPED_EVENT_COLUMNS)


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop repeated deliveries from the live stream into an append-only table."""
    apply_job_settings(spark)
    sink, checkpoint = _stream_paths(spark, data_dir, "distinct_rows")
    run_until_caught_up(live.start_dedupe(event_stream(spark, data_dir), sink, checkpoint))
    return spark.read.parquet(sink).select(*quality.RAW_COLUMNS)


def stream_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each new player once, at their first in-scope arrival."""
    return _run_partials(spark, data_dir, "first_arrivals", live.start_first_seen, live.first_seen_result)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live hourly players, rows and revenue per payload platform and version."""
    return _run_partials(spark, data_dir, "hourly_activity", live.start_hourly_activity, live.hourly_activity_result)


def stream_dau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live daily active players, rows up to two days late."""
    return _run_partials(spark, data_dir, "daily_active", live.start_dau, live.dau_result)


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live 30-minute gap sessions per player."""
    return _run_partials(spark, data_dir, "sessions", live.start_sessions, live.sessions_result)


def stream_checkout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live alerts for checkouts not completed within 15 minutes.

    Returns the alerts that stand by now; each goes to the table of sent alerts once.
    """

    def send(partials: PartialSink) -> DataFrame:
        live.send_due_alerts(partials, sent_alerts_path(spark, data_dir))
        return live.checkout_alerts_result(partials)

    return _run_partials(spark, data_dir, "checkout_alerts", live.start_checkout_alerts, send)


def sent_alerts_path(spark: SparkSession, data_dir: str) -> str:
    """The table to which ``stream_checkout_alerts`` appends each alert once, for a notifier to follow."""
    return _stream_paths(spark, data_dir, "checkout_alerts")[0] + "_sent"


def stream_bot_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live hourly activity of accounts flagged as bots."""
    flags = read_account_flags(spark, data_dir)
    return _run_partials(spark, data_dir, "bot_activity", live.start_bot_activity, live.bot_activity_result, flags)


# Player models.


def player_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four behaviour segments; features are stored once, then read by every round."""
    events, users = events_and_users(spark, data_dir)
    features = publish(spark, data_dir, "segment_features", modeling.segment_features(events, users))
    return modeling.player_segments(features)


def bot_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bot score per player from a model trained on even user ids' moderation flags."""
    events, users = events_and_users(spark, data_dir)
    features = publish(spark, data_dir, "bot_features", modeling.bot_features(events, users))
    labels = modeling.bot_labels(users, read_account_flags(spark, data_dir))
    return modeling.bot_detection(features, labels)


def heroine_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top heroines each player is likely to field next."""
    apply_job_settings(spark)
    return forecasting.heroine_recommendations(read_game_events(spark, data_dir))


churn_prediction = _with_users(forecasting.churn_prediction)
payer_propensity = _with_users(forecasting.payer_propensity)
ltv_forecast = _with_users(forecasting.ltv_forecast)


def receipt_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud and refund-abuse score per store receipt."""
    apply_job_settings(spark)
    return forecasting.receipt_fraud_model(
        read_store_receipts(spark, data_dir), read_game_events(spark, data_dir), read_account_flags(spark, data_dir)
    )


def refresh_marts_incremental(spark: SparkSession, data_dir: str, cutoff: dt.datetime = LATE_CUTOFF) -> DataFrame:
    """Store the fifteen tables of rows received before ``cutoff``, then bring
    them up to date with the later rows by recomputing only affected players."""
    apply_job_settings(spark)
    raw = read_game_events(spark, data_dir)
    store = store_for(spark, data_dir)
    refresh_plan.refresh_marts(spark, raw.filter(F.col("received_time") < F.lit(cutoff)), store).collect()
    return refresh_plan.refresh_marts_incremental(spark, raw, store, cutoff)
