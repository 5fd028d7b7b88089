"""Upserts and incremental refreshes equal full rebuilds, and repeating them changes nothing."""

import datetime as dt
import os

from pyspark.sql import functions as F

from playtally import jobs
from playtally.functions.payload import with_payload
from playtally.plans import incremental
from playtally.plans.receipts import current_receipts, merge_receipts
from playtally.plans.users import user_data
from playtally.sources.tables import read_game_events, read_store_receipts
from tests.rowcompare import diff, rows_of_spark

CUTOFF = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def test_user_state_merge_equals_rebuild(spark, data_root):
    events = with_payload(read_game_events(spark, os.path.join(data_root, "odd")))
    state = incremental.build_user_state(events, CUTOFF)
    end = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    merged = incremental.merge_user_state(state, events, end)
    want = rows_of_spark(user_data(events))
    assert not diff(rows_of_spark(incremental.user_data_from_state(merged)), want)
    again = incremental.merge_user_state(merged, events, end)
    assert again is merged


def test_untouched_players_keep_their_parts(spark, data_root):
    events = with_payload(read_game_events(spark, os.path.join(data_root, "sf0.01")))
    state = incremental.build_user_state(events, CUTOFF)
    merged = incremental.merge_user_state(state, events, dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc))
    late = events.filter(F.col("received_time") >= F.lit(CUTOFF)).select("user_id").distinct()
    before = state.firsts.join(late, "user_id", "left_anti")
    after = merged.firsts.join(late, "user_id", "left_anti")
    assert not diff(rows_of_spark(before), rows_of_spark(after))


def test_incremental_jobs_equal_full_jobs(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    assert not diff(rows_of_spark(jobs.upsert_user_data(spark, d)), rows_of_spark(jobs.user_data(spark, d)))
    assert not diff(
        rows_of_spark(jobs.incremental_dau_refresh(spark, d)), rows_of_spark(jobs.dau_dashboard(spark, d))
    )


def test_receipt_upsert_laws(spark, data_root):
    notes = read_store_receipts(spark, os.path.join(data_root, "odd"))
    want = rows_of_spark(current_receipts(notes))
    first, second = notes.randomSplit([0.5, 0.5], seed=3)
    stepwise = merge_receipts(merge_receipts(None, second), first)
    assert not diff(rows_of_spark(stepwise), want)
    twice = merge_receipts(merge_receipts(None, notes), notes)
    assert not diff(rows_of_spark(twice), want)
    assert len(want) == notes.select("receipt_id").distinct().count()


def test_incremental_refresh_equals_full_refresh(spark, data_root):
    import tempfile

    from playtally.plans import refresh
    from playtally.sources.warehouse import TableStore

    d = os.path.join(data_root, "odd")
    raw = read_game_events(spark, d)
    inc = TableStore(spark, tempfile.mkdtemp(prefix="inc-"))
    refresh.refresh_marts(spark, raw.filter(F.col("received_time") < F.lit(CUTOFF)), inc).collect()
    counts = {r.table_name: r.rows for r in refresh.refresh_marts_incremental(spark, raw, inc, CUTOFF).collect()}
    full = TableStore(spark, tempfile.mkdtemp(prefix="full-"))
    assert counts == {r.table_name: r.rows for r in refresh.refresh_marts(spark, raw, full).collect()}
    for name in refresh.ALL_TABLES:
        want = full.read(name)
        assert not diff(rows_of_spark(inc.read(name).select(*want.columns)), rows_of_spark(want)), name


def test_incremental_refresh_reads_stored_rows_of_affected_players(spark, data_root, tmp_path, monkeypatch):
    from playtally.plans import refresh
    from playtally.sources.warehouse import TableStore

    raw = read_game_events(spark, os.path.join(data_root, "sf0.001"))
    store = TableStore(spark, str(tmp_path))
    refresh.refresh_marts(spark, raw.filter(F.col("received_time") < F.lit(CUTOFF)), store)
    build, read = refresh.EVENT_MARTS["battle_stat"], []

    def noting(events, users, scope):
        read.extend(events.inputFiles())
        return build(events, users, scope)

    monkeypatch.setitem(refresh.EVENT_MARTS, "battle_stat", noting)
    refresh.refresh_marts_incremental(spark, raw, store, CUTOFF)
    assert read and all("/_affected_" in path for path in read)
    assert not any(store.versions(name) for name in ("_affected_events", "_affected_players", refresh.SNAPSHOT))
