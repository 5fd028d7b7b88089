"""The lasting event log, the published tables and the daily summaries, on rows and files made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playtally import jobs
from playtally.plans import publish, reach
from playtally.plans.refresh import refresh_from_path, refresh_marts
from playtally.sources.event_log import FILES, PARTS, land_events
from playtally.sources.tables import read_game_events
from playtally.sources.warehouse import TableStore
from tests.rowcompare import diff, rows_of_spark
from tests.test_marts_cases import Log, t


def add_file(spark, folder, log):
    log.df(spark).coalesce(1).write.mode("append").parquet(folder)


def test_only_new_files_are_parsed(spark, tmp_path):
    raw, store = str(tmp_path / "game events" / "game_events.parquet"), TableStore(spark, str(tmp_path / "tables"))
    add_file(spark, raw, Log().add(1, t(1, 10), "login", platform="ios").add(1, t(1, 10), "login", platform="ios"))
    first = land_events(spark, store, raw)
    assert land_events(spark, store, raw) == first and len(store.versions(PARTS)) == 1

    add_file(spark, raw, Log().add(2, t(2, 10), "login", platform="android"))
    both = land_events(spark, store, raw)
    assert len(both) == 2 and spark.read.parquet(both[1]).select("user_id", "platform").collect() == [(2, "android")]
    assert spark.read.parquet(*both).count() == 3

    # A part that its landing did not list, as after a stop, is not read.
    store.write(PARTS, spark.read.parquet(first[0]), "9999")
    assert land_events(spark, store, raw) == both

    # Other files in their place: the log is built anew.
    Log().add(3, t(3, 10), "login").df(spark).write.mode("overwrite").parquet(raw)
    anew = land_events(spark, store, raw)
    assert [r.user_id for r in spark.read.parquet(*anew).collect()] == [3]
    assert store.read(FILES).count() == 1


def test_refresh_from_files_equals_refresh_from_rows(spark, tmp_path):
    raw = str(tmp_path / "game_events.parquet")
    log = Log().add(1, t(1, 10), "registered", platform="ios").add(1, t(1, 11), "battle_start", heroines=["A"]).add(1, t(1, 12), "battle_finish", result="win")
    add_file(spark, raw, log)
    lasting, once = TableStore(spark, str(tmp_path / "a")), TableStore(spark, str(tmp_path / "b"))
    refresh_from_path(spark, raw, lasting)
    add_file(spark, raw, Log().add(2, t(9, 10), "registered", platform="web").add(1, t(9, 10), "login"))
    counts = rows_of_spark(refresh_from_path(spark, raw, lasting))
    assert not diff(counts, rows_of_spark(refresh_marts(spark, read_game_events(spark, str(tmp_path)), once)))
    for name in ("user_data", "dau_dashboard", "battle_stat"):
        assert not diff(rows_of_spark(lasting.read(name)), rows_of_spark(once.read(name)))


def test_failed_checks_keep_the_published_tables(spark, tmp_path, monkeypatch):
    raw, store = str(tmp_path / "raw"), TableStore(spark, str(tmp_path / "tables"))
    log = TableStore(spark, str(tmp_path / "log"))
    assert publish.published_tables(store) == {}
    add_file(spark, raw, Log().add(1, t(1, 10), "registered", platform="ios"))
    checks = publish.publish_marts(spark, spark.read.parquet(*land_events(spark, log, raw)), store)
    assert sorted(map(tuple, checks.collect())) == [(name, 1, 1, True) for name in ("all_users", "battles", "hours", "retention", "unique_users", "weeks")]
    assert publish.published_tables(store)["user_data"].count() == 1

    add_file(spark, raw, Log().add(2, t(2, 10), "registered", platform="ios"))
    events = spark.read.parquet(*land_events(spark, log, raw))
    built = publish.build_marts

    def lose_weeks(spark, events, store, run_id, scope):
        folders = built(spark, events, store, run_id, scope)
        return folders | {"wau_dashboard": store.write("lost", spark.read.parquet(folders["wau_dashboard"]).limit(0), run_id)}

    monkeypatch.setattr(publish, "build_marts", lose_weeks)
    failed = publish.publish_marts(spark, events, store).filter("not passed").collect()
    assert [tuple(r) for r in failed] == [("weeks", 2, 0, False)]
    assert publish.published_tables(store)["user_data"].count() == 1
    monkeypatch.undo()
    publish.publish_marts(spark, events, store)
    assert {name: df.count() for name, df in publish.published_tables(store).items()}["user_data"] == 2


def test_reach_is_close_to_exact_counts_and_grows_by_late_sketches(spark):
    day = dt.date(2026, 3, 1)
    rows = spark.range(30_000).select(
        (F.col("id") % 9_000).alias("user_id"),
        F.timestamp_add("DAY", (F.col("id") % 40).cast("int"), F.lit(dt.datetime(2026, 3, 1, 5))).alias("event_time"),
        F.when(F.col("id") % 3 == 0, "ios").otherwise("").alias("platform"),
        F.lit("0.30.3").alias("app_version"),
        F.lit(None).cast("decimal(9,4)").alias("amount"),
    )
    ranges = [(day, day), (day, day + dt.timedelta(days=30)), (day + dt.timedelta(days=20), day + dt.timedelta(days=60))]
    wanted = spark.createDataFrame(ranges, "range_start date, range_end date")
    early, late = reach.summarize_days(rows.filter("user_id < 8000")), reach.summarize_days(rows.filter("user_id >= 7000"))
    found = {tuple(r)[:3]: r.players for r in reach.player_reach(early.union(late), wanted).collect()}
    named = rows.withColumn("platform", F.when(F.col("platform") == "", "other").otherwise(F.col("platform")))
    for start, end in ranges:
        exact = named.filter(F.to_date("event_time").between(start, end)).groupBy("platform").agg(F.count_distinct("user_id").alias("n"))
        for r in exact.collect():
            assert found.pop((start, end, r.platform)) == pytest.approx(r.n, rel=0.05)
    assert not found


def test_reach_job_summarises_each_part_once(spark, tmp_path):
    raw = str(tmp_path / "game_events.parquet")
    add_file(spark, raw, Log().add(1, t(1, 10), "login", platform="ios").add(2, t(2, 10), "login", platform="ios"))
    march = [(dt.date(2026, 3, 1), dt.date(2026, 3, 31))]
    assert [r.players for r in jobs.player_reach(spark, str(tmp_path), march).collect()] == [2]
    add_file(spark, raw, Log().add(2, t(1, 10), "login", platform="ios").add(3, t(1, 10), "login", platform="ios"))
    assert [r.players for r in jobs.player_reach(spark, str(tmp_path), march).collect()] == [3]
    assert len(jobs.store_for(spark, str(tmp_path)).versions("player_days")) == 2
