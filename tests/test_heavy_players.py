"""One player with a large share of the log must not end up in one task."""

import datetime as dt

import pytest

from playtally.operators.sequence import sequence_over, sequence_single_window
from playtally.plans.common import first_days
from tests.rowcompare import diff, rows_of_spark

START = dt.datetime(2026, 3, 1, 22, 30)


@pytest.fixture()
def no_broadcasts(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.fixture()
def rows(spark):
    made = [(1, START + dt.timedelta(hours=h), h, 0) for h in range(0, 200, 3)] + [(2, START, 900, 0), (3, START, 901, 0)]
    return spark.createDataFrame(made, "user_id long, event_time timestamp, event_id long, row_hash long")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_first_days_meet_players_by_date(spark, rows, no_broadcasts):
    users = spark.createDataFrame([(1, START), (2, START + dt.timedelta(seconds=1)), (4, START)], "user_id long, install_time timestamp")
    found = first_days(rows, users, 2)
    assert sorted(r.event_id for r in found.collect()) == list(range(0, 48, 3))
    assert found.columns == ["user_id", "event_time", "event_id", "row_hash", "install_time"]
    exchanges = [line for line in plan(found).splitlines() if "hashpartitioning" in line]
    assert exchanges and all("hashpartitioning(user_id" in line and ", date#" in line for line in exchanges)


def test_rows_joined_by_player_are_spread_before_they_are_numbered(spark, rows, no_broadcasts):
    joined = rows.join(spark.createDataFrame([(1,), (2,)], "user_id long"), "user_id", "left_semi")
    numbered = sequence_over(joined)
    assert not diff(rows_of_spark(numbered), rows_of_spark(sequence_single_window(joined)))
    lines = plan(numbered).splitlines()
    window = next(k for k, line in enumerate(lines) if "row_number()" in line and "Window" in line)
    below = next(line for line in lines[window:] if "hashpartitioning" in line)
    assert "_sq_b#" in below
