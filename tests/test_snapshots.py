"""Stored player features grow by whole snapshots and never change."""

import datetime as dt
import os

from pyspark.sql import functions as F

from playtally.functions.payload import with_payload
from playtally.plans import snapshots
from playtally.sources.tables import read_game_events
from playtally.sources.warehouse import TableStore
from tests.rowcompare import diff, rows_of_spark


def files(root):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def test_snapshots_added_over_time_equal_those_of_one_run(spark, data_root, tmp_path):
    events = with_payload(read_game_events(spark, os.path.join(data_root, "sf0.001")))
    store = TableStore(spark, str(tmp_path / "store"))
    whole = rows_of_spark(snapshots.player_feature_snapshots(events))
    before = {}
    for until in (dt.date(2026, 1, 20), dt.date(2026, 5, 6), dt.date(2026, 5, 7), dt.date(2026, 9, 14), dt.date(2027, 3, 1)):
        arrived = events.filter(F.col("received_time") < F.lit(until))
        found = snapshots.add_snapshots(store, arrived)
        assert not diff(rows_of_spark(found), rows_of_spark(snapshots.player_feature_snapshots(arrived)))
        now = files(tmp_path)
        assert before.items() <= now.items()
        before = now
    assert not diff(rows_of_spark(found), whole)
