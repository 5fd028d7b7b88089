"""Live jobs resume from their checkpoints: files arriving in waves, with a
restart between waves, give the same final result as one batch run."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playtally import jobs
from tests.rowcompare import diff

LIVE = [
    "stream_ingest_events",
    "stream_dedupe_events",
    "stream_first_seen",
    "stream_dau",
    "stream_hourly_activity",
    "stream_sessions",
    "stream_checkout_alerts",
    "stream_bot_activity",
]


@pytest.fixture(scope="module")
def arriving(data_root):
    """A landing folder whose files each span the whole period, so that every
    file holds rows that arrived before those of earlier files."""
    src = os.path.join(data_root, "sf0.01")
    folder = tempfile.mkdtemp(prefix="landing-")
    table = pq.read_table(os.path.join(src, "game_events.parquet")).sort_by("received_time")
    n = table.num_rows
    waves = [table.take(list(range(i, n, 3))) for i in range(3)]
    pq.write_table(pq.read_table(os.path.join(src, "account_flags.parquet")), os.path.join(folder, "account_flags.parquet"))
    return folder, waves


def test_each_alert_is_sent_once_and_only_when_due(spark, data_root):
    folder = tempfile.mkdtemp(prefix="landing-alerts-")
    table = pq.read_table(os.path.join(data_root, "sf0.01", "game_events.parquet")).sort_by("received_time")
    n = table.num_rows
    sent = []
    for i in range(3):
        pq.write_table(table.slice(i * n // 3, (i + 1) * n // 3 - i * n // 3), os.path.join(folder, f"game_events-{i:03d}.parquet"))
        for _ in range(2):  # the second run finds nothing new
            standing = {r.order_id for r in jobs.stream_checkout_alerts(spark, folder).collect()}
            sent.append([r.order_id for r in spark.read.parquet(jobs.sent_alerts_path(spark, folder)).collect()])
    assert all(len(s) == len(set(s)) for s in sent)
    assert sent[0] and sorted(sent[0]) == sorted(sent[1]) and len(sent[1]) < len(sent[3]) < len(sent[5])
    assert set(sent[5]) <= standing


def write_waves(folder, waves):
    """One file per wave of made-up events, told apart by their ids; an id's rows are all alike."""
    schema = pa.schema([("event_id", "int64"), ("user_id", "int64"), *((c, "string") for c in ("event_name", "app_version", "parameters"))])
    for i, ids in enumerate(waves):
        rows = [{"event_id": n, "user_id": 7, "event_name": "login", "app_version": "0.4.0", "parameters": None if n % 2 else "{}"} for n in ids]
        pq.write_table(pa.Table.from_pylist(rows, schema), os.path.join(folder, f"game_events-{i:03d}.parquet"))
