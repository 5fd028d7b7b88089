"""The command-line runner lists every job and runs one to a Parquet folder."""

import os
import tempfile

from playtally.__main__ import available_jobs, main


def test_lists_jobs_not_helpers():
    names = set(available_jobs())
    assert {"refresh_marts", "dau_dashboard", "stream_dau", "player_segments"} <= names
    assert not names & {"publish", "store_for", "output_root", "events_and_users"}


def test_runs_a_job_to_parquet(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "top")
    main(["top_spenders", os.path.join(data_root, "sf0.001"), "--show", "0", "--output", out])
    assert spark.read.parquet(out).columns == ["rank", "user_id", "revenue", "payments", "first_payment", "last_payment"]
