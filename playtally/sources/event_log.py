"""The lasting typed event log: every raw event file is parsed once and kept.

A landing parses only files that no earlier one has landed, and adds them as one
new part. A small list names the landed files and their parts. It is replaced
whole after the part is complete, so a landing that stops half way leaves
nothing that a reader would see, and the next one lands the same files again.
If a landed file has changed or is gone, the log is built anew from all files.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from playtally.functions.payload import with_payload
from playtally.sources.tables import GAME_EVENTS_SCHEMA
from playtally.sources.warehouse import TableStore, new_run_id

PARTS = "event_log"
FILES = "event_log_files"

FILE = ["file_path", "file_size", "file_modification_time"]
"""What tells one version of a file from another."""


def land_events(spark: SparkSession, store: TableStore, path: str) -> list[str]:
    """Land the event files under ``path`` that are new; returns the folders that together hold the log.

    The log has the raw columns but the payload's text, which its typed columns
    and ``row_hash`` replace. One landing may run at a time.
    """
    raw = spark.read.schema(GAME_EVENTS_SCHEMA).parquet(path)
    present = raw.select(*[F.col(f"_metadata.{c}").alias(c) for c in FILE]).distinct()
    landed = store.read(FILES) if store.exists(FILES) else None
    if landed is not None and not landed.join(present, FILE, "left_anti").isEmpty():
        landed = None
    new = present if landed is None else present.join(landed, FILE, "left_anti")
    arrived = [] if landed is None else [r.file_path for r in new.select("file_path").collect()]
    if landed is None or arrived:
        run_id = new_run_id()
        rows = raw if landed is None else raw.filter(F.col("_metadata.file_path").isin(arrived))
        part = store.write(PARTS, with_payload(rows).drop("parameters"), run_id)
        listed = new.withColumn("part", F.lit(part))
        store.write(FILES, (listed if landed is None else listed.unionByName(landed)).coalesce(1), run_id)
        if landed is None:
            return [part]
    return sorted(r.part for r in store.read(FILES).select("part").distinct().collect())
