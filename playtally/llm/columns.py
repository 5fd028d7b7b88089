"""Helpers shared by the document operators."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.session import checkpoint_root

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
"""A word: a longest run of characters other than ASCII white space."""

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
"""Where ``stored_table`` put the tables of this process."""

_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The folder that all machines share: the one named for checkpoints, or else the warehouse."""
    return (checkpoint_root(spark) or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def ensure_checkpoints(spark: SparkSession) -> None:
    """Point the session's checkpoints at the shared folder, unless it has a folder already."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_folder(spark)}/checkpoints")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to shared storage: computed once, and safe from lost executors."""
    ensure_checkpoints(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a folder of its own in shared storage.

    It takes less room than a checkpoint, and what was shuffled on the way is
    removed as soon as the table is there.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}/{uuid.uuid4().hex}"
    before = spark.conf.get(_REMOVE_SHUFFLES)
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        # The setting holds for plans made while it is on.
        df.select("*").write.parquet(path)
    finally:
        spark.conf.set(_REMOVE_SHUFFLES, before)
    table = spark.read.parquet(path)
    _folders[table] = path
    return table


def drop_table(table: DataFrame) -> None:
    """Remove what ``stored_table`` wrote for ``table``, once nothing will read it any more."""
    context = table.sparkSession.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
    folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def text_crc32(text: Column) -> Column:
    """CRC-32 of a text's UTF-8 bytes; null counts as the empty text."""
    return F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8"))


def id_crc32(doc_id: Column) -> Column:
    """CRC-32 of an id written as decimal text; null as the empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary"))
