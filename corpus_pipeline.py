"""Turn a table of raw documents into a tokenised training mix.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; stages are
written as Parquet between one another. All but the last keep the columns of
the documents.

    quality     documents that the quality rules reject go
    near_copies one document of each group of near copies stays
    passages    passages that an earlier document holds are cut out
    mix         documents are taken by source weight and put in training order
    pieces      texts become SentencePiece ids
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm import mixing, passage_dedup, piece_codec, quality_rules, simhash
from playtally.llm.columns import shared_folder
from playtally.llm.queries import default_piece_model, read_table


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality_rules.keep_good_documents(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return passage_dedup.remove_repeated_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mix_documents(docs)


def stored_position() -> Column:
    """A number that rises in the order in which a table's rows were written to its Parquet files.

    Spark reads files in an order of its own, so it is made of the numbers of
    the task and of the task's file, which the file's name holds, and the row's
    place in the file.
    """
    name = F.col("_metadata.file_name")
    task = F.regexp_extract(name, r"^part-(\d+)-", 1).cast("long")
    file = F.regexp_extract(name, r"-c(\d+)\.", 1).cast("long")
    return F.shiftleft(task, 43) + F.shiftleft(file, 31) + F.col("_metadata.row_index")


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training rows of a stored mix; ``position`` rises with the training order."""
    placed = docs.select(stored_position().alias("position"), "doc_id", "lang", "source", "text")
    return piece_codec.encode_documents(placed, default_piece_model()).drop("text")


STAGES = [
    ("quality", keep_quality),
    ("near_copies", keep_one_of_near_copies),
    ("passages", cut_repeated_passages),
    ("mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents, each result stored in the shared folder."""
    folder = f"{shared_folder(spark)}/corpus_pipeline/{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
