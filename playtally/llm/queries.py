"""The document operators applied to the tables of an input folder.

Each function takes a Spark session and the folder that holds the tables
(``documents.parquet``, ``embeddings.parquet``, ``pages.parquet``,
``labels.parquet``) and returns the whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm import language_id, page_text, passage_dedup, phrases, piece_codec, quality_rules, sharding, simhash, suffix_tree_lm, token_alignment, topk_search, toxicity
from playtally.llm.columns import id_crc32, stored_table
from playtally.llm.piece_model import PieceModel

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the folder's tables."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def default_piece_model() -> PieceModel:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE))


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether decoding them restores its text."""
    model = default_piece_model()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = piece_codec.encode_documents(docs, model, restored="restored")
    return coded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", "restored")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures, posterior quality and verdict."""
    docs = read_table(spark, data_dir, "documents")
    return quality_rules.score_quality(docs, quality_rules.fit_quality_model(docs))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents hold, and where they were."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return passage_dedup.remove_repeated_passages(docs, spans="removed")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    return simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and its slot there; shards' row counts differ by one at most."""
    shards = sharding.assign_shards(read_table(spark, data_dir, "documents"))
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every vector whose id is divisible by 20, among all others."""
    return topk_search.top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's main text."""
    return page_text.extract_pages(read_table(spark, data_dir, "pages"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability; one document in seven is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    return suffix_tree_lm.score_texts(docs, id_crc32(F.col("doc_id")) % 7 != 2)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; the labels of one document in five are held out from learning."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return toxicity.score_toxicity(docs, labels, id_crc32(F.col("doc_id")) % 5 != 0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language; one document in four is held out from learning."""
    return language_id.identify_languages(read_table(spark, data_dir, "documents"), id_crc32(F.col("doc_id")) % 4 != 2)


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return phrases.mine_phrases(read_table(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document's byte-level tokens and SentencePiece pieces correspond."""
    folder = os.environ["TOKENIZER_DIR"]
    tokenizers = token_alignment.TokenPair.load(os.path.join(folder, BYTE_LEVEL_FILE), os.path.join(folder, PIECE_MODEL_FILE))
    docs = read_table(spark, data_dir, "documents").select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = token_alignment.align_documents(docs, tokenizers).select(
        "row", "doc_id", "n_a", "n_b", F.size("links").cast("long").alias("n_groups"), F.size("links").cast("long").alias("n_links"), "links", digest.alias("groups_sha256")
    )
    rated = token_alignment.rate_links(stored_table(aligned, "aligned_tokens"), len(tokenizers.spelled_b), "row")
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
