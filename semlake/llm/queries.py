"""The corpus operators applied to whole tables, with production settings.

Each function takes a session and the folder of tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from semlake.llm import (
    byte_bpe,
    conversation_repair,
    conversation_trie,
    line_index,
    mixing,
    passages,
    quality,
    repetition,
    sharding,
    simhash,
    vector_search,
    wrappers,
)
from semlake.llm.intermediate import use_document_batches, written
from semlake.sources.tables import read_table


def rank_file() -> str:
    """The vocabulary for many languages, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _texts(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table with long texts."""
    use_document_batches(spark)
    return read_table(spark, tables_dir, name)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal bytes."""
    return sharding.shard_by_bytes(_texts(spark, tables_dir, "documents"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return wrappers.extract_main_text(_texts(spark, tables_dir, "pages"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth one, among all others."""
    return vector_search.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count, and digests of the ids and of the decoded text, for every document."""
    return byte_bpe.token_digests(_texts(spark, tables_dir, "documents"), rank_file())


def repetition_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document repeats itself, and whether it passes the quality rules."""
    return repetition.repetition_measures(_texts(spark, tables_dir, "documents"))


def repeated_passage_removals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that occur again in the corpus."""
    return passages.passage_removals(_texts(spark, tables_dir, "documents"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix by source weights takes from each document."""
    return mixing.mixture(_texts(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels that aren't held out."""
    return quality.quality_scores(_texts(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_texts(spark, tables_dir, "documents"))


def lines_kept_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the lines that an earlier document has."""
    left = line_index.drop_shared_lines(_texts(spark, tables_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of beginnings that conversations share, with a digest of the conversations that end at each node."""
    strings = written(conversation_trie.turn_strings(turns, conversations), "turn_strings")
    nodes = conversation_trie.prefix_nodes(strings).join(conversation_trie.end_digests(strings), "node", "left")
    none = F.sha2(F.lit(""), 256)
    return nodes.select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                        "saved_tokens", F.coalesce("ends_sha256", none).alias("ends_sha256"))


def repair_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repairs of conversations, with a digest of each repaired one."""
    repaired = conversation_repair.repair_conversations(turns, conversations)
    lines = F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    return repaired.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired")
