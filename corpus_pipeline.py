"""From raw documents to token ids: each stage reads what the one before it has written.

1. Documents that the quality classifier rejects go.
2. One document of each group of near-duplicates stays.
3. Passages that occur more than once in the corpus are cut out.
4. Sources are mixed by weight; some documents repeat, some are left out.
5. Texts become token ids.

All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from semlake.llm import byte_bpe, mixing, passages, quality, simhash
from semlake.llm.intermediate import use_document_batches, written
from semlake.llm.queries import rank_file
from semlake.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    use_document_batches(spark)
    return quality.keep_good(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    use_document_batches(spark)
    return simhash.drop_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that occur again."""
    use_document_batches(spark)
    return passages.drop_repeated_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    use_document_batches(spark)
    return mixing.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their packed token ids instead of the text."""
    use_document_batches(spark)
    return byte_bpe.tokenize(docs, rank_file()).drop("text")


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mixture", mix_sources),
    ("token ids", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
