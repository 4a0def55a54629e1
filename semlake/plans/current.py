"""Current-definitions table: fetched definitions merged by item, newest fetch winning.

Which fetch of an item is current (the newest, ties to the smallest main payload) can be
decided in any order and in any grouping. So each micro-batch writes the best fetch
of the items in it to a folder of its own (``batch=<id>``, overwritten on replay), and reading the
table decides among the batches. No payload is kept in a state store. Merging the same input again changes
nothing, and a stopped merge resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from semlake.sources.definitions import latest_fetch, with_main_part
from semlake.streaming.refresh import read_log_stream, start_query

CURRENT_COLUMNS = ["item_id", "workspace_id", "display_name", "item_type", "fetched_at", "main_payload"]


def merged_definitions(defs: DataFrame) -> DataFrame:
    """Per item, the best fetch among ``defs``.

    One aggregation by item, so each payload moves at most once and is spread by item, however few files ``defs`` comes from.
    Rows without an item or a time are no fetches.
    """
    return _best_fetch(with_main_part(defs.dropna(subset=["item_id", "fetched_at"])))


def _best_fetch(fetches: DataFrame) -> DataFrame:
    return (fetches.groupBy("item_id").agg(latest_fetch(CURRENT_COLUMNS[1:]).alias("r"))
            .select("item_id", *[f"r.{name}" for name in CURRENT_COLUMNS[1:]]))


def run_definition_merge(spark: SparkSession, source_dir: str, schema, table_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         state_partitions: int | None = None):
    """Merge definition files arriving in ``source_dir`` into the current table at ``table_dir``."""
    stream = read_log_stream(spark, source_dir, schema, max_files_per_trigger)

    def write(df: DataFrame, batch_id: int) -> None:
        merged_definitions(df).write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/batch={batch_id}")

    writer = (stream.writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint_dir))
    return start_query(spark, writer, available_now, state_partitions)


def current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current-definitions table: the best fetch of each item over all batches."""
    return _best_fetch(spark.read.parquet(table_dir))
