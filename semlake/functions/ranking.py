"""Per-group row numbers that do not put a whole group into one task.

``Window.partitionBy(g).orderBy(...)`` sends every row of a group to one
task. When one group may hold a large share of all rows, that task becomes
the job. ``row_number_by_group`` instead range-partitions the rows on the
full ordering (so a big group is spread over many tasks), numbers rows
inside each partition, and adds per-(partition, group) offsets computed
from a small count table. The numbered rows are checkpointed once so the
count table and the rows agree on every position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from semlake.session import shared_dir


def positioned(df: DataFrame, group_cols: list[str], order: list[Column],
               num_partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned on (group, order), with their partition (_pid) and position (_mid).

    The result is checkpointed so every later use sees the same positions.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc() for c in group_cols] + list(order)
    shared_dir(spark)
    return (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
            .withColumn("_pid", F.spark_partition_id())
            .withColumn("_mid", F.monotonically_increasing_id())
            .checkpoint())


def row_number_by_group(df: DataFrame, group_cols: list[str], order: list[Column],
                        name: str = "row_number", num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... within each group of ``group_cols`` in ``order``.

    ``order`` must be a total order within a group (break every tie), or the
    numbering of tied rows is arbitrary.
    """
    ordered = positioned(df, group_cols, order, num_partitions)
    counts = (ordered.groupBy("_pid", *group_cols)
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")))
    # Rows of one group before partition _pid: a running sum over the small count table.
    w = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0))).select(
        F.col("_pid").alias("_opid"), *[F.col(c).alias(f"_o_{c}") for c in group_cols], "_offset", "_first")
    cond = F.col("_pid") == F.col("_opid")
    for c in group_cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    return (ordered.join(offsets, cond, "inner")
            .withColumn(name, (F.col("_mid") - F.col("_first") + F.col("_offset") + 1).cast("int"))
            .drop("_pid", "_mid", "_opid", "_offset", "_first", *[f"_o_{c}" for c in group_cols]))
