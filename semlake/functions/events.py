"""Looking back from moments in time: what held last, and how much had added up.

Both work per group without sorting a whole group in one task. Rows are first summed up by
day; a window over a group's days, few rows, carries the result from day to day, and a
second window only orders the rows of one day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000


def _day(at: Column) -> Column:
    return F.floor(F.unix_micros(at) / DAY)


def _up_to_now(rows: DataFrame, keys: list[str], combine, value: str) -> tuple[DataFrame, Column, Column]:
    """Rows with the day, the value carried from earlier days, and the value within the day."""
    rows = rows.withColumn("_day", _day(F.col("_at")))
    days = rows.groupBy(*keys, "_day").agg(combine(value).alias("_of_day"))
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.withColumn("_carried", combine("_of_day").over(earlier)).drop("_of_day")
    same = F.lit(True)
    for key in [*keys, "_day"]:
        carried = carried.withColumnRenamed(key, f"_r_{key}")
        same &= F.col(key).eqNullSafe(F.col(f"_r_{key}"))
    today = Window.partitionBy(*keys, "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    joined = rows.join(carried, same).drop(*[f"_r_{key}" for key in [*keys, "_day"]])
    return joined, F.col("_carried"), combine(value).over(today)


def with_latest(rows: DataFrame, at: str, facts: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Add ``name``: of the ``facts`` with the same ``keys``, the greatest not later than the row's ``at``, or NULL.

    ``facts`` has the keys and ``fact``, a struct that begins with its time. Missing keys are equal. Every row stays.
    """
    lookups = rows.select(*keys, F.col(at).alias("_at"), F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("_row"))
    times = facts.select(*keys, F.col("fact")[facts.schema["fact"].dataType.names[0]].alias("_at"), "fact")
    both = lookups.unionByName(times, allowMissingColumns=True)
    joined, carried, today = _up_to_now(both, keys, F.max, "fact")
    return joined.withColumn(name, F.greatest(carried, today)).filter("_row IS NOT NULL").select("_row.*", name)


def running_total(changes: DataFrame, at: str, amount: str, keys: list[str], name: str) -> DataFrame:
    """One row for each moment of a group with the total ``name`` of all amounts up to and including that moment."""
    moments = changes.groupBy(*keys, F.col(at).alias("_at")).agg(F.sum(amount).alias("_amount"))
    joined, carried, today = _up_to_now(moments, keys, F.sum, "_amount")
    return joined.withColumn(name, F.coalesce(carried, F.lit(0)) + today).select(*keys, F.col("_at").alias(at), name)
