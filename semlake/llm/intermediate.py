"""How corpus jobs run: intermediate tables, and the size of batches that Python workers get."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from semlake.session import run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the cluster's shared folder and read it back.

    Later steps then reread files instead of repeating the work, also when an
    executor is lost.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Documents that a Python worker gets at once; Spark's default suits narrow rows.
DOCUMENTS_AT_ONCE = 1000


def use_document_batches(spark: SparkSession) -> None:
    """Let the session hand texts to Python in smaller batches, unless it has a setting of its own.

    Spark reads the setting when a query starts, after the function that built it has returned, so it stays.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(name) == "10000":
        spark.conf.set(name, DOCUMENTS_AT_ONCE)
