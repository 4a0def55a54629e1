"""Checks of model definitions: ambiguous relationships, misspelt synonyms, and tables that drifted from their source."""

from __future__ import annotations

from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from semlake.plans.model_refresh import CELL_TYPES, partition_sources, stored_cell

PATHS = "array<struct<from_table: string, to_table: string, path_count: long, circular: boolean>>"


def count_paths(edges: list[tuple[str, str, int]]) -> list[tuple[str, str, int | None, bool]]:
    """Pairs of tables with two or more paths between them, from edges (from, to, how many).

    Tables are taken after those that they lead to, so each adds up finished counts. A table on a circle makes
    every path through it endless. Counts beyond 64 bits are cut to the largest.
    """
    after = defaultdict(Counter)
    for start, end, n in edges:
        after[start][end] += n
    # Depth first: a table is finished once all tables after it are.
    finished, state = [], {}
    for root in list(after):
        waiting = [(root, False)]
        while waiting:
            table, done = waiting.pop()
            if done:
                finished.append(table)
            elif table not in state:
                state[table] = True
                waiting.append((table, True))
                waiting += [(end, False) for end in after.get(table, ()) if end not in state]
    # What a table leads to; repeated until nothing changes, which takes two turns without circles.
    reached = {table: set(after.get(table, ())) for table in finished}
    changed = True
    while changed:
        changed = False
        for table in finished:
            more = set().union(*(reached[end] for end in after.get(table, ()))) - reached[table]
            reached[table] |= more
            changed |= bool(more)
    circular = {table for table in finished if table in reached[table]}
    endless = {table: set().union(*(reached[c] for c in (reached[table] | {table}) & circular)) for table in finished}
    counts: dict[str, Counter] = {}
    for table in finished:
        counts[table] = Counter()
        if table in circular:
            continue
        for end, n in after.get(table, {}).items():
            counts[table][end] += n
            for further, paths in counts[end].items() if end not in circular else ():
                counts[table][further] += n * paths
    return [(start, end, None if end in endless[start] else min(counts[start][end], 2**63 - 1), end in endless[start])
            for start in finished for end in reached[start] if end in endless[start] or counts[start][end] > 1]


def _count_all(edges: pd.Series) -> pd.Series:
    return pd.Series([count_paths([(e["from_table"], e["to_table"], e["n"]) for e in model]) for model in edges])


def ambiguous_relationships(relationships: DataFrame) -> DataFrame:
    """Pairs of tables of a model that more than one path of relationships joins, or a circular one.

    Equal relationships count once, and those without a table name don't count. A model's relationships are as few as fit in its definition.
    """
    edges = (relationships.filter("from_table IS NOT NULL AND to_table IS NOT NULL")
             .select("model_id", "from_table", "from_column", "to_table", "to_column").distinct()
             .groupBy("model_id", "from_table", "to_table").agg(F.count("*").alias("n")))
    models = edges.groupBy("model_id").agg(F.collect_list(F.struct("from_table", "to_table", "n")).alias("edges"))
    return models.select("model_id", F.inline(F.pandas_udf(_count_all, PATHS)("edges")))


def misspelt_synonyms(synonyms: DataFrame) -> DataFrame:
    """Pairs of synonyms of one culture that differ by one inserted, removed or replaced character, and how often each is used.

    Each synonym is listed under what is left of it without one of its characters. Two that stand under the same rest with the same
    place differ in that character; one that equals the rest of another lacks a character. So only true pairs ever meet.
    """
    terms = (synonyms.filter("culture_name IS NOT NULL AND synonym != ''").groupBy("culture_name", "synonym").agg(F.count("*").alias("uses"))
             .select("culture_name", F.struct("synonym", "uses").alias("term")))
    text = F.col("term.synonym")
    rests = terms.select("culture_name", "term", F.inline(F.transform(F.sequence(F.lit(1), F.char_length(text)), lambda place: F.struct(
        place.alias("place"), F.concat(F.substring(text, F.lit(1), place - 1), F.substring(text, place + 1, F.char_length(text))).alias("rest")))))
    other = rests.withColumnRenamed("term", "other")
    replaced = rests.join(other, ["culture_name", "place", "rest"]).filter("term.synonym < other.synonym").select("culture_name", "term", "other")
    shorter = terms.select("culture_name", F.col("term").alias("other"), F.col("term.synonym").alias("rest"))
    inserted = rests.select("culture_name", "term", "rest").distinct().join(shorter, ["culture_name", "rest"]).select("culture_name", "term", "other")
    first, second = F.least("term", "other"), F.greatest("term", "other")
    return replaced.unionByName(inserted).select(
        "culture_name", first["synonym"].alias("first_synonym"), second["synonym"].alias("second_synonym"),
        first["uses"].alias("first_uses"), second["uses"].alias("second_uses"))


def lakehouse_schema_drift(models: DataFrame, lakehouse_rows: DataFrame) -> DataFrame:
    """Columns that a model table and its lakehouse rows don't agree on, with the number of rows concerned.

    ``problem`` is 'not_in_source', 'not_in_model' or 'wrong_type'. Tables without rows aren't listed.

    The rows are read once and counted per partition and cell name, with the misfits for every type. Only these counts meet
    the models, which say which type is the declared one.
    """
    key, table = ["model_id", "partition_name", "source_table"], ["model_id", "table_name"]
    value = F.col("cell.value")
    misfits = [F.count_if(value.isNotNull() & stored_cell(value, name).isNull()).alias(name) for name in CELL_TYPES]
    # A row counts at its first cell, or at the empty entry that stands for none.
    counts = (lakehouse_rows.select(*key, F.posexplode_outer("cells").alias("place", "cell")).groupBy(*key, F.col("cell.name").alias("name"))
              .agg(F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("table_rows"), F.count("place").alias("cells"), *misfits))

    partitions = partition_sources(models).select(
        *key, "table_name", F.transform("columns", lambda c: F.struct(c["name"].alias("name"), c["dataType"].alias("type"))).alias("columns"))
    column = F.get(F.filter("columns", lambda c: c["name"] == F.col("name")), F.lit(0))
    wrong = F.coalesce(*[F.when(F.col("column.type") == name, F.col(name)) for name in CELL_TYPES])
    cells = F.when(F.col("name").isNotNull(), F.col("cells"))
    found = counts.join(partitions, key).withColumn("column", column).select(
        *table, F.col("name").alias("column_name"), "table_rows", cells.alias("cells"),
        F.when(F.col("column").isNull(), cells).alias("unknown"), wrong.alias("wrong"))
    declared = partitions.select(*table, F.explode("columns.name").alias("column_name"), F.lit(True).alias("declared"))
    columns = found.unionByName(declared, allowMissingColumns=True).groupBy(*table, "column_name").agg(
        *[F.sum(name).alias(name) for name in ("table_rows", "cells", "unknown", "wrong")], F.max("declared").alias("declared"))

    def problem(name, condition, row_count):
        return F.struct(F.when(condition, name).alias("problem"), F.col(row_count).alias("row_count"))

    return (columns.withColumn("table_rows", F.sum("table_rows").over(Window.partitionBy(table))).filter("table_rows IS NOT NULL")
            .select(*table, "column_name", F.inline(F.array(
                problem("not_in_model", F.col("unknown") > 0, "unknown"), problem("wrong_type", F.col("wrong") > 0, "wrong"),
                problem("not_in_source", F.col("declared") & F.col("cells").isNull(), "table_rows"))))
            .filter("problem IS NOT NULL"))
