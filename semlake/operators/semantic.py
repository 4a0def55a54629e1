"""Semantic queries: named measures evaluated over related tables.

A ``SemanticModel`` names DataFrames as tables, declares many-to-one
relationships between them and defines measures as aggregates over the
table that owns them. ``evaluate_measure`` groups a measure by
table-qualified columns, joining only the tables those columns need, along
the relationships outward from the measure's table. Fact rows whose chain
breaks stay, with NULL attributes past the break (left joins).

Additive measures (sum, count, min, max) are pre-aggregated on the fact
table by its foreign key before the first join ("eager aggregation"): the
big fact side shrinks to one row per key before it is shuffled, and a hot
key (one order holding a large share of the lines) collapses map-side.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_QUALIFIED = re.compile(r"^(?:'(?P<quoted>(?:[^']|'')+)'|(?P<plain>[^'\[]+))\[(?P<column>.+)\]$")


@dataclass(frozen=True)
class Relationship:
    """Many-to-one edge: each ``from_table.from_column`` value names one ``to_table`` row."""
    from_table: str
    from_column: str
    to_table: str
    to_column: str


@dataclass
class Measure:
    """An aggregate over one table.

    ``value`` builds the per-row value from the owning table's columns;
    ``agg`` is one of 'sum', 'count', 'min', 'max' (additive, pre-aggregated
    before joins) or 'count_distinct' / 'avg' (aggregated after joins).
    """
    table: str
    value: Callable[[], Column]
    agg: str = "sum"


@dataclass
class Ratio:
    """A measure defined as one measure divided by another (NULL when the denominator is 0 or NULL)."""
    numerator: str
    denominator: str


@dataclass
class SemanticModel:
    tables: dict[str, DataFrame]
    relationships: list[Relationship] = field(default_factory=list)
    measures: dict[str, Measure | Ratio] = field(default_factory=dict)

    def path(self, start: str, goal: str) -> list[Relationship]:
        """The unique relationship path from ``start`` to ``goal``; error when none or several."""
        if start == goal:
            return []
        paths: list[list[Relationship]] = []
        queue = deque([(start, [])])
        while queue:
            node, trail = queue.popleft()
            for rel in self.relationships:
                if rel.from_table != node or any(r.to_table == rel.to_table for r in trail) \
                        or rel.to_table == start:
                    continue
                nxt = trail + [rel]
                if rel.to_table == goal:
                    paths.append(nxt)
                else:
                    queue.append((rel.to_table, nxt))
        if not paths:
            raise ValueError(f"table {goal!r} is not reachable from {start!r}")
        if len(paths) > 1:
            raise ValueError(f"table {goal!r} is reachable from {start!r} along {len(paths)} paths")
        return paths[0]


def parse_column_ref(ref: str) -> tuple[str, str]:
    """``'Table'[Column]`` or ``Table[Column]`` -> (table, column); a quote inside a quoted name is doubled."""
    m = _QUALIFIED.match(ref.strip())
    if not m:
        raise ValueError(f"not a table-qualified column: {ref!r}")
    return m["plain"] or m["quoted"].replace("''", "'"), m["column"]


_ADDITIVE = {"sum": (F.sum, F.sum), "count": (F.count, F.sum), "min": (F.min, F.min), "max": (F.max, F.max)}
_AGG = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max, "count_distinct": F.count_distinct, "avg": F.avg}


def evaluate_measures(model: SemanticModel, measures: list[str], columns: list[str],
                      names: list[str] | None = None) -> DataFrame:
    """Measures of one table grouped by table-qualified columns, in one pass over the table.

    Only the tables the columns need are joined, along the relationships
    outward from the measures' table (left joins: rows whose chain breaks
    keep NULL attributes). When every base measure is additive, the table is
    pre-aggregated by its foreign keys before the first join. Ratio
    measures are computed from their aggregated parts.
    """
    base: list[str] = []
    for name in measures:
        m = model.measures[name]
        for part in ((m.numerator, m.denominator) if isinstance(m, Ratio) else (name,)):
            if part not in base:
                base.append(part)
    owners = {model.measures[b].table for b in base}
    if len(owners) != 1:
        raise ValueError(f"measures {measures} span tables {sorted(owners)}")
    fact_name = owners.pop()
    refs = [parse_column_ref(c) for c in columns]
    names = names or [c for _, c in refs]

    # Every relationship needed, in breadth order, each joined once.
    needed: list[Relationship] = []
    for table, _ in refs:
        for rel in model.path(fact_name, table):
            if rel not in needed:
                needed.append(rel)
    local = [c for t, c in refs if t == fact_name]
    first_hop = [r for r in needed if r.from_table == fact_name]

    fact = model.tables[fact_name]
    values = [model.measures[b].value().alias(f"_v{i}") for i, b in enumerate(base)]
    if needed and all(model.measures[b].agg in _ADDITIVE for b in base):
        keys = sorted({r.from_column for r in first_hop} | set(local))
        current = fact.groupBy(*keys).agg(*[_ADDITIVE[model.measures[b].agg][0](v).alias(f"_v{i}")
                                            for i, (b, v) in enumerate(zip(base, values))])
        finals = [_ADDITIVE[model.measures[b].agg][1](f"_v{i}") for i, b in enumerate(base)]
    else:
        current = fact.select("*", *values)
        finals = [_AGG[model.measures[b].agg](f"_v{i}") for i, b in enumerate(base)]

    aliases = {fact_name: "t0"}
    current = current.alias("t0")
    for i, rel in enumerate(needed, start=1):
        alias = f"t{i}"
        right = model.tables[rel.to_table].alias(alias)
        cond = F.col(f"{aliases[rel.from_table]}.{rel.from_column}") == F.col(f"{alias}.{rel.to_column}")
        current = current.join(right, cond, "left")
        aliases[rel.to_table] = alias
    group = [F.col(f"{aliases[t]}.{c}").alias(n) for (t, c), n in zip(refs, names)]
    out = current.groupBy(*group).agg(*[f.alias(b) for f, b in zip(finals, base)])
    result = []
    for name in measures:
        m = model.measures[name]
        if isinstance(m, Ratio):
            den = F.col(m.denominator)
            result.append(F.when(den != 0, F.col(m.numerator) / den).alias(name))
        else:
            result.append(F.col(name))
    return out.select(*names, *result)


def evaluate_measure(model: SemanticModel, measure: str, columns: list[str],
                     names: list[str] | None = None, measure_name: str | None = None) -> DataFrame:
    """One measure grouped by table-qualified columns (see ``evaluate_measures``)."""
    out = evaluate_measures(model, [measure], columns, names)
    return out.withColumnRenamed(measure, measure_name) if measure_name else out


def summarize_total(model: SemanticModel, measure: str, name: str) -> DataFrame:
    """Grand total of a measure in one row under ``name``."""
    m = model.measures[measure]
    if isinstance(m, Ratio):
        num, den = model.measures[m.numerator], model.measures[m.denominator]
        parts = model.tables[num.table].agg(_AGG[num.agg](num.value()).alias("n"), _AGG[den.agg](den.value()).alias("d"))
        return parts.select(F.when(F.col("d") != 0, F.col("n") / F.col("d")).alias(name))
    return model.tables[m.table].agg(_AGG[m.agg](m.value()).alias(name))


def summarize_columns(df: DataFrame, columns: list[str], names: list[str] | None = None) -> DataFrame:
    """Distinct combinations of ``columns`` that occur (NULL is a value)."""
    names = names or columns
    return df.select(*[F.col(c).alias(n) for c, n in zip(columns, names)]).distinct()


def top_n(df: DataFrame, n: int, order: list[Column], columns: list[str]) -> DataFrame:
    """First ``n`` rows in ``order`` with their 1-based rank.

    Spark plans ``orderBy().limit()`` as a per-partition top-n merged once,
    so only n rows per partition move.
    """
    top = df.orderBy(*order).limit(n)
    # At most n rows remain; the unpartitioned window is over those.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *columns)


def select_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Project columns under new names: ``{source: alias}``."""
    return df.select(*[F.col(src).alias(alias) for src, alias in mapping.items()])


def filter_rows(df: DataFrame, equals: dict[str, object]) -> DataFrame:
    """Rows where every column equals its value (conjoined; NULL never matches)."""
    cond = F.lit(True)
    for column, value in equals.items():
        cond = cond & (F.col(column) == F.lit(value))
    return df.filter(cond)


def read_preview(df: DataFrame, order: list[str], n: int = 100) -> DataFrame:
    """Repeatable preview: the first ``n`` rows by ``order``."""
    return df.orderBy(*order).limit(n)


def column_statistics(tables: dict[str, DataFrame]) -> DataFrame:
    """Cardinality (distinct non-NULL values) and NULL count of every column of every table.

    Each column is counted by itself: its values are grouped, map-side first, and the groups counted. So a table's rows
    are never copied, and only one narrow column is read and moved at a time.
    """
    parts = []
    for table, df in tables.items():
        for name in df.columns:
            values = df.groupBy(F.col(name).alias("value")).agg(F.count("*").alias("n"))
            parts.append(values.agg(F.count("value").alias("cardinality"),
                                    F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"))
                         .select(F.lit(table).alias("table_name"), F.lit(name).alias("column_name"), "cardinality", "null_count"))
    return _union(parts).orderBy(F.col("cardinality").desc(), "table_name", "column_name")


def column_statistics_approx(tables: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Estimated cardinality of every column of every table (HyperLogLog++).

    Every row is unpivoted into (table, column, 64-bit hash of the value);
    the cells of all tables go through one aggregation that builds one sketch
    per column. Sketches have a fixed size and merge map-side, so memory
    stays bounded however large the tables; ``rsd`` 0.01 keeps estimates
    well within 5%.
    """
    cells = []
    for table, df in tables.items():
        arr = F.array(*[F.struct(F.lit(name).alias("column_name"),
                                 F.when(F.col(name).isNotNull(), F.xxhash64(F.col(name))).alias("h"))
                        for name in df.columns])
        cells.append(df.select(F.lit(table).alias("table_name"), F.inline(arr)))
    return (_union(cells).groupBy("table_name", "column_name")
            .agg(F.approx_count_distinct("h", rsd).cast("double").alias("approx_cardinality")))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
