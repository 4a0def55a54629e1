"""Mixing sources to target weights, in whole documents.

Every document gets a random key from a hash of its id and text, so the order inside a source is random and
yet the same in each run. A source that has to give more than it holds is taken as a whole as often as
that fits; the remainder is the beginning of the order, up to the exact budget.

The place of the cut comes from prefix sums in two steps: first over ranges of the key, then over the
documents of the one range that the budget ends in. No source is sorted in one task, and
texts aren't moved at all.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from semlake.llm.intermediate import written

#: Weights of the sources in the order of their names, from the start again when they run out.
WEIGHTS = (5, 2, 1)
#: How many times a source may be repeated.
MOST_EPOCHS = 3
#: A mix has a weight for each source, so there are few; more than this is an error.
MOST_SOURCES = 100_000
#: The keys of a source are summed over 2**12 ranges first.
RANGE_BITS = 12


def word_count(text: Column) -> Column:
    """Words as runs without ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS) -> dict[str | None, float]:
    """What each source has to give, so that all together give as much as they hold.

    Targets follow the weights, but none exceeds ``MOST_EPOCHS`` times its source; what is too much goes
    to the others by weight.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = dict(zip(names, cycle(weights), strict=False))
    left, total, result = set(names), float(sum(sizes.values())), {}
    while left:
        share = total / sum(weight[name] for name in left)
        full = {name for name in left if share * weight[name] > MOST_EPOCHS * sizes[name]}
        if not full:
            return result | {name: share * weight[name] for name in left}
        result |= {name: float(MOST_EPOCHS * sizes[name]) for name in full}
        total -= sum(result[name] for name in full)
        left -= full
    return result


def _plan(sized: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Per source: its size and target, whole epochs, and the last key of the epoch that is cut.

    Only one row per source reaches the driver.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("size")).limit(MOST_SOURCES + 1).collect()
    if len(totals) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources to mix")
    sizes = {row["source"]: row["size"] for row in totals}
    wanted = targets(sizes, weights)
    rows = []
    for name, size in sizes.items():
        epochs = int(wanted[name] // size) if size else 0
        rows.append((name, size, wanted[name], epochs, wanted[name] - epochs * size))
    plan = sized.sparkSession.createDataFrame(
        rows, "source string, source_size long, target double, epochs int, budget double")
    part = F.shiftright("key", 64 - RANGE_BITS).alias("part")
    before = Window.partitionBy("source").orderBy("part")
    ranges = sized.groupBy("source", part).agg(F.sum("size").alias("sum")).withColumn(
        "start", F.sum("sum").over(before) - F.col("sum"))
    last = (ranges.join(plan, ranges["source"].eqNullSafe(plan["source"]))
            .filter((F.col("start") < F.col("budget")) & (F.col("budget") <= F.col("start") + F.col("sum")))
            .select(ranges["source"].alias("name"), "part", F.col("budget") - F.col("start")).toDF("name", "last_part", "rest"))
    keys = (sized.withColumn("part", part).join(last, F.col("source").eqNullSafe(F.col("name")) & (F.col("part") == F.col("last_part")))
            .groupBy("name", "key", "rest").agg(F.sum("size").alias("size")))
    ends = F.sum("size").over(Window.partitionBy("name").orderBy("key"))
    # The document on which the budget ends is taken if at least half of it fits.
    cut = keys.withColumn("middle", ends - F.col("size") / 2).groupBy("name").agg(
        F.coalesce(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("key"))), F.min("key") - 1).alias("last_key"))
    return plan.join(cut, F.col("source").eqNullSafe(F.col("name")), "left").drop("name", "budget")


def _copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` (with ``source`` and ``key``) and how often the mix takes each.

    The plan has at most ``MOST_SOURCES`` rows, so it goes to every task, and a large source stays spread.
    """
    named = plan.withColumnRenamed("source", "plan_source")
    return rows.join(F.broadcast(named), F.col("source").eqNullSafe(F.col("plan_source"))).withColumn(
        "copies", F.col("epochs") + F.coalesce((F.col("key") <= F.col("last_key")).cast("int"), F.lit(0)))


def _sized(docs: DataFrame) -> DataFrame:
    return written(docs.select("doc_id", "source", _key().alias("key"), word_count(F.col("text")).alias("size")), "mix_sizes")


def _key() -> Column:
    return F.xxhash64(F.lit("mix"), "doc_id", "text")


def mixture(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Per document, how many of its words the mix takes, repeats counted.

    ``docs`` needs ``doc_id``, ``source`` and ``text``. Returned are ``doc_id``, ``size`` in words,
    ``source_size``, ``target`` and ``taken``. Each source gives its target to within half a document. Null is
    a source of its own, the last. Null and empty texts have no words. Only rows with
    the same id and text are taken alike; ids may repeat or be missing.
    """
    sized = _sized(docs)
    return _copies(sized, _plan(sized, weights)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``docs`` as the mix takes them: some repeated, some left out."""
    plan = _plan(_sized(docs), weights)
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "source", _key().alias("key"))
    return _copies(rows, plan).filter("copies > 0").select(
        "doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")
