"""Values of the measures that model definitions hold, over the lakehouse tables the models read.

All measures of all models are evaluated together. A formula is aggregates of single columns or
tables, with arithmetic around them. The aggregates are computed in one pass over the
rows. What is left of a formula, its form, has placeholders for aggregates and numbers; very many
measures share few forms, and each form becomes one Spark expression.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from semlake.plans.model_refresh import load_rows, partition_sources

AGGREGATES = ["SUM", "AVERAGE", "MIN", "MAX", "COUNT", "DISTINCTCOUNT", "COUNTROWS"]
#: An aggregate of 'Table'[Column], Table[Column] or a table; quotes and brackets in names are doubled.
CALL = (rf"(?i)\b({'|'.join(AGGREGATES)})\s*\(\s*(?:'((?:[^']|'')+)'|([\p{{L}}_][\p{{L}}\p{{N}}_]*))"
        r"\s*(?:\[((?:[^\]]|\]\])+)\])?\s*\)")
#: A number that isn't part of a name.
NUMBER = r"(?<![\p{L}\p{N}_.])\d+(?:\.\d+)?"
#: Day that dates are counted from in arithmetic, as seconds before 1970.
FIRST_DAY = -2_209_161_600
#: Forms that one projection evaluates; with more, several projections are put together.
FORMS_AT_ONCE = 50

TOKEN = re.compile(r"\s*(?:(?P<name>[^\W\d]\w*)|(?P<sign>[@#(),=+*/-]))")


class UnknownFormula(ValueError):
    """A formula that uses something else than aggregates, numbers, arithmetic, DIVIDE and variables."""


def form_column(form: str, values: Column, numbers: Column) -> Column:
    """The Spark expression for a form: ``@`` stands for the next of ``values``, ``#`` for the next of ``numbers``.

    A missing value counts as 0 in sums and differences unless both sides are missing, and a division by zero gives none.
    """
    tokens, at = [], 0
    while form[at:].strip():
        match = TOKEN.match(form, at)
        if match is None:
            raise UnknownFormula(f"can't read {form[at:].strip()[:20]!r}")
        tokens.append(match["name"] or match["sign"])
        at = match.end()
    tokens.append("")
    used = {"@": 0, "#": 0}
    variables: dict[str, Column] = {}

    def take(*wanted: str) -> str:
        if wanted and tokens[0].upper() not in wanted:
            raise UnknownFormula(f"{tokens[0] or 'the end'!r} instead of {' or '.join(wanted)}")
        return tokens.pop(0)

    def single() -> Column:
        token = take()
        if token in used:
            used[token] += 1
            return F.get(values if token == "@" else numbers, F.lit(used[token] - 1))
        if token == "-":
            return -single()
        if token == "(":
            inner = total()
            take(")")
            return inner
        if token.upper() == "DIVIDE":
            take("(")
            parts = [total()]
            while take(",", ")") == ",":
                parts.append(total())
            if len(parts) not in (2, 3):
                raise UnknownFormula(f"DIVIDE of {len(parts)} values")
            zero = F.coalesce(parts[1], F.lit(0.0)) == 0
            return F.when(zero, parts[2] if len(parts) == 3 else F.lit(None)).otherwise(F.try_divide(*parts[:2]))
        if token.lower() in variables:
            return variables[token.lower()]
        raise UnknownFormula(f"{token or 'the end'!r} isn't known")

    def factors() -> Column:
        result = single()
        while tokens[0] in ("*", "/"):
            result = result * single() if take() == "*" else F.try_divide(result, single())
        return result

    def total() -> Column:
        result = factors()
        while tokens[0] in ("+", "-"):
            sign, right = take(), factors()
            right = -right if sign == "-" else right
            result = F.coalesce(result + right, result, right)
        return result

    while tokens[0].upper() == "VAR":
        take()
        name = take().lower()
        take("=")
        variables[name] = total()
        if tokens[0].upper() != "VAR":
            take("RETURN")
    result = total()
    if tokens != [""]:
        raise UnknownFormula(f"{tokens[0]!r} after the end")
    return result


def stored_measures(models: DataFrame) -> DataFrame:
    """Every measure with its form, the ``numbers`` in it, and its aggregate ``calls`` (function, table, column)."""
    def name(call: Column, group: int, quote: str) -> Column:
        found = F.regexp_extract(call, CALL, group)
        return F.replace(found, F.lit(quote * 2), F.lit(quote))
    call = lambda text: F.struct(
        F.upper(F.regexp_extract(text, CALL, 1)).alias("function"),
        F.concat(name(text, 2, "'"), name(text, 3, "'")).alias("table_name"), name(text, 4, "]").alias("column_name"))
    shortened = F.regexp_replace("expression", CALL, "@")
    return (models.select("model_id", F.explode("doc.model.tables").alias("t"))
            .select("model_id", F.col("t.name").alias("table_name"), F.posexplode("t.measures").alias("place", "m"))
            .select("model_id", "table_name", "place", F.col("m.name").alias("measure_name"), F.col("m.expression").alias("expression"))
            .withColumns({"calls": F.transform(F.regexp_extract_all("expression", F.lit(CALL), F.lit(0)), call),
                          "numbers": F.transform(F.regexp_extract_all(shortened, F.lit(NUMBER), F.lit(0)), lambda n: n.cast("double")),
                          "form": F.trim(F.regexp_replace(F.regexp_replace(shortened, NUMBER, "#"), r"\s+", " "))}))


def column_facts(partitions: DataFrame, lakehouse_rows: DataFrame, needed: DataFrame) -> DataFrame:
    """What the aggregates of the ``needed`` columns (model_id, table_name, column_name) come from.

    One row per column; the one with an empty name counts the table's rows. Rows with a value that doesn't
    fit its column aren't part of a model table. Equal values are counted before anything else, so a hot table is
    no burden for a single task, and distinct values need no second pass.
    """
    names = needed.groupBy("model_id", "table_name").agg(F.collect_set("column_name").alias("names"))
    rows = load_rows(partitions.join(names.select("model_id", "table_name"), ["model_id", "table_name"], "left_semi"), lakehouse_rows)
    wanted = F.map_entries(F.map_filter("cells", lambda name, _: F.array_contains("names", name)))
    # One more entry without a name counts the row itself.
    entries = F.concat(F.array(F.struct(F.lit("").alias("column_name"), F.lit(None).cast("string").alias("value"))),
                       F.transform(wanted, lambda cell: F.struct(cell["key"].alias("column_name"), cell["value"].cast("string").alias("value"))))
    cells = (rows.filter("reason IS NULL").join(names, ["model_id", "table_name"])
             .select("model_id", "table_name", F.explode(entries).alias("cell")))
    counted = cells.groupBy("model_id", "table_name", "cell.column_name", "cell.value").agg(F.count("*").alias("n"))
    exact = F.col("value").try_cast("decimal(28,10)")
    number = F.coalesce(F.col("value").try_cast("double"), (F.unix_seconds(F.col("value").try_cast("timestamp")) - FIRST_DAY) / 86400)
    return counted.withColumn("number", number).groupBy("model_id", "table_name", "column_name").agg(
        F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("value_count"),
        F.count("*").alias("distinct_count"),
        # Decimal sums don't depend on the order of rows; only values too large for them are added up as doubles.
        F.when(F.count_if(exact.isNull() & F.col("number").isNotNull()) == 0, F.try_sum(exact * F.col("n")).cast("double"))
        .otherwise(F.sum(F.col("number") * F.col("n"))).alias("total"),
        F.min("number").alias("least"), F.max("number").alias("greatest"),
        F.min("value").alias("first_text"), F.max("value").alias("last_text"))


def _call_results(calls: DataFrame, columns: DataFrame, facts: DataFrame) -> DataFrame:
    """Each call's ``number`` and ``text`` (of texts, dates and truth values), or the ``problem`` with it."""
    key = ["model_id", "table_name", "column_name"]
    joined = calls.join(columns, key, "left").join(facts, key, "left")
    name = F.concat(F.lit("'"), "table_name", F.lit("'["), "column_name", F.lit("]"))
    function, kind = F.col("function"), F.col("data_type")
    extreme = function.isin("MIN", "MAX")
    takes_column = function != "COUNTROWS"
    problem = (F.when(takes_column != (F.col("column_name") != ""), F.concat(function, F.lit(" of the wrong kind of argument")))
               .when(kind.isNull(), F.concat(F.when(takes_column, name).otherwise(F.col("table_name")), F.lit(" isn't in the model")))
               .when(function.isin("SUM", "AVERAGE") & kind.isin("string", "boolean"), F.concat(function, F.lit(" of "), kind, F.lit(" column "), name))
               .when(extreme & (kind == "boolean"), F.concat(function, F.lit(" of boolean column "), name))
               .when(F.col("row_count").isNull(), F.concat(F.lit("no rows in "), "table_name"))
               .when(takes_column & (function != "DISTINCTCOUNT") & (F.col("value_count") == 0), F.concat(F.lit("no values in "), name)))
    number = (F.when(function == "COUNTROWS", F.col("row_count")).when(function == "COUNT", F.col("value_count"))
              .when(function == "DISTINCTCOUNT", F.col("distinct_count")).when(extreme & (kind == "string"), F.lit(None))
              .when(function == "SUM", F.col("total")).when(function == "AVERAGE", F.col("total") / F.col("value_count"))
              .when(function == "MIN", F.col("least")).when(function == "MAX", F.col("greatest")))
    text = F.when(extreme & kind.isin("string", "dateTime"), F.when(function == "MIN", F.col("first_text")).otherwise(F.col("last_text")))
    result = F.struct("at", F.when(problem.isNull(), number).cast("double").alias("number"), F.when(problem.isNull(), text).alias("text"),
                      problem.alias("problem"))
    return joined.groupBy("id").agg(F.array_sort(F.collect_list(result)).alias("results"))


def evaluate_stored_measures(models: DataFrame, lakehouse_rows: DataFrame) -> DataFrame:
    """The value of every measure of ``models`` over all rows of its model, or the reason why it has none.

    Columns: model_id, table_name, measure_name, ``value`` (numbers), ``text_value`` (texts and dates) and ``reason``. SUM, AVERAGE, MIN, MAX, COUNT,
    DISTINCTCOUNT (a missing value is one more) and COUNTROWS are known, with arithmetic, DIVIDE and VAR ... RETURN around them.
    Names and texts compare exactly.
    """
    measures = stored_measures(models).withColumn("id", F.struct("model_id", "table_name", "place"))
    partitions = partition_sources(models)
    tables = models.select("model_id", F.explode("doc.model.tables").alias("t")).select("model_id", F.col("t.name").alias("table_name"), "t.columns")
    columns = tables.select("model_id", "table_name", F.explode(F.concat(
        F.array(F.struct(F.lit("").alias("name"), F.lit("").alias("dataType"))),
        F.transform(F.coalesce("columns", F.array()), lambda c: F.struct(c["name"].alias("name"), c["dataType"].alias("dataType"))))).alias("c")).groupBy(
        "model_id", "table_name", F.col("c.name").alias("column_name")).agg(F.first("c.dataType").alias("data_type"))
    calls = measures.select("id", "model_id", F.posexplode("calls").alias("at", "call")).select("id", "model_id", "at", "call.*")
    needed = calls.select("model_id", "table_name", "column_name").distinct()
    results = _call_results(calls, columns, column_facts(partitions, lakehouse_rows, needed))

    joined = measures.join(results, "id", "left").withColumn("results", F.coalesce("results", F.array()))
    numbers, texts = F.col("results.number"), F.col("results.text")
    problems = F.array_join(F.array_distinct(F.array_compact("results.problem")), "; ")
    # As few as there are ways to write a formula, however many measures there are.
    forms = sorted(row["form"] for row in measures.select("form").distinct().collect() if row["form"] is not None)
    value, reason, parts = F, F, []
    for start in range(0, len(forms) or 1, FORMS_AT_ONCE):
        value, reason = F.when(F.lit(False), F.lit(None).cast("double")), F.when(F.col("form").isNull(), "no expression")
        some = forms[start:start + FORMS_AT_ONCE]
        for form in some:
            same = F.col("form") == form
            try:
                value = value.when(same, form_column(form, numbers, F.col("numbers")))
            except UnknownFormula as unknown:
                reason = reason.when(same, str(unknown))
        chosen = F.col("form").isin(some) if start else F.col("form").isNull() | F.col("form").isin(some)
        parts.append(joined.filter(chosen).withColumns({"value": value, "unknown": reason}))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    alone = F.when(F.col("form") == "@", F.get(texts, F.lit(0)))
    why = (F.when(F.col("unknown").isNotNull(), F.col("unknown")).when(problems != "", problems)
           .when(F.col("value").isNull() & alone.isNull(), F.when(F.exists(texts, lambda t: t.isNotNull()), "text where a number is needed")
                 .otherwise("division by zero")))
    return found.withColumn("reason", why).select(
        "model_id", "table_name", "measure_name", F.when(F.col("reason").isNull() & alone.isNull(), F.col("value")).alias("value"),
        F.when(F.col("reason").isNull(), alone).alias("text_value"), "reason")
