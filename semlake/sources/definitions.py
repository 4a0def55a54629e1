"""Definition envelopes: choosing the current fetch and decoding its main part.

An item definition row holds ``definition.parts``: a list of
``{path, payload, payloadType}`` where ``payload`` is base64 of UTF-8 JSON.
The main part is ``report.json`` for reports and ``model.bim`` for semantic
models (the first such part in list order when several exist).

Choosing the current definition takes two steps. The newest ``fetched_at`` per
item comes from two narrow columns and is joined back to the scan, so payloads of
older fetches aren't moved. Among fetches of the same time, an aggregation on ``item_id``
picks the smallest main payload, a missing part last. It combines map-side, so an
item listed very many times is reduced before the shuffle. Decoding comes after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from semlake.functions.json import is_json, parse_json
from semlake.functions import schemas

MAIN_PART = {"Report": "report.json", "SemanticModel": "model.bim"}


def main_part_path(item_type: Column) -> Column:
    """Path of the main definition part for an item type."""
    expr = None
    for kind, path in MAIN_PART.items():
        expr = (F.when(item_type == kind, F.lit(path)) if expr is None
                else expr.when(item_type == kind, F.lit(path)))
    return expr


def with_main_part(defs: DataFrame) -> DataFrame:
    """Add ``part_path`` and ``main_payload`` (NULL when the main part is missing)."""
    path = main_part_path(F.col("item_type"))
    part = F.get(F.filter(F.col("definition.parts"), lambda p: p.getField("path") == path), 0)
    return defs.withColumn("_part", part).select(
        "*",
        F.col("_part.path").alias("part_path"),
        F.col("_part.payload").alias("main_payload"),
    ).drop("_part")


def current_definitions(defs: DataFrame, keep_definition: bool = False, decode: bool = False) -> DataFrame:
    """One row per ``item_id``: its latest fetch, ties to the smallest main payload.

    Output columns: item_id, workspace_id, display_name, item_type,
    fetched_at, part_path, main_payload (and the whole ``definition`` when
    ``keep_definition``; ``decoded`` and ``error`` when ``decode``). Exact
    repeats collapse to one row. Only the chosen fetch of each item is decoded.
    """
    newest = defs.groupBy("item_id").agg(F.max("fetched_at").alias("fetched_at"))
    rows = with_main_part(defs.select("item_id", *FETCH_COLUMNS[:4], "definition").join(newest, ["item_id", "fetched_at"]))
    columns = [*FETCH_COLUMNS, *(["definition"] if keep_definition else [])]
    current = (rows.groupBy("item_id").agg(latest_fetch(columns).alias("r"))
               .select("item_id", *[f"r.{name}" for name in columns]))
    return with_decoded(current) if decode else current


#: What is kept of a fetch besides its item.
FETCH_COLUMNS = ["workspace_id", "display_name", "item_type", "fetched_at", "part_path", "main_payload"]


def latest_fetch(columns: list[str]) -> Column:
    """Aggregate picking the current fetch of an item: the newest, then the smallest main payload.

    The smallest of structs that begin with this order; each holds its payload once.
    """
    order = [(-F.unix_micros("fetched_at")).alias("newest"), F.col("main_payload").isNull().alias("missing"), "main_payload"]
    return F.min(F.struct(*order, *[name for name in columns if name != "main_payload"]))


def with_decoded(df: DataFrame, payload: str = "main_payload") -> DataFrame:
    """Add ``decoded`` and ``error`` for the base64 JSON payload in column ``payload``.

    ``error`` is 'missing_part' when there is no payload, else 'not_base64'
    unless the payload is canonical base64 (the decoded bytes re-encode to
    exactly the payload), else 'not_utf8' unless the bytes are valid UTF-8,
    else 'not_json' unless the text parses as JSON, else NULL. ``decoded``
    is the text when error is NULL.

    Each step is its own column so every decode runs once per row. The first has a
    condition that Spark can't foresee, so that no later filter moves below the decode and repeats it.
    """
    p = F.col(payload)
    staged = (df.withColumn("_raw", F.when(F.spark_partition_id() >= 0, F.try_to_binary(p, F.lit("base64"))))
              .withColumn("_b64", F.col("_raw").isNotNull()
                          & (F.regexp_replace(F.base64(F.col("_raw")), "[\\r\\n]", "") == p))
              .withColumn("_text", F.when(F.col("_b64"), F.col("_raw").cast("string")))
              .withColumn("_utf8", F.is_valid_utf8(F.col("_text")))
              .withColumn("_json", F.when(F.col("_utf8"), is_json("_text"))))
    error = (F.when(p.isNull(), F.lit("missing_part"))
             .when(~F.col("_b64"), F.lit("not_base64"))
             .when(~F.col("_utf8"), F.lit("not_utf8"))
             .when(~F.col("_json"), F.lit("not_json")))
    return (staged.withColumn("error", error)
            .withColumn("decoded", F.when(F.col("error").isNull(), F.col("_text")))
            .drop("_raw", "_b64", "_text", "_utf8", "_json"))


def decode_definitions(defs: DataFrame) -> DataFrame:
    """Current definition of every item with its decoded main part or an error code.

    Columns: item_id, workspace_id, display_name, item_type, fetched_at,
    part_path, main_payload, decoded, error.
    """
    cur = current_definitions(defs)
    return with_decoded(cur).select(*cur.columns, "decoded", "error")


def current_models(defs: DataFrame) -> DataFrame:
    """Decodable current semantic models: model_id, model_name, workspace_id, script, doc."""
    dec = current_definitions(defs.filter(F.col("item_type") == "SemanticModel"), decode=True)
    return (dec.filter(F.col("decoded").isNotNull())
            .select(F.col("item_id").alias("model_id"), F.col("display_name").alias("model_name"),
                    "workspace_id", F.col("decoded").alias("script"),
                    parse_json("decoded", schemas.MODEL).alias("doc")))


def current_reports(defs: DataFrame) -> DataFrame:
    """Decodable current reports: report_id, report_name, workspace_id, doc."""
    dec = current_definitions(defs.filter(F.col("item_type") == "Report"), decode=True)
    return (dec.filter(F.col("decoded").isNotNull())
            .select(F.col("item_id").alias("report_id"), F.col("display_name").alias("report_name"),
                    "workspace_id", parse_json("decoded", schemas.REPORT).alias("doc")))


def encode_text(text: Column) -> Column:
    """base64 of the UTF-8 bytes of ``text``, on one line (no MIME line breaks)."""
    return F.regexp_replace(F.base64(F.encode(text, "UTF-8")), "[\\r\\n]", "")


def fetch_history(defs: DataFrame) -> DataFrame:
    """Per item: how often it was fetched, how many distinct main payloads, first and last fetch.

    Columns: item_id, item_type, fetches (rows, repeats included),
    distinct_payloads (distinct non-missing main payloads), first_fetched_at,
    last_fetched_at, current_error (decode error of the current fetch, NULL
    when it decodes).
    """
    rows = with_main_part(defs.select("item_id", "workspace_id", "display_name", "item_type", "fetched_at",
                                      "definition"))
    stats = (rows.groupBy("item_id")
             .agg(F.count(F.lit(1)).alias("fetches"),
                  F.count_distinct(F.sha2("main_payload", 256)).alias("distinct_payloads"),
                  F.min("fetched_at").alias("first_fetched_at"),
                  F.max("fetched_at").alias("last_fetched_at")))
    cur = decode_definitions(defs).select("item_id", "item_type", F.col("error").alias("current_error"))
    return cur.join(stats, "item_id").select("item_id", "item_type", "fetches", "distinct_payloads",
                                             "first_fetched_at", "last_fetched_at", "current_error")


def envelope(main_path: str, main_text: Column, side_path: str, side_text: Column) -> Column:
    """A definition envelope struct<parts> with a main part and one side part, both base64 inline."""
    def part(path: str, text: Column) -> Column:
        return F.struct(F.lit(path).alias("path"), encode_text(text).alias("payload"),
                        F.lit("InlineBase64").alias("payloadType"))
    return F.struct(F.array(part(main_path, main_text), part(side_path, side_text)).alias("parts"))
