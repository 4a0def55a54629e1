"""Named jobs over a folder of estate tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` (one ``<name>.parquet`` per table) and returns a DataFrame.
Jobs that also write tables (maintenance, streaming) accept ``out_dir``;
by default they write under the session's shared folder
(``spark.checkpoint.dir``, else the warehouse).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from semlake.operators import catalog, diagnostics, estate, measures, model_checks, references, refresh, semantic, storage
from semlake.operators import reports as reports_op
from semlake.plans import changes, maintenance, model_refresh, retry
from semlake.session import run_dir
from semlake.sources import definitions, pages
from semlake.sources.tables import read_table


def _models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return definitions.current_models(read_table(spark, tables_dir, "item_definitions"))


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return definitions.current_reports(read_table(spark, tables_dir, "item_definitions"))


def _decoded_once(models_or_reports: DataFrame, job: str) -> DataFrame:
    """Documents written to the shared folder, for jobs that go through them several times."""
    spark = models_or_reports.sparkSession
    path = run_dir(spark, job)
    models_or_reports.drop("script").write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- definitions

def decode_definitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's current main definition part, decoded, or the reason it cannot be."""
    dec = definitions.decode_definitions(read_table(spark, tables_dir, "item_definitions"))
    return dec.select("item_id", "item_type", "part_path", "decoded", "error")


# ---------------------------------------------------------------- model catalog

def list_models(spark, tables_dir):
    """Semantic models with default mode, lake behaviour and compatibility level."""
    return catalog.list_models(_models(spark, tables_dir))


def model_script(spark, tables_dir):
    """The decoded definition text of each model, byte for byte."""
    return catalog.model_script(_models(spark, tables_dir))


def list_datasources(spark, tables_dir):
    """Data sources declared by each model: name, type, connection."""
    return catalog.list_datasources(_models(spark, tables_dir))


def list_tables(spark, tables_dir):
    """Tables of each model with hidden flag (false when absent), data category and description."""
    return catalog.list_tables(_models(spark, tables_dir))


def list_columns(spark, tables_dir):
    """Columns of every model table with their data types; names kept exactly."""
    return catalog.list_columns(_models(spark, tables_dir))


def list_partitions(spark, tables_dir):
    """Partitions of every model table with storage mode and source query."""
    return catalog.list_partitions(_models(spark, tables_dir))


def list_measures(spark, tables_dir):
    """Measures of every model with owning table and expression as stored."""
    return catalog.list_measures(_models(spark, tables_dir))


def list_hierarchies(spark, tables_dir):
    """Hierarchy levels of every model table, with their zero-based position."""
    return catalog.list_hierarchies(_models(spark, tables_dir))


def list_relationships(spark, tables_dir):
    """Relationships of every model as from and to table and column."""
    return catalog.list_relationships(_models(spark, tables_dir))


def list_roles(spark, tables_dir):
    """Security roles of every model, one row per member (NULL member when none)."""
    return catalog.list_roles(_models(spark, tables_dir))


def list_row_security(spark, tables_dir):
    """Row filter expression of every role and table in every model."""
    return catalog.list_row_security(_models(spark, tables_dir))


def list_calculation_items(spark, tables_dir):
    """Items of every calculation group, with their zero-based position."""
    return catalog.list_calculation_items(_models(spark, tables_dir))


def list_perspectives(spark, tables_dir):
    """Members of every perspective: table, object name and object type."""
    return catalog.list_perspectives(_models(spark, tables_dir))


def list_translations(spark, tables_dir):
    """Translated captions of model objects per culture."""
    return catalog.list_translations(_models(spark, tables_dir))


def list_expressions(spark, tables_dir):
    """Shared expressions (parameters and source queries) of every model."""
    return catalog.list_expressions(_models(spark, tables_dir))


def list_annotations(spark, tables_dir):
    """Annotations on models and on their tables."""
    return catalog.list_annotations(_models(spark, tables_dir))


def format_expressions(spark, tables_dir):
    """Measure expressions and partition queries rewritten for HTML display."""
    return catalog.format_expressions(_models(spark, tables_dir))


# ---------------------------------------------------------------- report shredding

def report_summary(spark, tables_dir):
    """Per report: page, custom visual, theme, image and report-filter counts."""
    return reports_op.report_summary(_reports(spark, tables_dir))


def report_pages(spark, tables_dir):
    """One row per report page: size, type, visibility, background, wallpaper, alignment, counts."""
    return reports_op.report_pages(_reports(spark, tables_dir))


def report_visuals(spark, tables_dir):
    """One row per visual container: type, title, position, flags, field count, alt text, slicer type."""
    return reports_op.report_visuals(_reports(spark, tables_dir))


def report_filters(spark, tables_dir):
    """Report-level filters of every report with the model field each binds."""
    return reports_op.report_filters(_reports(spark, tables_dir))


def page_filters(spark, tables_dir):
    """Page-level filters of every report page with the model field each binds."""
    return reports_op.page_filters(_reports(spark, tables_dir))


def visual_filters(spark, tables_dir):
    """Visual-level filters with the bound field and the visual's own title."""
    return reports_op.visual_filters(_reports(spark, tables_dir))


def visual_objects(spark, tables_dir):
    """Model fields each visual uses, per projection slot, with active and sparkline flags."""
    return reports_op.visual_objects(_reports(spark, tables_dir))


def visual_interactions(spark, tables_dir):
    """Visual-to-visual interaction settings per page with their type names."""
    return reports_op.visual_interactions(_reports(spark, tables_dir))


def report_bookmarks(spark, tables_dir):
    """Bookmarks with their active page and each visual's hidden state."""
    return reports_op.report_bookmarks(_reports(spark, tables_dir))


def custom_visuals(spark, tables_dir):
    """Custom visuals each report declares and whether any of its visuals uses them."""
    return reports_op.custom_visuals(_reports(spark, tables_dir))


def report_themes(spark, tables_dir):
    """Theme files packaged with each report."""
    return reports_op.report_themes(_reports(spark, tables_dir))


def report_images(spark, tables_dir):
    """Image files packaged with each report."""
    return reports_op.report_images(_reports(spark, tables_dir))


def visual_type_usage(spark, tables_dir):
    """How often each visual type is used across all reports."""
    return reports_op.visual_type_usage(reports_op.report_visuals(_reports(spark, tables_dir)))


def report_field_lineage(spark, tables_dir):
    """Fields used by report visuals, checked against each report's bound model."""
    fields = reports_op.visual_objects(_reports(spark, tables_dir))
    items = read_table(spark, tables_dir, "catalog_items")
    return reports_op.report_field_lineage(fields, items, _models(spark, tables_dir))


def unused_model_objects(spark, tables_dir):
    """Model columns and measures that no bound report uses in a visual or filter."""
    uses = reports_op.field_uses(_reports(spark, tables_dir))
    items = read_table(spark, tables_dir, "catalog_items")
    return reports_op.unused_model_objects(_models(spark, tables_dir), uses, items)


# ---------------------------------------------------------------- storage diagnostics

def _column_sizes(spark, tables_dir):
    return storage.column_sizes(read_table(spark, tables_dir, "storage_columns"),
                                read_table(spark, tables_dir, "storage_segments"),
                                read_table(spark, tables_dir, "column_dictionaries"))


def column_sizes(spark, tables_dir):
    """Per model column: hierarchy, dictionary, data and total size with residency and temperature."""
    return _column_sizes(spark, tables_dir).select(
        "model_id", "column_id", "table_name", "column_name", "hierarchy_size", "dictionary_size",
        "data_size", "first_segment_size", "total_size", "is_resident", "temperature", "last_accessed")


def audit_model_memory(spark, tables_dir, out_dir=None):
    """Per model: column count, total storage and the part held in memory.

    Writes the per-column size table first, then the per-model table computed
    from it, both under a fresh run folder; returns the per-model table.
    """
    folder = run_dir(spark, "audit_model_memory", out_dir)
    _column_sizes(spark, tables_dir).write.mode("errorifexists").parquet(f"{folder}/column_sizes")
    storage.model_memory(spark.read.parquet(f"{folder}/column_sizes")) \
        .write.mode("errorifexists").parquet(f"{folder}/model_memory")
    return spark.read.parquet(f"{folder}/model_memory")


def largest_models(spark, tables_dir):
    """The twenty models with the largest total column storage."""
    return storage.largest_models(storage.model_memory(_column_sizes(spark, tables_dir)), 20)


def list_columns_extended(spark, tables_dir):
    """Model columns from the definitions with their storage figures."""
    listed = catalog.list_columns(_models(spark, tables_dir))
    return storage.columns_extended(listed, _column_sizes(spark, tables_dir))


def hot_columns(spark, tables_dir):
    """Data columns of each model ranked by temperature, hottest first."""
    return storage.hot_columns(read_table(spark, tables_dir, "column_dictionaries"))


def system_view_query(spark, tables_dir):
    """Non-row-number data columns with dictionary facts, hottest first."""
    return storage.system_view_query(read_table(spark, tables_dir, "column_dictionaries"))


def resident_columns(spark, tables_dir):
    """Columns in memory now (the snapshot re-warmed after a refresh)."""
    return storage.resident_columns(read_table(spark, tables_dir, "column_dictionaries"))


def model_memory_by_capacity(spark, tables_dir):
    """Total and in-memory model storage summed by capacity."""
    memory = storage.model_memory(_column_sizes(spark, tables_dir))
    return storage.model_memory_by_capacity(memory, read_table(spark, tables_dir, "catalog_items"),
                                            read_table(spark, tables_dir, "workspaces"),
                                            read_table(spark, tables_dir, "capacities"))


# ---------------------------------------------------------------- model diagnostics

def evaluate_model_measures(spark, tables_dir):
    """The value of every stored measure over its model's lakehouse rows, or the reason why it has none."""
    models = _decoded_once(_models(spark, tables_dir), "evaluate_model_measures")
    return measures.evaluate_stored_measures(models, read_table(spark, tables_dir, "lakehouse_rows"))


def lake_mode_models(spark, tables_dir):
    """Whether each model reads lake tables directly (any DirectLake partition)."""
    return diagnostics.lake_mode_models(_models(spark, tables_dir))


def model_sql_endpoint(spark, tables_dir):
    """SQL endpoint host and database id of lake-mode models, from their DatabaseQuery."""
    return diagnostics.model_sql_endpoint(_models(spark, tables_dir))


def lake_source_tables(spark, tables_dir):
    """Table, partition and source of every DirectLake partition."""
    return diagnostics.lake_source_tables(_models(spark, tables_dir))


def fallback_reasons(spark, tables_dir):
    """Every fallback capture labelled with its reason text."""
    return diagnostics.fallback_reasons(read_table(spark, tables_dir, "fallback_status"))


def tables_to_frame(spark, tables_dir):
    """Per model, the tables whose latest fallback capture says they need framing."""
    return diagnostics.tables_to_frame(read_table(spark, tables_dir, "fallback_status"))


def list_synonyms(spark, tables_dir):
    """Linguistic synonyms per culture, entity and lower-cased term, with the bound object's type."""
    return diagnostics.list_synonyms(_models(spark, tables_dir))


def relationship_reachability(spark, tables_dir):
    """Tables reachable from each model table along relationships, with fewest hops."""
    return diagnostics.relationship_reachability(_models(spark, tables_dir))


# ---------------------------------------------------------------- estate

def list_items(spark, tables_dir):
    """All reports of the estate with their workspace and bound model."""
    return estate.list_items(read_table(spark, tables_dir, "catalog_items"), "Report")


def list_workspaces(spark, tables_dir, names=None):
    """Workspaces sorted by name then id, optionally only those named in ``names``."""
    return estate.list_workspaces(read_table(spark, tables_dir, "workspaces"), names)


def resolve_ids(spark, tables_dir):
    """Model names in change requests resolved to model item ids in their workspace."""
    return estate.resolve_model_ids(read_table(spark, tables_dir, "change_requests"),
                                    read_table(spark, tables_dir, "catalog_items"))


def workspace_capacities(spark, tables_dir):
    """Workspaces with their capacity's SKU, region and state (capacity ids compared ignoring case)."""
    return estate.workspace_capacities(read_table(spark, tables_dir, "workspaces"),
                                       read_table(spark, tables_dir, "capacities"))


def html_table_rows(spark, tables_dir):
    """Cells of the first HTML table of each stored limits page, named by header."""
    return pages.html_table_rows(read_table(spark, tables_dir, "limit_pages"))


def sku_guardrails(spark, tables_dir):
    """Capacity limits per SKU from the stored limits pages."""
    return estate.sku_guardrails(read_table(spark, tables_dir, "limit_pages"))


def workspace_guardrails(spark, tables_dir):
    """For each workspace on a capacity, the limits row of its SKU from the latest page."""
    return estate.workspace_guardrails(read_table(spark, tables_dir, "workspaces"),
                                       read_table(spark, tables_dir, "capacities"),
                                       read_table(spark, tables_dir, "limit_pages"))


def lakehouse_details(spark, tables_dir):
    """Lakehouse properties flattened, with the SQL endpoint connection expression."""
    return estate.lakehouse_details(read_table(spark, tables_dir, "service_responses"),
                                    read_table(spark, tables_dir, "workspaces"))


def storage_accounts(spark, tables_dir):
    """Dataflow storage accounts listed by the tenant."""
    return estate.storage_accounts(read_table(spark, tables_dir, "service_responses"))


def table_inventory(spark, tables_dir):
    """Lakehouse tables from every page of the table listings."""
    return estate.table_inventory(read_table(spark, tables_dir, "service_responses"))


def estate_item_counts(spark, tables_dir):
    """Distinct items of each type per workspace."""
    return estate.estate_item_counts(read_table(spark, tables_dir, "catalog_items"),
                                     read_table(spark, tables_dir, "workspaces"))


# ---------------------------------------------------------------- refresh history

def refresh_request_status(spark, tables_dir):
    """Current status of every refresh request from its status events."""
    return refresh.request_status(read_table(spark, tables_dir, "refresh_log"))


def refresh_failure_summary(spark, tables_dir):
    """Per model and month of first status: requests completed, failed and unfinished."""
    return refresh.failure_summary(refresh.request_status(read_table(spark, tables_dir, "refresh_log")))


def refresh_duration_percentiles(spark, tables_dir):
    """Approximate median and 95th percentile of completed refresh durations per model."""
    return refresh.duration_percentiles(refresh.request_status(read_table(spark, tables_dir, "refresh_log")))


# ---------------------------------------------------------------- semantic queries on the star schema

STAR_TABLES = ["region", "nation", "customer", "supplier", "part", "orders", "lineitem"]


def star_model(spark, tables_dir) -> semantic.SemanticModel:
    """The order star schema as a semantic model with a ``revenue`` measure.

    revenue = sum of price x (1 - discount), price and discount rounded half
    up to 2 decimals first and multiplied exactly as decimals.
    """
    tables = {t: read_table(spark, tables_dir, t) for t in ("lineitem", "orders", "customer", "nation", "region")}
    rels = [semantic.Relationship("lineitem", "l_orderkey", "orders", "o_orderkey"),
            semantic.Relationship("orders", "o_custkey", "customer", "c_custkey"),
            semantic.Relationship("customer", "c_nationkey", "nation", "n_nationkey"),
            semantic.Relationship("nation", "n_regionkey", "region", "r_regionkey")]

    def revenue():
        price = F.col("l_extendedprice").cast("decimal(18,2)")
        discount = F.col("l_discount").cast("decimal(18,2)")
        return price * (F.lit(1).cast("decimal(18,2)") - discount)

    return semantic.SemanticModel(tables, rels, {"revenue": semantic.Measure("lineitem", revenue, "sum")})


def evaluate_measure(spark, tables_dir):
    """Revenue by region name and order year along the star schema."""
    model = star_model(spark, tables_dir)
    model.tables["orders"] = model.tables["orders"].select(
        "o_orderkey", "o_custkey", F.year("o_orderdate").cast("int").alias("order_year"))
    out = semantic.evaluate_measure(model, "revenue", ["region[r_name]", "orders[order_year]"],
                                    names=["region_name", "order_year"])
    return out.select("region_name", "order_year", F.col("revenue").cast("decimal(38,4)").alias("revenue"))


def summarize_total(spark, tables_dir):
    """Grand total of revenue under the column name total_revenue."""
    out = semantic.summarize_total(star_model(spark, tables_dir), "revenue", "total_revenue")
    return out.select(F.col("total_revenue").cast("decimal(38,4)").alias("total_revenue"))


def summarize_columns(spark, tables_dir):
    """Distinct (order status, order priority) combinations present in orders."""
    return semantic.summarize_columns(read_table(spark, tables_dir, "orders"),
                                      ["o_orderstatus", "o_orderpriority"], ["order_status", "order_priority"])


def top_n(spark, tables_dir):
    """The ten orders with the highest total price."""
    order = [F.col("o_totalprice").desc_nulls_last(), F.col("o_orderkey").asc()]
    return semantic.top_n(read_table(spark, tables_dir, "orders"), 10, order,
                          ["o_orderkey", "o_custkey", "o_totalprice", "o_orderdate"])


def select_columns(spark, tables_dir):
    """Customers projected to key, name and segment under new names."""
    return semantic.select_columns(read_table(spark, tables_dir, "customer"),
                                   {"c_custkey": "customer_key", "c_name": "customer_name",
                                    "c_mktsegment": "segment"})


def filter_rows(spark, tables_dir):
    """Finished, urgent orders: conjoined equality filters over a projection."""
    projected = read_table(spark, tables_dir, "orders").select(
        "o_orderkey", "o_custkey", "o_totalprice", "o_orderdate", "o_orderstatus", "o_orderpriority")
    return semantic.filter_rows(projected, {"o_orderstatus": "F", "o_orderpriority": "1-URGENT"}).select(
        "o_orderkey", "o_custkey", "o_totalprice", "o_orderdate")


def read_table_preview(spark, tables_dir):
    """Repeatable preview of the orders table: its first 100 rows by key."""
    return semantic.read_preview(read_table(spark, tables_dir, "orders"), ["o_orderkey"], 100)


def column_statistics(spark, tables_dir):
    """Exact cardinality and NULL count of every star-schema column, highest first."""
    return semantic.column_statistics({t: read_table(spark, tables_dir, t) for t in STAR_TABLES})


def column_statistics_approx(spark, tables_dir):
    """Estimated cardinality of every star-schema column (HyperLogLog++)."""
    return semantic.column_statistics_approx({t: read_table(spark, tables_dir, t) for t in STAR_TABLES})


# ---------------------------------------------------------------- change requests (write tables)

def apply_measure_changes(spark, tables_dir, out_dir=None):
    """Apply add/update measure requests in order; writes outcomes, changed definitions and rejects.

    Outputs under a fresh run folder: ``outcomes`` (one row per request),
    ``changed_definitions`` (re-encoded model definitions with the accepted
    edits) and ``rejected_requests``. Returns the written outcomes.
    """
    defs = read_table(spark, tables_dir, "item_definitions")
    models = changes.decodable_models(defs)
    folder = run_dir(spark, "apply_measure_changes", out_dir)
    changes.measure_change_outcomes(read_table(spark, tables_dir, "change_requests"), models) \
        .write.mode("errorifexists").parquet(f"{folder}/outcomes")
    outcomes = spark.read.parquet(f"{folder}/outcomes")
    changes.changed_model_definitions(models, defs, changes.measure_edits(outcomes)) \
        .write.mode("errorifexists").parquet(f"{folder}/changed_definitions")
    outcomes.filter(~F.col("outcome").isin("added", "updated")) \
        .write.mode("errorifexists").parquet(f"{folder}/rejected_requests")
    return outcomes.select("request_id", "action", "model_id", "outcome")


def deploy_model_definitions(spark, tables_dir, out_dir=None):
    """Build and write create-or-replace envelopes for requested blank models."""
    folder = run_dir(spark, "deploy_model_definitions", out_dir)
    changes.blank_model_envelopes(read_table(spark, tables_dir, "change_requests")) \
        .write.mode("errorifexists").parquet(f"{folder}/envelopes")
    envelopes = spark.read.parquet(f"{folder}/envelopes")
    changes.envelope_rows(envelopes, read_table(spark, tables_dir, "catalog_items")) \
        .write.mode("errorifexists").parquet(f"{folder}/deployed_definitions")
    return envelopes.select("workspace_id", "model_name", "compatibility_level", "model_json",
                            "model_payload", "settings_payload")


def rebind_reports(spark, tables_dir, out_dir=None):
    """Resolve rebind requests, write the new report bindings, return one outcome per request."""
    items = read_table(spark, tables_dir, "catalog_items")
    folder = run_dir(spark, "rebind_reports", out_dir)
    changes.rebind_outcomes(read_table(spark, tables_dir, "change_requests"), items) \
        .write.mode("errorifexists").parquet(f"{folder}/outcomes")
    outcomes = spark.read.parquet(f"{folder}/outcomes")
    changes.rebound_bindings(outcomes, items).write.mode("errorifexists").parquet(f"{folder}/report_bindings")
    return outcomes.select("request_id", "report_id", "target_model_id", "outcome")


# ---------------------------------------------------------------- maintenance sequences

def refresh_models(spark, tables_dir, out_dir=None):
    """Reload every table of every model from its lakehouse table; rows loaded and refused per partition."""
    return model_refresh.refresh_models(spark, _models(spark, tables_dir), read_table(spark, tables_dir, "lakehouse_rows"),
                                        run_dir(spark, "refresh_models", out_dir))


def _reload(spark, tables_dir, store, tables):
    model_refresh.refresh_models(spark, _models(spark, tables_dir), read_table(spark, tables_dir, "lakehouse_rows"), store,
                                 only=tables.select("model_id", "table_name").distinct())


def frame_fallback_tables(spark, tables_dir, refresh=None, out_dir=None):
    """Reload exactly the tables whose latest fallback capture says they need framing; returns them per model.

    Tables are loaded from the lakehouse rows, or by a ``refresh(model_id, tables)`` callable where one is given.
    """
    fallback = read_table(spark, tables_dir, "fallback_status")
    folder = run_dir(spark, "frame_fallback_tables", out_dir)
    if refresh is not None:
        return maintenance.frame_fallback_tables(spark, fallback, refresh, f"{folder}/refresh_log",
                                                 labels_path=f"{folder}/fallback_labels")
    diagnostics.fallback_reasons(fallback).write.parquet(f"{folder}/fallback_labels")
    _reload(spark, tables_dir, folder, diagnostics.framing_lists(fallback).select("model_id", F.explode("tables").alias("table_name")))
    return diagnostics.tables_to_frame(fallback)


def warm_resident_columns(spark, tables_dir, refresh=None, read=None, log_table=None, out_dir=None):
    """Save which columns are in memory, refresh their models, then read those columns again; returns them.

    With ``refresh`` and ``read`` callables these do the work, else the lakehouse rows are loaded.
    """
    dictionaries = read_table(spark, tables_dir, "column_dictionaries")
    folder = run_dir(spark, "warm_resident_columns", out_dir)
    if refresh is not None and read is not None:
        return maintenance.warm_resident_columns(spark, dictionaries, refresh, read, log_table or "refresh_requests",
                                                 f"{folder}/snapshot")[0]
    storage.resident_columns(dictionaries).write.parquet(f"{folder}/snapshot")
    snapshot = spark.read.parquet(f"{folder}/snapshot")
    models = _models(spark, tables_dir).join(snapshot.select("model_id").distinct(), "model_id", "left_semi")
    model_refresh.refresh_models(spark, models, read_table(spark, tables_dir, "lakehouse_rows"), folder)
    model_refresh.warm_columns(spark, snapshot, folder)
    return snapshot


def warm_perspective_columns(spark, tables_dir, out_dir=None):
    """Load the tables of all perspectives and read their columns, with the keys of relationships inside; returns them."""
    folder = run_dir(spark, "warm_perspective_columns", out_dir)
    diagnostics.warm_perspective_columns(_models(spark, tables_dir)).write.parquet(f"{folder}/columns")
    columns = spark.read.parquet(f"{folder}/columns")
    _reload(spark, tables_dir, folder, columns)
    model_refresh.warm_columns(spark, columns, folder)
    return columns


def refresh_arrival_lag(spark, tables_dir):
    """Per model, how late refresh status events arrive (for sizing streaming state)."""
    return refresh.arrival_lag(read_table(spark, tables_dir, "refresh_log"))


def model_table_sizes(spark, tables_dir):
    """Storage per model table, with the part held in memory."""
    return storage.table_sizes(_column_sizes(spark, tables_dir))


def definition_fetch_history(spark, tables_dir):
    """Per item: fetch count, distinct payload versions, first/last fetch and the current decode error."""
    return definitions.fetch_history(read_table(spark, tables_dir, "item_definitions"))


def resolve_names(spark, tables_dir):
    """Names and workspaces of the models in the refresh log, and the ids each workspace name leads back to."""
    return estate.resolve_names(*[read_table(spark, tables_dir, name) for name in ("refresh_log", "catalog_items", "workspaces")])


def table_freshness(spark, tables_dir):
    """When each model table was last loaded in full, judged by its stalest partition."""
    return refresh.table_freshness(list_partitions(spark, tables_dir), refresh_request_status(spark, tables_dir))


def guardrail_headroom(spark, tables_dir):
    """How close each lake-mode model comes to the limits of its workspace's capacity."""
    lake = lake_mode_models(spark, tables_dir).filter("is_direct_lake").select("model_id")
    items = read_table(spark, tables_dir, "catalog_items").select(F.col("item_id").alias("model_id"), "workspace_id").distinct()
    return storage.guardrail_headroom(lake.join(items, "model_id"), workspace_guardrails(spark, tables_dir),
                                      read_table(spark, tables_dir, "storage_segments"), audit_model_memory(spark, tables_dir))


def removable_columns(spark, tables_dir):
    """Columns that neither reports nor their own model need, with the storage that dropping them frees."""
    models = _decoded_once(_models(spark, tables_dir), "removable_columns")
    unused = reports_op.unused_model_objects(models, reports_op.field_uses(_reports(spark, tables_dir)), read_table(spark, tables_dir, "catalog_items"))
    return references.removable_columns(unused, models, _column_sizes(spark, tables_dir))


def warm_columns_report(spark, tables_dir):
    """Per table, the resident columns that its lakehouse rows have and lack, and the rows read."""
    return model_refresh.warm_columns_report(resident_columns(spark, tables_dir), read_table(spark, tables_dir, "lakehouse_rows"))


def retry_failed_refreshes(spark, tables_dir, store=None):
    """Reload what failed refreshes left stale, in one request per model; ``store`` holds the rows (by default a new folder)."""
    return retry.reload(spark, retry.stale_scopes(refresh_request_status(spark, tables_dir)),
                        read_table(spark, tables_dir, "lakehouse_rows"), store or run_dir(spark, "retry_failed_refreshes"))


def rebind_impact(spark, tables_dir):
    """Which fields the target model of each possible rebind lacks, and how many visuals would break."""
    rebinds = changes.rebind_outcomes(read_table(spark, tables_dir, "change_requests"), read_table(spark, tables_dir, "catalog_items"))
    return reports_op.rebind_impact(rebinds.filter("outcome = 'rebound'").select("request_id", "report_id", "target_model_id"),
                                    _reports(spark, tables_dir), _models(spark, tables_dir))


def lakehouse_schema_drift(spark, tables_dir):
    """Where lakehouse tables no longer match the models that read them."""
    models = _decoded_once(_models(spark, tables_dir), "lakehouse_schema_drift")
    return model_checks.lakehouse_schema_drift(models, read_table(spark, tables_dir, "lakehouse_rows"))


def overlapping_visuals(spark, tables_dir):
    """Visuals that cover each other on a report page, with the shared area."""
    return reports_op.overlapping_visuals(_decoded_once(_reports(spark, tables_dir), "overlapping_visuals"))


def peak_refresh_load(spark, tables_dir):
    """Per capacity, the most refreshes that ran at the same time, and when."""
    return refresh.peak_refresh_load(refresh_request_status(spark, tables_dir), read_table(spark, tables_dir, "catalog_items"),
                                     workspace_capacities(spark, tables_dir).select("workspace_id", "capacity_id"))
