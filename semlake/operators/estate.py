"""Estate inventory: workspaces, items, capacities, limits and service responses.

Inputs are exported listings (``workspaces``, ``catalog_items``,
``capacities``, ``limit_pages``) and raw JSON bodies (``service_responses``).
Capacity ids are compared ignoring letter case on both sides. Small
dimension tables (capacities, limits) are joined with ordinary joins; Spark
broadcasts them only when its size statistics say they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from semlake.functions.json import is_json, parse_json
from semlake.functions import schemas
from semlake.sources.pages import limits_rows


def list_items(items: DataFrame, item_type: str = "Report", workspace_id: int | None = None) -> DataFrame:
    """Items of one type (optionally in one workspace), repeated listing rows once."""
    rows = items.filter(F.col("item_type") == item_type)
    if workspace_id is not None:
        rows = rows.filter(F.col("workspace_id") == workspace_id)
    return rows.select("item_id", "workspace_id", "display_name", "model_id").distinct()


def list_workspaces(workspaces: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Workspaces sorted by name then id, optionally only those with one of ``names``."""
    rows = workspaces if names is None else workspaces.filter(F.col("workspace_name").isin(names))
    return rows.select("workspace_id", "workspace_name", "capacity_id", "workspace_type", "state") \
        .orderBy("workspace_name", "workspace_id")


def resolve_model_ids(requests: DataFrame, items: DataFrame) -> DataFrame:
    """Model names of requests resolved to item ids within their workspace.

    model_id is the smallest matching item id; match_count the number of
    distinct matches (0 when none).
    """
    wanted = requests.select("workspace_id", "model_name").distinct()
    return resolve_names_to_ids(wanted, items, "SemanticModel", "model_name", "model_id") \
        .select("workspace_id", "model_name", "model_id", "match_count")


def resolve_names_to_ids(requests: DataFrame, items: DataFrame, item_type: str, name_col: str = "name",
                         out_col: str = "item_id") -> DataFrame:
    """Item names of ``requests`` (workspace_id, ``name_col``) resolved to ids of one item type.

    The first match (smallest id) wins; ``match_count`` says how many there were.
    """
    candidates = (items.filter(F.col("item_type") == item_type)
                  .groupBy("workspace_id", F.col("display_name").alias(name_col))
                  .agg(F.min("item_id").alias(out_col), F.count_distinct("item_id").alias("match_count")))
    return (requests.join(candidates, ["workspace_id", name_col], "left")
            .withColumn("match_count", F.coalesce(F.col("match_count"), F.lit(0)).cast("long")))


def resolve_ids_to_names(requests: DataFrame, items: DataFrame, id_col: str = "item_id") -> DataFrame:
    """Item ids of ``requests`` resolved to display name, type and workspace (NULL when unknown)."""
    names = (items.groupBy(F.col("item_id").alias(id_col))
             .agg(F.min("display_name").alias("display_name"), F.min("item_type").alias("item_type"),
                  F.min("workspace_id").alias("item_workspace_id")))
    return requests.join(names, id_col, "left")


def resolve_workspace_names(requests: DataFrame, workspaces: DataFrame, name_col: str = "workspace_name") -> DataFrame:
    """Workspace names resolved to ids (smallest id when names repeat) with a match count."""
    ids = (workspaces.groupBy(F.col("workspace_name").alias(name_col))
           .agg(F.min("workspace_id").alias("workspace_id"), F.count(F.lit(1)).alias("match_count")))
    return (requests.join(ids, name_col, "left")
            .withColumn("match_count", F.coalesce(F.col("match_count"), F.lit(0)).cast("long")))


def resolve_names(log: DataFrame, items: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Per model of a refresh log: its name and workspace, and what that workspace's name leads back to."""
    models = items.filter(F.col("item_type") == "SemanticModel")
    named = resolve_ids_to_names(log.select("model_id").distinct(), models, "model_id")
    with_names = named.select("model_id", F.col("display_name").alias("model_name"), F.col("item_workspace_id").alias("workspace_id")).join(
        workspaces.select("workspace_id", "workspace_name"), "workspace_id", "left")
    back = resolve_workspace_names(with_names.select("workspace_name").distinct(), workspaces).select(
        F.col("workspace_name").alias("name"), F.col("workspace_id").alias("first_workspace_id"), F.col("match_count").alias("workspace_matches"))
    return with_names.join(back, F.col("workspace_name") == F.col("name"), "left").select(
        "model_id", "model_name", "workspace_id", "workspace_name",
        F.coalesce("workspace_matches", F.lit(0)).cast("long").alias("workspace_matches"), "first_workspace_id")


def workspace_capacities(workspaces: DataFrame, capacities: DataFrame) -> DataFrame:
    """Workspaces with their capacity's SKU, region and state; unassigned ones drop out."""
    caps = capacities.select(F.upper("capacity_id").alias("_key"), "capacity_id", "sku", "region",
                             F.col("state").alias("capacity_state"))
    ws = workspaces.filter(F.col("capacity_id").isNotNull()) \
        .select("workspace_id", "workspace_name", F.upper("capacity_id").alias("_key"))
    return ws.join(caps, "_key").select("workspace_id", "workspace_name", "capacity_id", "sku", "region",
                                        "capacity_state")


def sku_guardrails(limit_pages: DataFrame) -> DataFrame:
    """One row per SKU of each limits row of each page."""
    return limits_rows(limit_pages)


def workspace_guardrails(workspaces: DataFrame, capacities: DataFrame, limit_pages: DataFrame) -> DataFrame:
    """Per workspace on a capacity: the limits row of its SKU from the latest limits page."""
    latest = (limit_pages.groupBy().agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")))
    limits = limits_rows(limit_pages.join(latest, "page_id", "left_semi"))
    wc = workspace_capacities(workspaces, capacities)
    return wc.join(limits, "sku").select("workspace_id", "workspace_name", "sku", "files_per_table",
                                         "row_groups_per_table", "rows_per_table_millions",
                                         "max_model_size_gb", "max_memory_gb")


def estate_item_counts(items: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Distinct items of each type per workspace, with the workspace name."""
    counts = (items.select("workspace_id", "item_type", "item_id").distinct()
              .groupBy("workspace_id", "item_type").agg(F.count(F.lit(1)).alias("item_count")))
    return counts.join(workspaces.select("workspace_id", "workspace_name"), "workspace_id", "left") \
        .select("workspace_id", "workspace_name", "item_type", "item_count")


# ---------------------------------------------------------------- service responses

def ok_bodies(responses: DataFrame, endpoint: str) -> DataFrame:
    """Responses of one endpoint with status 200 and a body that parses as JSON."""
    return responses.filter((F.col("endpoint") == endpoint) & (F.col("status_code") == 200)
                            & is_json("body"))


def lakehouse_details(responses: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Lakehouse properties flattened, with the SQL endpoint connection expression."""
    latest = (ok_bodies(responses, "lakehouse")
              .groupBy("item_id")
              .agg(F.min_by(F.struct("workspace_id", "body"),
                            F.struct((-F.unix_micros("fetched_at")).alias("t"), "response_id")).alias("r"))
              .select(F.col("item_id").alias("lakehouse_id"), "r.workspace_id",
                      parse_json("r.body", schemas.LAKEHOUSE_BODY).alias("b")))
    sql = F.col("b.properties.sqlEndpointProperties")
    conn, eid = sql.getField("connectionString"), sql.getField("id")
    expression = F.format_string('let\n\tdatabase = Sql.Database("%s", "%s")\nin\n\tdatabase', conn, eid)
    return (latest.join(workspaces.select("workspace_id", "workspace_name"), "workspace_id", "left")
            .select("lakehouse_id", F.col("b.displayName").alias("lakehouse_name"), "workspace_id",
                    "workspace_name",
                    F.col("b.properties.oneLakeTablesPath").alias("tables_path"),
                    F.col("b.properties.oneLakeFilesPath").alias("files_path"),
                    conn.alias("connection_string"), eid.alias("endpoint_id"),
                    sql.getField("provisioningStatus").alias("provisioning_status"),
                    F.when(conn.isNotNull() & eid.isNotNull(), expression).alias("connection_expression")))


def storage_accounts(responses: DataFrame) -> DataFrame:
    """Dataflow storage accounts, one row per entry of each listing body."""
    return (ok_bodies(responses, "dataflow_storage_accounts")
            .select("response_id", F.explode(parse_json("body", schemas.STORAGE_ACCOUNTS_BODY)
                                             .getField("value")).alias("a"))
            .select("response_id", F.col("a.id").try_cast("long").alias("account_id"),
                    F.col("a.name").alias("account_name"), F.col("a.isEnabled").alias("is_enabled")))


def table_inventory(responses: DataFrame) -> DataFrame:
    """Lakehouse tables from every page of the table listings, distinct."""
    return (ok_bodies(responses, "lakehouse_tables")
            .select("workspace_id", F.col("item_id").alias("lakehouse_id"),
                    F.explode(parse_json("body", schemas.TABLE_LISTING_BODY).getField("data")).alias("t"))
            .select("workspace_id", "lakehouse_id", F.col("t.name").alias("table_name"),
                    F.col("t.type").alias("table_type"), F.col("t.location").alias("location"),
                    F.col("t.format").alias("format"))
            .distinct())
