"""Reusable column expressions. All are built-in Spark functions (JVM side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_outer(col: Column) -> Column:
    """Drop the first and last character, as for quoted literals ``'Sales'``."""
    return F.when(F.length(col) >= 2, col.substr(F.lit(2), F.length(col) - 2)) \
        .when(col.isNotNull(), F.lit(""))


def last_paren_number(col: Column) -> Column:
    """The integer inside the last parentheses of ``col``, e.g. ``'H$T (1)$C (42)'`` -> 42."""
    return F.regexp_extract(col, r"\((\d+)\)[^(]*$", 1).try_cast("long")


def utc_wall_clock(col: Column) -> Column:
    """A timestamp as its UTC wall-clock time, whatever the session time zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), col.cast("timestamp_ntz"))


def coalesce_false(col: Column) -> Column:
    """NULL as false."""
    return F.coalesce(col, F.lit(False))


def size0(col: Column) -> Column:
    """Number of elements of an optional list; 0 when the list is absent."""
    return F.coalesce(F.array_size(col), F.lit(0))


def filter_field(flt: Column) -> Column:
    """The model field a filter binds, as struct<object_name, object_type, table_name>.

    Column, Measure and HierarchyLevel branches are tried in that order and a
    later match overrides an earlier one. A branch matches when its property
    (or level and hierarchy) is present. No match gives NULL fields.
    """
    expr = flt.getField("expression")
    col_b = expr.getField("Column")
    mea_b = expr.getField("Measure")
    lvl_b = expr.getField("HierarchyLevel")
    hier = lvl_b.getField("Expression").getField("Hierarchy")
    lvl_ok = lvl_b.getField("Level").isNotNull() & hier.getField("Hierarchy").isNotNull()
    mea_ok = mea_b.getField("Property").isNotNull()
    col_ok = col_b.getField("Property").isNotNull()

    def entity(branch: Column) -> Column:
        return branch.getField("Expression").getField("SourceRef").getField("Entity")

    name = (F.when(lvl_ok, F.concat(hier.getField("Hierarchy"), F.lit("."), lvl_b.getField("Level")))
            .when(mea_ok, mea_b.getField("Property"))
            .when(col_ok, col_b.getField("Property")))
    otype = (F.when(lvl_ok, F.lit("Hierarchy")).when(mea_ok, F.lit("Measure"))
             .when(col_ok, F.lit("Column")))
    table = (F.when(lvl_ok, hier.getField("Expression").getField("SourceRef").getField("Entity"))
             .when(mea_ok, entity(mea_b)).when(col_ok, entity(col_b)))
    return F.struct(name.alias("object_name"), otype.alias("object_type"), table.alias("table_name"))


def filter_columns(flt: Column) -> list[Column]:
    """The common filter output columns from a parsed filter struct."""
    field = filter_field(flt)
    return [
        flt.getField("name").alias("filter_name"),
        flt.getField("type").alias("type"),
        field.getField("object_name").alias("object_name"),
        field.getField("object_type").alias("object_type"),
        field.getField("table_name").alias("table_name"),
        coalesce_false(flt.getField("isHiddenInViewMode")).alias("hidden"),
        coalesce_false(flt.getField("isLockedInViewMode")).alias("locked"),
    ]
