"""Parsing JSON text of any length."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Without it, a document with a string of over 20 million characters reads as NULL.
OPTIONS = {"maxStringLen": str(2**31 - 1)}


def parse_json(text: Column | str, schema) -> Column:
    """``text`` read with ``schema``; NULL when it isn't JSON."""
    return F.from_json(text, schema, OPTIONS)


def is_json(text: Column | str) -> Column:
    """Whether ``text`` is exactly one JSON value, whatever its size; repeated keys are fine.

    The text is read as the only element of a list, which leaves its inside as text.
    """
    text = F.col(text) if isinstance(text, str) else text
    items = parse_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")
    return F.coalesce(F.size(items) == 1, F.lit(False)) & (F.trim(text) != "")
