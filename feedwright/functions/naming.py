"""Storefront formats for names, labels and codes. All are deterministic, so reruns produce the same values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ATTRIBUTE_CODE_DIGITS = 25


def row_name(*names: str) -> Column:
    """Build a child row's name by concatenating the columns with colons, e.g. ``item:unit``."""
    return F.expr(" || ':' || ".join(names))


def label(*names: str) -> Column:
    """Build a setup form option label, ``id`` or ``id|description``. Nulls are treated as empty strings."""
    return F.expr(" || '|' || ".join(f"coalesce({name}, '')" for name in names))


def extract_label_id(name: str) -> Column:
    """Extract the leading id from a label."""
    return F.expr(f"substring_index({name}, '|', 1)")


def add_company_suffix(name: str | Column) -> Column:
    """Append the row's company abbreviation to a document name: ``name - company_abbr``."""
    return F.concat(name, F.expr("' - ' || company_abbr"))


def strip_company_suffix(name: str) -> Column:
    """Remove the company suffix from a name, if present."""
    return F.expr(f"substring_index({name}, ' - ', 1)")


def attribute_code(item_group: str, value: str) -> Column:
    """Return the hash code the storefront uses to filter on an attribute value, or null if either input is null."""
    return F.expr(
        f"right(sha1(lower({item_group} || {value})), {ATTRIBUTE_CODE_DIGITS})"
    )
