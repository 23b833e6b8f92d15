"""Validation and conversion expressions for free-text ERP fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, decimal point, exponent and surrounding spaces.
NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
# An email address that the storefront accepts.
EMAIL_PATTERN = r"\A[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++\z"


def is_blank(name: str) -> Column:
    """Return true for null or an empty string. Whitespace is not considered blank."""
    return F.expr(f"{name} IS NULL OR {name} = ''")


def all_non_blank(*names: str) -> Column:
    """Return true if none of the columns is blank. The result is never null."""
    return F.expr(
        " AND ".join(f"{name} IS NOT NULL AND {name} <> ''" for name in names)
    )


def first_non_blank(*names: str, default: str | Column | None = None) -> Column:
    """Return the first non-blank column value, or ``default`` if all are blank."""
    return F.coalesce(
        *(F.expr(f"nullif({name}, '')") for name in names), F.lit(default)
    )


def null_to_empty(name: str) -> Column:
    """Replace null with an empty string so that all blank values compare equal."""
    return F.expr(f"coalesce({name}, '')")


def to_number(name: str) -> Column:
    """Parse a string as a finite double, or return null. Stricter than a cast, which accepts ``NaN`` and ``1d``."""
    cast_expr = f"try_cast({name} AS DOUBLE)"
    is_finite = f"abs({cast_expr}) < double('Infinity')"
    return F.expr(
        f"CASE WHEN {name} RLIKE r'{NUMBER_PATTERN}' AND {is_finite} THEN {cast_expr} END"
    )


def is_garbled_number(name: str) -> Column:
    """Return true for a non-blank string that cannot be parsed as a number."""
    return all_non_blank(name) & to_number(name).isNull()


def is_email(name: str) -> Column:
    """Return true if the entire untrimmed string is a valid email address. The result is never null."""
    return F.expr(f"coalesce({name} RLIKE r'{EMAIL_PATTERN}', false)")


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, preserving their order."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
