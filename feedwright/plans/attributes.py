"""Item attributes: the category rows of new items, their filter codes, and facet counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.naming import attribute_code, row_name
from feedwright.functions.text import all_non_blank
from feedwright.operators.children import child_rows
from feedwright.operators.totals import aggregate_by_keys

# Maps each attribute name to its (code, value) columns in the feed.
FEED_ATTRIBUTES = {
    "Categoria": ("categoria", "desc_cat"),
    "SubCategoria": ("sub_categoria", "desc_sub_cat"),
}
ATTRIBUTE_FIELDS = tuple(
    field for fields in FEED_ATTRIBUTES.values() for field in fields
)
# Maps deprecated attribute names to their replacements.
RENAMED_ATTRIBUTES = {"color": "SubCategoria", "type": "Categoria"}
# The parentfield of the attribute rows that the storefront filters on.
FILTER_FIELD = "item_attributes"


def attribute_rows(sources: DataFrame) -> DataFrame:
    """Build one row per new item and attribute whose code and value are both non-blank in the feed."""
    attribute_structs = (
        F.when(
            all_non_blank(code, value),
            F.expr(
                f"('{name}' AS attr_name, {code} AS attr_code, {value} AS attr_value)"
            ),
        )
        for name, (code, value) in FEED_ATTRIBUTES.items()
    )
    with_attributes = sources.withColumn(
        "attributes", F.array_compact(F.array(*attribute_structs))
    )
    parent_columns = [
        "item_code",
        f"'{FILTER_FIELD}' AS parentfield",
        "'Item' AS parenttype",
    ]
    rows = child_rows(with_attributes, parent_columns, "attributes")
    return rows.withColumns(
        {"row_name": row_name("item_code", "attr_name"), "code_id": F.lit(None)}
    )


def recode_attributes(attributes: DataFrame, items: DataFrame) -> DataFrame:
    """Replace deprecated names in all attribute rows and recompute ``code_id`` for stored items' filter rows."""
    item_groups = items.selectExpr("item_code", "item_group", "true AS is_stored")
    should_recode = F.expr(f"is_stored AND parentfield = '{FILTER_FIELD}'")
    code = F.when(should_recode, attribute_code("item_group", "attr_value")).otherwise(
        F.col("code_id")
    )
    return attributes.join(item_groups, "item_code", "left").withColumns(
        {"code_id": code, "attr_name": _current_attribute_name()}
    )


def compute_facet_counts(item_master: DataFrame) -> DataFrame:
    """Count total and enabled items per item group, attribute and attribute value."""
    facet_keys = ["item_group", "attr_name", "code_id"]
    filter_attributes = (
        item_master.filter("item_group IS NOT NULL")
        .selectExpr(
            "item_code",
            "item_group",
            "disabled IS NOT TRUE AS is_enabled",
            "inline(item_attributes)",
        )
        .filter(
            f"parentfield = '{FILTER_FIELD}' AND attr_name IS NOT NULL AND attr_value IS NOT NULL"
        )
        .withColumns(
            {
                "attr_name": _current_attribute_name(),
                "code_id": attribute_code("item_group", "attr_value"),
            }
        )
    )
    item_facets = aggregate_by_keys(
        filter_attributes,
        [*facet_keys, "item_code", "is_enabled"],
        label="min(attr_value)",
    )
    return aggregate_by_keys(
        item_facets,
        facet_keys,
        label="min(label)",
        item_count="count(*)",
        enabled_count="count_if(is_enabled)",
    )


def _current_attribute_name() -> Column:
    when_clauses = " ".join(
        f"WHEN '{old}' THEN '{new}'" for old, new in RENAMED_ATTRIBUTES.items()
    )
    return F.expr(f"CASE attr_name {when_clauses} ELSE attr_name END")
