"""Export a target's master data in the storefront's schema, with child rows nested in their parent rows."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedwright.operators.children import with_child_list
from feedwright.operators.totals import union_all
from feedwright.sinks import tables
from feedwright.sinks.journal import Journal
from feedwright.sinks.table import DocumentSeed, Table
from feedwright.sinks.target import Snapshot
from feedwright.sources.inputs import Inputs

# Map each stored table, and each of its array columns, to the target table it is built from.
_SOURCE_TABLES = {
    "item_master": tables.ITEM,
    "item_prices": tables.ITEM_PRICE,
    "customer_master": tables.CUSTOMER,
    "discount_levels": tables.DISCOUNT_LEVEL,
}
_CHILD_LISTS = {
    tables.ITEM: {
        "uoms": tables.UOM_CONVERSION,
        "item_attributes": tables.ITEM_ATTRIBUTE,
        "item_defaults": tables.ITEM_DEFAULT,
    },
    tables.CUSTOMER: {"shipping_methods": tables.CUSTOMER_SHIPPING_METHOD},
    tables.SHIPPING_TYPE: {"weekly_schedule": tables.WEEKLY_SCHEDULE},
}
STORED_TABLES = (*_SOURCE_TABLES, "lookup_docs")
# The stored table schemas do not fully cover these tables, so they are exported unchanged.
ADDITIONAL_TABLES = (
    tables.ADDRESS,
    tables.CONTACT,
    tables.CONTACT_EMAIL,
    tables.LINK,
    tables.ITEM_CLASS,
    tables.PRICE_LIST,
)


def export_master_data(snapshot: Snapshot, inputs: Inputs, output_dir: str) -> str:
    """Export all master data in a snapshot using the input directory layout, and return the export directory.

    Each export gets a new directory under ``output_dir``. ``get_latest_export_dir`` only returns it once it is complete.
    """
    export_name = f"export-{uuid.uuid4().hex}"
    output = Inputs(inputs.spark, f"{output_dir}/{export_name}")
    for table_name in STORED_TABLES:
        build_stored_table(snapshot, inputs, table_name).write.parquet(
            output.path_of(table_name)
        )
    for table in ADDITIONAL_TABLES:
        snapshot.read(table, inputs).write.parquet(output.path_of(table.name))
    export_journal = Journal(inputs.spark, f"{output_dir}/versions")
    export_journal.write(
        export_journal.last_number() + 1,
        {"folder": export_name, "target_version": snapshot.version},
    )
    return output.folder


def get_latest_export_dir(spark: SparkSession, output_dir: str) -> str:
    """Return the directory of the latest complete export."""
    export_journal = Journal(spark, f"{output_dir}/versions")
    if not (latest_version := export_journal.last_number()):
        raise LookupError(f"{output_dir} holds no export yet.")
    return f"{output_dir}/{export_journal.read(latest_version)['folder']}"


def build_stored_table(
    snapshot: Snapshot, inputs: Inputs, table_name: str
) -> DataFrame:
    """Build one of the ``STORED_TABLES`` from the snapshot.

    Null arrays are exported as empty arrays, and null array elements as structs whose fields are all null.
    """
    schema = StructType.fromDDL(Inputs.schema_of(table_name))
    if table_name in _SOURCE_TABLES:
        return _nest_child_tables(
            snapshot, inputs, _SOURCE_TABLES[table_name], schema
        ).select(*schema.names)

    synced_tables = [
        table
        for table in tables.TABLES_BY_NAME.values()
        if isinstance(table.seed, DocumentSeed) and snapshot.has(table)
    ]
    unchanged_df = inputs.lookup_docs.filter(
        ~F.col("doctype").isin([table.seed.doctype for table in synced_tables])
    )
    return union_all(
        [
            unchanged_df,
            *(
                _build_documents(snapshot, inputs, table, schema)
                for table in synced_tables
            ),
        ]
    )


def _nest_child_tables(
    snapshot: Snapshot, inputs: Inputs, table: Table, schema: StructType
) -> DataFrame:
    parent_df = snapshot.read(table, inputs)
    for column, child_table in _CHILD_LISTS.get(table, {}).items():
        element_type = schema[column].dataType.elementType
        element_expr = (
            f"struct({', '.join(element_type.names)})"
            if isinstance(element_type, StructType)
            else "shipping_method"
        )
        parent_df = with_child_list(
            parent_df,
            snapshot.read(child_table, inputs),
            table.key[0],
            column,
            element_expr,
        )
    return parent_df


def _build_documents(
    snapshot: Snapshot, inputs: Inputs, table: Table, schema: StructType
) -> DataFrame:
    """Convert the table's rows to documents. Fields that are not in the table keep their stored values."""
    columns_by_field = {
        field: column for column, field in table.seed.fields.items() if field
    }
    synced_df = _nest_child_tables(snapshot, inputs, table, schema).selectExpr(
        *(f"{column} AS {field}" for field, column in columns_by_field.items()),
        *_CHILD_LISTS.get(table, {}),
    )
    other_fields_df = inputs.documents(table.seed.doctype).drop(
        *(set(synced_df.columns) - {"doc_name"})
    )
    return synced_df.join(other_fields_df, "doc_name", "left").withColumn(
        "doctype", F.lit(table.seed.doctype)
    )
