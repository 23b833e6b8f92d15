"""Classes for defining target tables."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from feedwright.sources.inputs import Inputs

AUDIT_COLUMNS = (
    "creation timestamp, modified timestamp, modified_by string, owner string"
)


@dataclass(frozen=True)
class Table:
    """The definition of a table in the target directory.

    Attributes:
        columns: the table schema, as a DDL string.
        key: the primary key columns.
        seed: loads the initial rows from the storefront's stored tables; used until a run writes the table.
        audited: whether the table also includes the audit columns.
        notes: change metadata columns, as a DDL string. They appear in a run's changes but not in the table.
        partition_by: the partition columns.
    """

    name: str
    columns: str
    key: tuple[str, ...]
    seed: Callable[[Inputs], DataFrame] | None = None
    audited: bool = False
    notes: str = ""
    partition_by: tuple[str, ...] = ()

    @property
    def column_names(self) -> list[str]:
        """The names of the declared columns."""
        return list(_parse_column_types(self.columns))

    @property
    def types(self) -> dict[str, str]:
        """The SQL type of each column, including any audit columns."""
        return _parse_column_types(self.columns) | _parse_column_types(
            AUDIT_COLUMNS if self.audited else ""
        )

    @property
    def note_types(self) -> dict[str, str]:
        """The SQL type of each change metadata column."""
        return _parse_column_types(self.notes)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the table's columns and change metadata columns.

        Missing audit and change metadata columns are filled with nulls; all other columns are required.
        """
        source_columns = {*df.columns, *self.column_names}
        return df.selectExpr(
            *(
                f"CAST({name if name in source_columns else 'NULL'} AS {sql_type}) AS {name}"
                for name, sql_type in (self.types | self.note_types).items()
            )
        )


class DocumentSeed:
    """Loads a table's initial rows from the storefront's small documents of a given doctype.

    ``fields`` maps each table column to its source document field, or to None to fill the column with nulls.
    """

    def __init__(self, doctype: str, **fields: str | None) -> None:
        self.doctype = doctype
        self.fields = fields

    def __call__(self, inputs: Inputs) -> DataFrame:
        select_exprs = (
            f"{field or 'NULL'} AS {column}" for column, field in self.fields.items()
        )
        return inputs.documents(self.doctype).selectExpr(*select_exprs)


@cache
def _parse_column_types(ddl: str) -> dict[str, str]:
    return (
        {field.name: field.dataType.simpleString() for field in StructType.fromDDL(ddl)}
        if ddl
        else {}
    )
