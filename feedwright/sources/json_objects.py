"""Parse JSON text with a declared schema, and strictly validate that it is a single well-formed object."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt')"""


def with_json_object(
    df: DataFrame, json_column: str, schema: str, output_column: str
) -> DataFrame:
    """Parse ``json_column`` with ``schema`` into the struct ``output_column``, and add ``<output_column>_is_object``.

    ``from_json`` alone ignores anything after the first value, and does not distinguish a type mismatch from a
    syntax error. The text is therefore parsed as the first element of an array whose second element is a sentinel
    (``_seal``) holding the text's own hash, which the text cannot forge. The rare text flagged as corrupt is parsed
    a second time to check only its syntax. Fields of an unexpected type are null.
    """
    # The explode stops the optimiser from inlining the parse into every filter on its result.
    parsed_df = df.withColumn(
        "_parsed", F.expr(f"explode(array({_parse_json_sql(json_column, schema)}))")
    )
    has_valid_syntax = f"exists(array({_parse_json_sql(json_column, '')}), bare -> {_is_single_object_sql('bare', json_column)})"
    is_object = f"coalesce({_is_single_object_sql('_parsed', json_column)} OR {has_valid_syntax}, false)"
    field_names = StructType.fromDDL(schema).names if schema else []
    struct_args = ", ".join(
        f"'{field_name}', get(_parsed.wrapped, 0).`{field_name}`"
        for field_name in field_names
    )
    return (
        parsed_df.withColumn(f"{output_column}_is_object", F.expr(is_object))
        .withColumn(
            output_column,
            F.expr(f"IF({output_column}_is_object, named_struct({struct_args}), NULL)"),
        )
        .drop("_parsed")
    )


def _parse_json_sql(json_column: str, schema: str) -> str:
    wrapped_json = f"""concat('{{"wrapped":[', {json_column}, ',{{"_seal":"', {_seal(json_column)}, '"}}]}}')"""
    element_schema = ", ".join(filter(None, [schema, "_seal string"]))
    return f"from_json({wrapped_json}, 'wrapped array<struct<{element_schema}>>, corrupt string', {_STRICT_JSON_OPTIONS})"


def _seal(json_column: str) -> str:
    return f"string(xxhash64({json_column}))"


def _is_single_object_sql(parsed_column: str, json_column: str) -> str:
    return (
        f"({parsed_column}.corrupt IS NULL AND size({parsed_column}.wrapped) = 2 "
        f"AND get({parsed_column}.wrapped, 0) IS NOT NULL AND get({parsed_column}.wrapped, 1)._seal = {_seal(json_column)})"
    )
