"""Deduplicate raw ERP responses, validate their status and body, and parse the record lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.sources.json_objects import with_json_object
from feedwright.sources.record_lists import RESPONSE_LISTS, RecordList

# Records are applied in response order, then by position within the list.
RECORD_ORDER = ("response_id", "position")
# HTTP status codes the ERP uses to reject a request. Any other status may carry a usable body.
HTTP_FAILURE_REASONS = {401: "bad_credentials", 405: "bad_method"}


def get_usable_responses(
    responses_df: DataFrame, *record_lists: RecordList, request: str | None = None
) -> DataFrame:
    """Return one row per usable response from the lists' endpoint, with one column per list (null if absent).

    A response is usable if the request neither failed to connect nor was rejected, and the body is a JSON object.
    ``request`` is an optional DDL schema of request body fields to parse into the ``request`` struct column.

    Accepts raw responses or the output of ``with_outcome``, which is not parsed again.
    """
    endpoint_df = responses_df.filter(F.col("endpoint") == record_lists[0].endpoint)
    columns = ["response_id", "master_name", "requested_at"]
    if "outcome" in responses_df.columns:
        usable_df = endpoint_df.filter("outcome IN ('ok', 'no_list')")
        columns += [record_list.key for record_list in record_lists]
    else:
        deduplicated_df = endpoint_df.filter(
            ~F.col("status_code").isin(*HTTP_FAILURE_REASONS)
        ).dropDuplicates(["response_id"])
        usable_df = _with_parsed_body(deduplicated_df, record_lists).filter(
            "body_is_object"
        )
        columns.append("body.*")
    if request is None:
        return usable_df.selectExpr(*columns)
    return with_json_object(usable_df, "request_body", request, "request").selectExpr(
        *columns, "request"
    )


def count_deliveries(responses_df: DataFrame) -> DataFrame:
    """Deduplicate by ``response_id`` and add each response's delivery count as ``deliveries``."""
    first_value_exprs = (
        F.expr(f"first({name}) AS {name}")
        for name in responses_df.columns
        if name != "response_id"
    )
    return responses_df.groupBy("response_id").agg(
        *first_value_exprs, F.expr("count(*) AS deliveries")
    )


def with_failure_reason(
    responses_df: DataFrame, *record_lists: RecordList
) -> DataFrame:
    """Add the ``failure`` reason (null for usable responses) and a ``body`` struct of the parsed lists."""
    status_cases = " ".join(
        f"WHEN status_code = {status} THEN '{reason}'"
        for status, reason in HTTP_FAILURE_REASONS.items()
    )
    failure_sql = f"""CASE WHEN status_code IS NULL THEN 'no_connection' {status_cases}
                       WHEN NOT body_is_object THEN 'malformed' END"""
    return (
        _with_parsed_body(responses_df, record_lists)
        .withColumn("failure", F.expr(failure_sql))
        .drop("body_is_object")
    )


def with_outcome(responses_df: DataFrame) -> DataFrame:
    """Add ``outcome``, ``record_count`` and one column per known list to responses from any endpoint.

    Each body is parsed once. A list column is null unless the response is usable and the list belongs to
    the response's endpoint.
    """
    list_columns = {
        record_list.key: F.expr(
            f"IF(failure IS NULL AND endpoint = '{record_list.endpoint}', body.{record_list.key}, NULL)"
        )
        for record_list in RESPONSE_LISTS
    }
    has_list_sql = " OR ".join(f"{key} IS NOT NULL" for key in list_columns)
    outcome_columns = {
        "outcome": F.expr(f"coalesce(failure, IF({has_list_sql}, 'ok', 'no_list'))"),
        "record_count": F.expr(
            " + ".join(f"coalesce(array_size({key}), 0L)" for key in list_columns)
        ),
    }
    validated_df = with_failure_reason(responses_df, *RESPONSE_LISTS)
    return (
        validated_df.withColumns(list_columns)
        .withColumns(outcome_columns)
        .drop("body", "failure")
    )


def _with_parsed_body(
    responses_df: DataFrame, record_lists: tuple[RecordList, ...]
) -> DataFrame:
    return with_json_object(
        responses_df,
        "response_body",
        ", ".join(record_list.json_schema for record_list in record_lists),
        "body",
    )
