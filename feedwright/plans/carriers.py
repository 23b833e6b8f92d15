"""Shipping types and their weekly schedules."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.functions.text import all_non_blank
from feedwright.operators.lookup import lookup
from feedwright.operators.totals import (
    aggregate_by_keys,
    sum_counters_by_key,
    union_all,
)
from feedwright.sources.record_lists import CONVEYORS, WEEK_DAYS

# Default delivery time for new schedule entries and for entries reset by disabling their day.
END_OF_DAY = "23:59:59"


def aggregate_weekday_records(records: DataFrame) -> DataFrame:
    """Aggregate carrier records into one row per shipment method and weekday.

    The latest record determines whether the day is enabled. Disabling a day resets its configured times and
    re-enabling it does not restore them, so the position of the last disabling record is kept as ``last_off``.
    """
    day_structs = ", ".join(
        f"struct({day_no} AS day_no, '{day}' AS week_day, {CONVEYORS.fields[day]} AS flag)"
        for day_no, day in enumerate(WEEK_DAYS, start=1)
    )
    weekday_flags = records.filter(all_non_blank("shipment_method")).selectExpr(
        "shipment_method",
        "conveyor",
        "struct(response_id, position) AS place",
        f"inline(array({day_structs}))",
    )
    return aggregate_by_keys(
        weekday_flags,
        ["shipment_method", "week_day", "day_no"],
        conveyor="min_by(conveyor, place)",
        enabled="max_by(flag, place) <=> '1'",
        first_place="min(place)",
        last_off="max(place) FILTER (WHERE flag = '0')",
    )


def build_new_shipping_types(
    weekdays: DataFrame, shipping_types: DataFrame
) -> DataFrame:
    """Return the feed's shipment methods that are not yet stored, each with the carrier of its first record."""
    methods = weekdays.filter("day_no = 1").selectExpr(
        "shipment_method", "conveyor", "NULL AS description"
    )
    return methods.join(shipping_types, "shipment_method", "left_anti")


def compute_schedule_changes(weekdays: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the schedule entries to upsert for the feed's methods, appending missing weekdays after stored ones."""
    join_keys = ["shipment_method", "week_day"]
    schedule_lengths = aggregate_by_keys(
        schedule, ["shipment_method"], length="max(idx)"
    )
    weekday_window = Window.partitionBy("shipment_method").orderBy("day_no")
    new_entries = (
        weekdays.join(schedule, join_keys, "left_anti")
        .join(schedule_lengths, "shipment_method", "left")
        .withColumns(
            {
                "idx": F.expr("coalesce(length, 0)")
                + F.row_number().over(weekday_window),
                "delivery_time": F.lit(END_OF_DAY),
                "created_by": F.col("first_place"),
            }
        )
    )
    # Only a later record can reset an entry; the record that created it never does, even on a rerun.
    should_reset = "coalesce(last_off > created_by, last_off IS NOT NULL)"
    return union_all(
        [schedule.drop("enabled").join(weekdays, join_keys), new_entries]
    ).withColumns(
        {
            "delivery_time": F.expr(
                f"IF({should_reset}, '{END_OF_DAY}', delivery_time)"
            ),
            "cut_off": F.expr(f"IF({should_reset}, 0, cut_off)"),
        }
    )


def compute_response_counters(
    usable_responses: DataFrame, shipping_types: DataFrame
) -> DataFrame:
    """Count the invalid records, method inserts and method updates in each usable carrier response."""
    valid_records = CONVEYORS.unwrap(usable_responses).filter(
        all_non_blank("shipment_method")
    )
    first_occurrences = aggregate_by_keys(
        valid_records, ["shipment_method"], response_id="min(response_id)"
    )
    new_methods = first_occurrences.join(shipping_types, "shipment_method", "left_anti")
    methods_path = f"{CONVEYORS.key}.ShipmentMethod"
    return sum_counters_by_key(
        ["response_id"],
        usable_responses.selectExpr(
            "response_id",
            f"array_size({methods_path}) AS total_conveyor",
            f"array_size(filter({methods_path}, name -> coalesce(name, '') = '')) AS count_invalid",
        ),
        new_methods.selectExpr("response_id", "1 AS count_conveyor_add"),
    ).withColumn(
        "count_conveyor_update",
        F.expr("total_conveyor - count_invalid - count_conveyor_add"),
    )


def compute_delivery_days(customer_master: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the available shipment methods and the latest delivery time per customer and delivery weekday."""
    enabled_entries = schedule.filter(
        all_non_blank("shipment_method")
        & F.col("enabled")
        & F.col("week_day").isin(*WEEK_DAYS)
    )
    enabled_days = aggregate_by_keys(
        enabled_entries,
        ["shipment_method", "week_day"],
        delivery_time="max(delivery_time)",
    )
    customer_methods = customer_master.selectExpr(
        "customer_number",
        "explode(array_distinct(shipping_methods)) AS shipment_method",
    )
    return aggregate_by_keys(
        lookup(
            customer_methods,
            enabled_days,
            ["shipment_method"],
            spread_by="customer_number",
            how="inner",
        ),
        ["customer_number", "week_day"],
        methods="sort_array(collect_list(shipment_method))",
        latest_delivery_time="max(delivery_time)",
    )
