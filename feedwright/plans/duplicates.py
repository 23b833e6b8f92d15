"""Detection of likely duplicates that the syncs treat as distinct because they match keys exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.text import is_email, all_non_blank
from feedwright.operators.graph import connected_components
from feedwright.operators.keys import distinct_keys
from feedwright.operators.lookup import lookup
from feedwright.operators.sizing import measured
from feedwright.operators.totals import aggregate_by_keys, sum_counters_by_key

# Entered by clerks when a customer has no email, so it is excluded from matching.
PLACEHOLDER_EMAIL = "none@unknown.example"
MIN_PHONE_DIGITS = 7


def find_item_code_variants(feed: DataFrame, items: DataFrame) -> DataFrame:
    """Return the feed or stored item codes that differ from another code only in case or surrounding spaces."""
    code_counts = sum_counters_by_key(
        ["spelling"],
        feed.selectExpr("id_item AS spelling", "1 AS feed_rows"),
        items.selectExpr("item_code AS spelling", "1 AS stored_rows"),
    )
    normalized_codes = (
        measured(code_counts)
        .filter(all_non_blank("spelling"))
        .withColumn("folded_key", F.expr("upper(trim(spelling))"))
    )
    colliding_keys = aggregate_by_keys(
        normalized_codes, ["folded_key"], spellings="count(*)"
    ).filter("spellings > 1")
    return lookup(
        normalized_codes,
        colliding_keys,
        ["folded_key"],
        spread_by="spelling",
        how="inner",
    ).selectExpr(
        "spelling",
        "folded_key",
        "spellings",
        "feed_rows",
        "stored_rows > 0 AS is_stored",
    )


def cluster_duplicate_customers(feed: DataFrame) -> DataFrame:
    """Assign each customer number to a cluster of customers linked transitively by shared emails or phones."""
    cluster_members = connected_components(
        _build_match_edges(feed), "customer_number", "first_number"
    ).selectExpr("node AS customer_number", "component AS cluster_id")
    cluster_sizes = aggregate_by_keys(
        cluster_members, ["cluster_id"], cluster_size="count(*) + 1"
    )
    assignments = (
        distinct_keys(feed, "customer_number")
        .join(cluster_members, "customer_number", "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "customer_number"))
    )
    with_sizes = lookup(
        assignments,
        cluster_sizes,
        ["cluster_id"],
        spread_by="customer_number",
        census=cluster_members.select("cluster_id"),
    )
    return with_sizes.selectExpr(
        "customer_number", "cluster_id", "coalesce(cluster_size, 1) AS cluster_size"
    )


def _build_match_edges(feed: DataFrame) -> DataFrame:
    """Link each customer number to the smallest one sharing its email or phone, giving O(n) edges, not O(n^2)."""
    email = F.when(
        is_email("email"), F.expr(f"nullif(lower(email), '{PLACEHOLDER_EMAIL}')")
    )
    phone = F.expr(
        f"IF(length(digits) >= {MIN_PHONE_DIGITS} AND digits RLIKE '[1-9]', digits, NULL)"
    )
    contacts = measured(
        feed.filter(all_non_blank("customer_number"))
        .withColumn("digits", F.expr("regexp_replace(phone1, '[^0-9]', '')"))
        .select("customer_number", F.explode(F.array(email, phone)).alias("contact"))
        .filter("contact IS NOT NULL")
        .distinct()
    )
    contact_stats = aggregate_by_keys(
        contacts, ["contact"], first_number="min(customer_number)", numbers="count(*)"
    )
    return lookup(
        contacts,
        contact_stats.filter("numbers > 1"),
        ["contact"],
        spread_by="customer_number",
        how="inner",
    )
