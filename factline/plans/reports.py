"""Monitoring reports over one fact build: stage counts, drop reasons, join
losses, quality counts and profiles of raw values.

Each report is a union of small aggregates over the stages of one
``FactBuild``. Each aggregate scans and deduplicates the tables it needs by
itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factline.contracts import DELIVERED_STATUSES
from factline.functions import parse_double
from factline.operators.joins import join_loss
from factline.plans.order_facts import FactBuild, item_stages

STAGES: tuple[str, ...] = (
    "customers_raw",
    "customers_dedup",
    "orders_raw",
    "orders_not_null",
    "orders_dedup",
    "orders_delivered",
    "items_raw",
    "items_not_null",
    "items_dedup",
    "items_valid_numeric",
    "joined_orders",
    "output",
)


def _count(df: DataFrame, stage: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(stage).alias("stage"), "row_count"
    )


def _counts(df: DataFrame, stages: dict[str, F.Column]) -> DataFrame:
    """Several stage counts from one aggregate over ``df``, one row per stage."""
    wide = df.agg(*[expr.alias(stage) for stage, expr in stages.items()])
    return wide.unpivot([], list(stages), "stage", "row_count")


def stage_counts(build: FactBuild, allowed=DELIVERED_STATUSES) -> DataFrame:
    """``(stage, row_count)`` after each stage of the build.

    Stages that follow each other on one table are counted by one aggregate
    over the later stage's input: the dedup survivors give both the dedup
    count and the delivered (or valid-number) count, and one left join of the
    item-order rows with the customers gives both the first join's count and
    the output count. The raw and not-NULL counts are plain scans.
    """
    one = F.count(F.lit(1))
    matched = "__customer_found"
    customers = build.customers.clean.select("customer_id").withColumn(matched, F.lit(True))
    joined = build.joined_orders.select("customer_id").join(customers, "customer_id", "left")
    parts = [
        _count(build.customers.raw, "customers_raw"),
        _count(build.customers.dedup, "customers_dedup"),
        _count(build.orders.raw, "orders_raw"),
        _count(build.orders.not_null, "orders_not_null"),
        _counts(build.orders.dedup, {
            "orders_dedup": one,
            "orders_delivered": F.count_if(F.col("order_status").isin(list(allowed))),
        }),
        _count(build.items.raw, "items_raw"),
        _count(build.items.not_null, "items_not_null"),
        _counts(build.items.survivors, {
            "items_dedup": one,
            "items_valid_numeric": F.count_if("valid_number"),
        }),
        _counts(joined, {"joined_orders": one, "output": F.count_if(F.col(matched).isNotNull())}),
    ]
    return reduce(DataFrame.unionByName, parts)


# Each reason is the difference between two consecutive stage counts.
_REASONS: tuple[tuple[str, str, str, str], ...] = (
    ("order_items", "critical_null", "items_raw", "items_not_null"),
    ("order_items", "duplicate", "items_not_null", "items_dedup"),
    ("order_items", "invalid_numeric", "items_dedup", "items_valid_numeric"),
    ("order_items", "no_order", "items_valid_numeric", "joined_orders"),
    ("order_headers", "critical_null", "orders_raw", "orders_not_null"),
    ("order_headers", "duplicate", "orders_not_null", "orders_dedup"),
    ("order_headers", "not_delivered", "orders_dedup", "orders_delivered"),
    ("customers", "duplicate", "customers_raw", "customers_dedup"),
    ("facts", "no_customer", "joined_orders", "output"),
)


def drop_reasons(build: FactBuild) -> DataFrame:
    """Rows removed at each step, per ``(table_name, reason)``.

    The stage counts are pivoted into one row and differenced there, so the
    whole report is one Spark job whose result has nine rows.
    """
    counts = stage_counts(build)
    wide = counts.agg(
        *[F.max(F.when(F.col("stage") == s, F.col("row_count"))).alias(s) for s in STAGES]
    )
    rows = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(reason).alias("reason"),
            (F.col(before) - F.col(after)).alias("removed_rows"),
        )
        for table, reason, before, after in _REASONS
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def join_loss_report(build: FactBuild) -> DataFrame:
    """Left rows, matched and unmatched rows at each of the two joins.

    Both right sides are unique on the join key after their dedup, so the
    match flags are joined on directly, without a distinct.
    """
    first = join_loss(build.items.valid, build.orders.delivered, ["order_id"], "items_orders",
                      right_unique=True)
    second = join_loss(build.joined_orders, build.customers.clean, ["customer_id"], "facts_customers",
                       right_unique=True)
    return first.unionByName(second)


def fact_quality_counts(facts: DataFrame) -> DataFrame:
    """One row: fact rows and the rows with a NULL time, an empty state or a NULL city."""
    return facts.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(F.col("order_purchase_timestamp").isNull()).alias("null_timestamp_rows"),
        F.count_if(F.col("customer_state") == "").alias("empty_state_rows"),
        F.count_if(F.col("customer_city").isNull()).alias("null_city_rows"),
    )


def status_profile(orders: DataFrame, column: str = "order_status",
                   allowed=DELIVERED_STATUSES) -> DataFrame:
    """Raw rows per status text as stored, and whether the delivered filter keeps it."""
    return orders.groupBy(column).agg(F.count(F.lit(1)).alias("row_count")).withColumn(
        "kept", F.coalesce(F.col(column).isin(list(allowed)), F.lit(False))
    )


def invalid_numeric_profile(items: DataFrame, columns=("price", "freight_value")) -> DataFrame:
    """NULLs after the numeric cast, per column, on the deduplicated items.

    NaN is not counted (it is dropped later, but is not NULL).
    """
    deduped = item_stages(items).dedup
    counts = deduped.agg(*[F.count_if(parse_double(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "null_count")




def late_items_report(items: DataFrame, headers: DataFrame) -> DataFrame:
    """Per snapshot: item rows whose order has no header in that snapshot
    (``orphan_items``), split into those whose header appears in a later
    snapshot (``late_items``) and those whose header never appears
    (``never_items``).

    ``items`` and ``headers`` carry a ``snapshot`` column (names compared as
    text, later is greater). The orphans are found with an anti join on
    (snapshot, order_id); the first snapshot holding each order's header is
    one aggregation, joined back on ``order_id``. Item rows with no order id
    are not counted.
    """
    keyed = items.where(F.col("order_id").isNotNull()).select("snapshot", "order_id")
    present = headers.where(F.col("order_id").isNotNull()).select("snapshot", "order_id").distinct()
    orphans = keyed.join(present, ["snapshot", "order_id"], "left_anti")
    first = present.groupBy("order_id").agg(F.min("snapshot").alias("__first"))
    tagged = orphans.join(first, "order_id", "left")
    return tagged.groupBy("snapshot").agg(
        F.count(F.lit(1)).alias("orphan_items"),
        F.count_if(F.col("__first") > F.col("snapshot")).alias("late_items"),
        F.count_if(F.col("__first").isNull()).alias("never_items"),
    )
