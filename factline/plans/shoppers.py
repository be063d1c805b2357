"""What shoppers buy, how often they come back, and facts that don't tell who they are.

A person has a new customer record for every order; ``customer_unique_id`` joins them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factline.functions.timestamps import utc_month

COMPANIONS = 5
LEAST_PERSONS = 10


def persons(customers: DataFrame) -> DataFrame:
    """(customer_id, person): the least ``customer_unique_id`` of each customer record."""
    return customers.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.min("customer_unique_id").alias("person"))


def product_companions(items: DataFrame, top: int = COMPANIONS) -> DataFrame:
    """The products most often bought in the same order as each product.

    An order holds a product once, however many rows say so. Pairs are counted in one
    direction and on the side of the join that makes them, so a product that is in very
    many orders sends one count per companion and task over the network, not one row
    per order. ``share`` is the part of the product's orders that hold the companion.
    """
    held = items.where("order_id IS NOT NULL").select("order_id", "product_id").distinct()
    other = held.withColumnRenamed("product_id", "companion_id")
    pairs = held.join(other, "order_id").where("product_id < companion_id").groupBy("product_id", "companion_id").agg(F.count("*").alias("orders_together"))
    both = F.explode(F.array(F.struct("product_id", "companion_id"), F.struct(F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id"))))
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "companion_id"))
    ranked = pairs.select(both.alias("pair"), "orders_together").select("pair.*", "orders_together").withColumn("rank", rank).where(F.col("rank") <= top)
    orders = held.groupBy("product_id").agg(F.count("*").alias("orders"))
    return ranked.join(orders, "product_id").select("product_id", "rank", "companion_id", "orders_together", (F.col("orders_together") / F.col("orders")).alias("share"))


def customer_retention(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month of the first purchase, the share of persons who purchase again, month by month.

    Facts without a purchase time don't count. A person's months are few, so finding
    their first is a small window over distinct (person, month) rows.
    """
    month = F.year("day") * 12 + F.month("day")
    active = facts.where("order_purchase_timestamp IS NOT NULL").join(persons(customers), "customer_id")
    active = active.select("person", utc_month("order_purchase_timestamp").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("person"))
    cohorts = active.withColumn("n", month).withColumns({"first": first, "first_n": F.min("n").over(Window.partitionBy("person"))})
    counts = cohorts.groupBy("first", (F.col("n") - F.col("first_n")).alias("months_after")).agg(F.count("*").alias("active_persons"))
    size = F.max(F.when(F.col("months_after") == 0, F.col("active_persons"))).over(Window.partitionBy("first"))
    share = F.col("active_persons") / F.col("cohort_persons")
    return counts.withColumn("cohort_persons", size).select(F.date_format("first", "yyyy-MM").alias("cohort_month"), "months_after", "active_persons", "cohort_persons", share.alias("retention"))


def anonymous_facts(facts: DataFrame, customers: DataFrame, least_persons: int = LEAST_PERSONS) -> DataFrame:
    """Facts without ids, each with as exact a place as at least ``least_persons`` persons share in its month.

    A fact keeps city and state if its city, state and month cover that many distinct
    persons; of the rest, those whose state and month do keep the state; of what is still
    left, those whose month does keep only that. Other facts are left out.
    """
    place = ("customer_city", "customer_state", "purchase_month")
    month = F.date_format(utc_month("order_purchase_timestamp"), "yyyy-MM")
    known = facts.join(persons(customers), "customer_id").withColumn("purchase_month", month)
    left = known.groupBy(*place, "person").agg(F.lit(1).alias("one"))  # who bought where and when
    levels: list[DataFrame] = []
    for hidden in range(3):
        shared = place[hidden:]
        enough = left.groupBy(*shared).agg(F.count_distinct("person").alias("persons")).where(F.col("persons") >= least_persons)
        groups = enough.select(*(F.col(c).alias(f"of_{c}") for c in shared))
        same = _equal(shared)
        covered = left.select(*place).distinct().join(groups, same, "left_semi")
        levels.append(covered.withColumn("hidden", F.lit(hidden)))
        left = left.join(groups, same, "left_anti")
    level = levels[0].union(levels[1]).union(levels[2]).select(*(F.col(c).alias(f"of_{c}") for c in place), "hidden")
    city, state = (F.when(F.col("hidden") <= n, F.col(c)).alias(c) for n, c in enumerate(place[:2]))
    return known.join(level, _equal(place)).select(city, state, "purchase_month", "price", "freight_value", "total_value")


def _equal(columns: tuple[str, ...]) -> Column:
    """Each column equals its ``of_`` counterpart, NULLs too."""
    same = F.lit(True)
    for c in columns:
        same = same & F.col(c).eqNullSafe(F.col(f"of_{c}"))
    return same
