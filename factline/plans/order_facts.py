"""The order fact build: clean, deduplicate and join three raw tables.

Order of steps (it is part of the result, so do not reorder):

    order_items    project > drop critical NULLs > dedup > cast > drop invalid > total --+
                                                                               join order_id --+
    order_headers  project > drop critical NULLs > dedup > delivered filter > parse time --+   |
                                                                                  join customer_id > project
    customers      project > dedup > normalize state ---------------------------------------+

A NULL critical value never displaces a good duplicate (the drop comes first),
while a cancelled or malformed copy can win a dedup and then be filtered out,
losing the key. Inputs are projected to their contract columns first, so the
scans read only those columns and stray columns cannot collide in the joins.

Partitioning: every dedup is a ranked window over its full key, which Spark
plans with a partial group limit before the shuffle, so copies of one key
(however many) are cut down on each input partition and never reach one task
whole. Orders are then already partitioned by ``order_id`` and customers by
``customer_id``, which the joins reuse; the items are shuffled once more by
``order_id`` after their dedup, and the joined rows by ``customer_id``. A hot
join key left after the dedups is split by adaptive execution's skew-join
handling. Nothing here runs a Spark job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factline.contracts import (
    CUSTOMERS,
    DELIVERED_STATUSES,
    ORDER_HEADERS,
    ORDER_ITEMS,
    TableContract,
)
from factline.functions import is_valid_number, parse_double
from factline.operators.cleaning import (
    add_total_value,
    final_projection,
    normalize_states,
    parse_timestamps,
    status_filter,
)
from factline.operators.dedup import dedup_by_key
from factline.operators.joins import join_customers, join_items_orders
from factline.operators.quality import drop_critical_nulls


def project(df: DataFrame, contract: TableContract, carry: Sequence[str] = ()) -> DataFrame:
    """The contract's columns (plus ``carry``), each cast to its contract type."""
    cols = []
    for c in (*contract.columns, *carry):
        want = contract.type_of(c)
        cols.append(F.col(c) if df.schema[c].dataType == want else F.col(c).try_cast(want).alias(c))
    return df.select(*cols)


@dataclass(frozen=True)
class ItemStages:
    raw: DataFrame
    not_null: DataFrame
    dedup: DataFrame
    valid: DataFrame
    #: The dedup survivors with their parsed price and freight, and
    #: ``valid_number`` telling whether both are valid numbers.
    survivors: DataFrame


@dataclass(frozen=True)
class OrderStages:
    raw: DataFrame
    not_null: DataFrame
    dedup: DataFrame
    delivered: DataFrame


@dataclass(frozen=True)
class CustomerStages:
    raw: DataFrame
    dedup: DataFrame
    clean: DataFrame


_PRICE = "__price_value"
_FREIGHT = "__freight_value"


def item_stages(items: DataFrame, carry: Sequence[str] = ()) -> ItemStages:
    """Cleaned items stage by stage. ``carry`` keeps extra columns through the
    build (they also extend the tie-break, so the survivor stays deterministic).

    Numbers are parsed after the dedup: its shuffle then moves each of them once,
    as the text that decides between copies.
    """
    c = ORDER_ITEMS
    raw = project(items, c, carry)
    not_null = drop_critical_nulls(raw, c.critical)
    dedup = dedup_by_key(not_null, c.key, (*c.tie_break, *carry))
    parsed = dedup.withColumns({_PRICE: parse_double("price"), _FREIGHT: parse_double("freight_value")})
    survivors = parsed.withColumn("valid_number", is_valid_number(_PRICE) & is_valid_number(_FREIGHT))
    valid = (
        parsed.where(is_valid_number(_PRICE) & is_valid_number(_FREIGHT))
        .withColumns({"price": F.col(_PRICE), "freight_value": F.col(_FREIGHT)})
        .drop(_PRICE, _FREIGHT)
        .transform(add_total_value)
    )
    return ItemStages(raw, not_null, dedup, valid, survivors)


def order_stages(orders: DataFrame, allowed: Sequence[str] = DELIVERED_STATUSES,
                 carry: Sequence[str] = ()) -> OrderStages:
    """Cleaned order headers stage by stage. ``carry`` keeps extra columns
    through the build and extends the tie-break, as for the items."""
    c = ORDER_HEADERS
    raw = project(orders, c, carry)
    not_null = drop_critical_nulls(raw, c.critical)
    dedup = dedup_by_key(not_null, c.key, (*c.tie_break, *carry))
    delivered = status_filter(dedup, allowed=allowed).transform(parse_timestamps)
    return OrderStages(raw, not_null, dedup, delivered)


def customer_stages(customers: DataFrame) -> CustomerStages:
    """Cleaned customers stage by stage."""
    c = CUSTOMERS
    raw = project(customers, c)
    dedup = dedup_by_key(raw, c.key, c.tie_break)
    return CustomerStages(raw, dedup, dedup.transform(normalize_states))


def clean_order_items(items: DataFrame) -> DataFrame:
    """Items: drop critical NULLs, dedup, cast, drop invalid numbers, add total_value."""
    return item_stages(items).valid


def clean_order_headers(orders: DataFrame, allowed: Sequence[str] = DELIVERED_STATUSES) -> DataFrame:
    """Order headers: drop critical NULLs, dedup, keep delivered, parse purchase time."""
    return order_stages(orders, allowed).delivered


def clean_customers(customers: DataFrame) -> DataFrame:
    """Customers: dedup, normalize state."""
    return customer_stages(customers).clean


@dataclass(frozen=True)
class FactBuild:
    """Every stage of one fact build, all lazy. ``facts`` is the published shape."""

    customers: CustomerStages
    orders: OrderStages
    items: ItemStages
    joined_orders: DataFrame
    joined: DataFrame
    facts: DataFrame


def build_order_facts(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    allowed: Sequence[str] = DELIVERED_STATUSES,
    carry: Sequence[str] = (),
) -> FactBuild:
    """Compose the full build; see the module docstring for the order of steps."""
    cs = customer_stages(customers)
    os_ = order_stages(orders, allowed)
    its = item_stages(items, carry)
    joined_orders = join_items_orders(its.valid, os_.delivered)
    joined = join_customers(joined_orders, cs.clean)
    # Totalled anew from the same numbers, so that no total is moved by the shuffles of the joins.
    facts = joined.transform(add_total_value).transform(final_projection)
    return FactBuild(cs, os_, its, joined_orders, joined, facts)


def order_facts(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """One fact row per surviving delivered item; identical rows are legitimate."""
    return build_order_facts(customers, orders, items).facts
