"""Table contracts: what each input table must carry and how it is cleaned.

A contract names the columns a table must have, the columns that may not be
NULL, the key that identifies a row and the columns that pick the surviving
row when a key repeats. The order pipeline is three contracts plus one
composition (see ``factline.plans.order_facts``); every operator takes column
names as parameters, so other tables can reuse them with their own contracts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableContract:
    """Shape and cleaning rules of one input table.

    ``file_name`` is the path of the table inside a landed snapshot folder.
    ``columns`` are the columns the fact build keeps, in order; ``types`` maps
    the columns that are not text to the Spark type they are cast to after a
    CSV read. ``tie_break`` orders the copies of a key: the least row by these
    columns, compared as raw text, NULLs last, survives the dedup.
    """

    name: str
    file_name: str
    required: tuple[str, ...]
    critical: tuple[str, ...]
    key: tuple[str, ...]
    tie_break: tuple[str, ...]
    columns: tuple[str, ...]
    types: tuple[tuple[str, T.DataType], ...] = ()

    def type_of(self, column: str) -> T.DataType:
        return dict(self.types).get(column, T.StringType())


CUSTOMERS = TableContract(
    name="customers",
    file_name="customers",
    required=("customer_id", "customer_city", "customer_state"),
    critical=(),
    key=("customer_id",),
    tie_break=("customer_city", "customer_state"),
    columns=("customer_id", "customer_city", "customer_state"),
)

ORDER_HEADERS = TableContract(
    name="order_headers",
    file_name="order_headers",
    required=("order_id", "customer_id", "order_status", "order_purchase_timestamp"),
    critical=("order_id", "customer_id"),
    key=("order_id",),
    tie_break=("customer_id", "order_status", "order_purchase_timestamp"),
    columns=("order_id", "customer_id", "order_status", "order_purchase_timestamp"),
)

ORDER_ITEMS = TableContract(
    name="order_items",
    file_name="order_items",
    required=("order_id", "order_item_id", "price", "freight_value"),
    critical=("order_id", "price"),
    key=("order_id", "order_item_id"),
    tie_break=("price", "freight_value"),
    columns=("order_id", "order_item_id", "price", "freight_value"),
    types=(("order_item_id", T.LongType()),),
)

#: The three inputs of the order job, in the order the job reads them.
ORDER_CONTRACTS: tuple[TableContract, ...] = (CUSTOMERS, ORDER_HEADERS, ORDER_ITEMS)

#: Statuses an order must have to produce fact rows; compared exactly.
DELIVERED_STATUSES: tuple[str, ...] = ("delivered",)

#: Smallest number of input rows, over all tables together, a run accepts.
MIN_INPUT_ROWS = 1

#: The published fact table: column names in order and their declared types.
FACT_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_city", T.StringType()),
        T.StructField("customer_state", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("order_purchase_timestamp", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("freight_value", T.DoubleType()),
        T.StructField("total_value", T.DoubleType()),
    ]
)

FACT_COLUMNS: tuple[str, ...] = tuple(FACT_SCHEMA.fieldNames())

#: Name the run audit records carry.
JOB_NAME = "order_facts_job"
