"""Row filters and column casts of the fact build.

Each operator is a ``DataFrame -> DataFrame`` function with column names as
parameters, usable with ``df.transform``; none runs a Spark job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factline.contracts import DELIVERED_STATUSES, FACT_SCHEMA
from factline.functions import (
    is_valid_number,
    normalize_state,
    parse_double,
    parse_iso_timestamp,
    total_value,
)


def status_filter(
    df: DataFrame, column: str = "order_status", allowed: Sequence[str] = DELIVERED_STATUSES
) -> DataFrame:
    """Keep rows whose status equals one of ``allowed`` exactly (no trim, no case folding)."""
    return df.where(F.col(column).isin(list(allowed)))


def cast_numeric(df: DataFrame, columns: Sequence[str] = ("price", "freight_value")) -> DataFrame:
    """Cast text columns to double; malformed text becomes NULL (see ``parse_double``)."""
    return df.withColumns({c: parse_double(c) for c in columns})


def drop_invalid_numeric(df: DataFrame, columns: Sequence[str] = ("price", "freight_value")) -> DataFrame:
    """Drop rows where any of ``columns`` is NULL or NaN; infinities and negatives stay."""
    keep = F.lit(True)
    for c in columns:
        keep = keep & is_valid_number(c)
    return df.where(keep)


def add_total_value(
    df: DataFrame, price: str = "price", freight: str = "freight_value", name: str = "total_value"
) -> DataFrame:
    """Add ``price + freight`` (NULL as 0) rounded half away from zero to 2 places."""
    return df.withColumn(name, total_value(price, freight))


def normalize_states(df: DataFrame, column: str = "customer_state") -> DataFrame:
    """Upper-case the state column, NULL becoming ``''``."""
    return df.withColumn(column, normalize_state(column))


def parse_timestamps(df: DataFrame, column: str = "order_purchase_timestamp") -> DataFrame:
    """Parse an ISO-8601 text column into a UTC timestamp; bad text gives NULL, rows stay."""
    return df.withColumn(column, parse_iso_timestamp(column))


def cast_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, each cast to its declared type."""
    return df.select(
        *[
            (F.col(f.name) if df.schema[f.name].dataType == f.dataType
             else F.col(f.name).try_cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def final_projection(df: DataFrame) -> DataFrame:
    """The nine published fact columns, in order, with their declared types."""
    return cast_to_schema(df, FACT_SCHEMA)
