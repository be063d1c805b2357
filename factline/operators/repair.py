"""Repairs of raw rows: one spelling per place, and prices that can't be right held back."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factline.functions import is_valid_number, parse_double
from factline.sinks.steps import written_step
from factline.sources.snapshots import write_csv

OUTLIER_FACTOR = 100


def composed(text: Column) -> Column:
    """Text in composed Unicode form (NFC), for which Spark has no function."""
    @F.arrow_udf("string")
    def normalize(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else unicodedata.normalize("NFC", t) for t in texts.to_pylist()], pa.string())

    return normalize(text)


def tidy(text: Column) -> Column:
    """Outer white space of any Unicode kind removed, inner runs as one space, empty text as NULL."""
    text = F.regexp_replace(F.regexp_replace(text, r"(?U)\s+", " "), "^ | $", "")
    return F.when(text != "", text)


def _most_frequent(rows: DataFrame, by: str, value: str) -> DataFrame:
    """(of, usual): the most frequent ``value`` for each ``by``, the least text on ties; NULLs don't count."""
    counts = rows.where(F.col(by).isNotNull() & F.col(value).isNotNull()).groupBy(by, value).agg(F.count("*").alias("n"))
    return counts.groupBy(F.col(by).alias("of")).agg(F.min(F.struct((-F.col("n")).alias("n"), value))[value].alias("usual"))


def repaired_places(customers: DataFrame, city: str = "customer_city", state: str = "customer_state", zip_code: str = "customer_zip_code_prefix") -> DataFrame:
    """``customers`` with one spelling per city and state, and missing ones filled in.

    Cities are lower-cased, states upper-cased; Unicode form and white space are made
    even. A missing city becomes the usual one of its zip code, then a missing state that
    of its city. Where none is known, NULL stays. All rows and other columns stay.
    """
    even = customers.withColumns({city: tidy(composed(F.lower(city))), state: tidy(composed(F.upper(state)))})
    for missing, by in ((city, zip_code), (state, city)):
        usual = _most_frequent(even, by, missing)
        even = even.join(usual, F.col(by) == F.col("of"), "left").withColumn(missing, F.coalesce(missing, "usual")).drop("of", "usual")
    return even.select(*customers.columns)


def price_checked(items: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """(row, price, usual_price, held_back) of every item row.

    The usual price is the exact median of the product's finite prices above zero. Held
    back are prices of zero or less, infinite ones, and those more than ``factor`` times
    above or below the usual. Text that is no number passes; the fact build drops it.
    """
    rows = items.select(F.struct("*").alias("row"), "product_id", parse_double("price").alias("price"))
    usual = rows.where((F.col("price") > 0) & (F.col("price") < float("inf"))).groupBy(F.col("product_id").alias("of")).agg(F.median("price").alias("usual_price"))
    price, middle = F.col("price"), F.col("usual_price")
    far = (price <= 0) | (F.abs(price) == float("inf")) | (price > factor * middle) | (price < middle / factor)
    checked = rows.join(usual, F.col("product_id").eqNullSafe(F.col("of")), "left")
    return checked.select("row", "price", "usual_price", F.coalesce(is_valid_number("price") & far, F.lit(False)).alias("held_back"))


def hold_back_outliers(items: DataFrame, held_back: str, passed: str) -> None:
    """Write items with doubtful prices to ``held_back`` and all others, unchanged, to ``passed``.

    ``held_back`` is Parquet with the price as read and the product's usual price beside
    the ids; ``passed`` is CSV with a header, as the fact job reads a table of a snapshot.
    Both are written from one stored result, so every row is in exactly one of them.
    """
    checked = written_step(price_checked(items), "checked-prices")
    ids = [F.col(f"row.{c}") for c in ("order_id", "order_item_id", "product_id")]
    checked.where("held_back").select(*ids, "price", "usual_price").write.parquet(held_back)
    write_csv(checked.where("NOT held_back").select("row.*"), passed)
