"""Numeric column functions: safe text-to-double casts, totals and exact sums.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never raise on bad text, whatever ``spark.sql.ansi.enabled``
says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number as text: optional sign, digits with an optional decimal point (or a
# leading point), optional exponent; or NaN / Inf / Infinity in any case with an
# optional sign. Outer white space is allowed.
NUMBER_TEXT = (
    r"^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|[nN][aA][nN]|[iI][nN][fF](?:[iI][nN][iI][tT][yY])?)\s*$"
)


def parse_double(text: Column | str) -> Column:
    """Text to double; anything that is not a plain number becomes NULL.

    Accepts signed decimal and exponent forms with outer white space, and
    NaN, Inf or Infinity in any case with an optional sign. Rejects what
    Java's parser would also take, such as ``1.5d`` or hex floats, as well as
    empty text, comma decimals, words and currency signs. One regular
    expression checks the form; Spark's own cast then gives the value (it
    trims the white space and reads the infinity words), except for a signed
    NaN, which it does not read.
    """
    text = F.col(text) if isinstance(text, str) else text
    text = text.cast("string")
    return F.when(
        text.rlike(NUMBER_TEXT),
        F.when(text.ilike("%nan%"), F.lit(float("nan"))).otherwise(text.try_cast("double")),
    )


def is_valid_number(value: Column | str) -> Column:
    """True when a double is neither NULL nor NaN (infinities are valid)."""
    value = F.col(value) if isinstance(value, str) else value
    return value.isNotNull() & ~F.isnan(value)


def round_half_up(value: Column, scale: int = 2) -> Column:
    """Round half away from zero on the shortest decimal form of a double.

    Spark's ``round`` on a double goes through that decimal form, so
    ``1.005`` gives ``1.01``; NaN and infinities pass through unchanged.
    """
    return F.round(value, scale)


def total_value(price: Column | str, freight: Column | str, scale: int = 2) -> Column:
    """Price plus freight, a NULL part counted as zero, rounded to ``scale`` places."""
    price = F.col(price) if isinstance(price, str) else price
    freight = F.col(freight) if isinstance(freight, str) else freight
    return round_half_up(
        F.coalesce(price, F.lit(0.0)) + F.coalesce(freight, F.lit(0.0)), scale
    )


EXACT_MONEY_LIMIT = 1e20
"""Money from this size on is summed as doubles: a decimal of 38 digits could overflow."""


def money_sum(value: Column | str, scale: int = 2) -> Column:
    """Aggregate: exact sum of money values, rounded half away from zero.

    Values below 1e20 are summed as decimals, so the result does not depend
    on the order in which partitions are combined. Larger ones, which have
    no cents, infinities and NaN are summed as doubles and added, so every
    valid price counts and the IEEE result (Infinity, -Infinity or NaN) shows.
    """
    value = F.col(value) if isinstance(value, str) else value
    small = F.abs(value) < EXACT_MONEY_LIMIT  # not so for NaN, which compares as largest
    exact = round_half_up(F.sum(F.when(small, value).cast(f"decimal(38,{scale})")).cast("double"), scale)
    large = F.sum(F.when(~small, value))
    return F.when(large.isNull(), exact).otherwise(large + F.coalesce(exact, F.lit(0.0)))
