"""Timestamp column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 date, optionally followed by 'T' or a space, HH:mm, optional
# :ss with an optional fraction, and an optional zone (Z or an offset).
# Outer white space is allowed.
ISO_TIMESTAMP = (
    r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?"
    r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?\s*$"
)

_WHITE_SPACE = " \t\n\r\f\u000b"


def parse_iso_timestamp(text: Column | str) -> Column:
    """ISO-8601 text to a timestamp, read as UTC when it names no zone.

    A date alone is midnight UTC; an offset or ``Z`` is honoured. Impossible
    dates or times, other layouts, words, empty text and NULL give NULL.

    One regular expression checks the layout. The text is then completed
    with cheap string functions to ``yyyy-MM-ddTHH:mm:ss[.f]<zone>``, adding
    ``Z`` when no zone is given, so the value does not depend on the session
    time zone; the cast is a ``try_cast``, so impossible dates give NULL and
    nothing raises.
    """
    text = F.col(text) if isinstance(text, str) else text
    text = text.cast("string")
    s = F.btrim(text, F.lit(_WHITE_SPACE))
    date = F.substring(s, 1, 10)
    rest = F.substring(s, F.lit(12), F.length(s))  # after the 'T' or space
    has_seconds = F.substring(rest, 6, 1) == ":"
    time = F.when(F.length(s) == 10, F.lit("00:00:00")).when(
        has_seconds, rest
    ).otherwise(F.concat(F.substring(rest, 1, 5), F.lit(":00"), F.substring(rest, F.lit(6), F.length(rest))))
    zoned = (F.instr(rest, "Z") > 0) | (F.instr(rest, "+") > 0) | (F.instr(rest, "-") > 0)
    full = F.concat(date, F.lit("T"), time, F.when(zoned, F.lit("")).otherwise(F.lit("Z")))
    return F.when(text.rlike(ISO_TIMESTAMP), full.try_cast("timestamp"))


def utc_date(time: Column | str) -> Column:
    """The UTC day of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(time)
    day = F.lit(86_400_000_000)
    return F.date_from_unix_date(((micros - F.pmod(micros, day)) / day).cast("int"))


def utc_month(time: Column | str) -> Column:
    """The first day of a timestamp's UTC month."""
    return F.trunc(utc_date(time), "month")
