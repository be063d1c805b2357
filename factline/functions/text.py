"""Text column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_state(state: Column | str) -> Column:
    """Upper-case by full Unicode case mapping; NULL becomes ``''``; no trimming."""
    state = F.col(state) if isinstance(state, str) else state
    return F.upper(F.coalesce(state, F.lit("")))


def empty_as_null(text: Column | str) -> Column:
    """Empty text becomes NULL, as a CSV reader reads an empty field."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text == "", F.lit(None).cast("string")).otherwise(text)


def path_name(uri: Column | str, above: int = 0) -> Column:
    """The name of a file, or of the folder ``above`` levels over it, from the file's URI: ``run 1`` from ``run%201``.

    The URI is cut at its slashes from the end, which costs far less per row than a regular expression.
    """
    part = F.substring_index(F.substring_index(uri, "/", -1 - above), "/", 1)
    return F.url_decode(F.replace(part, F.lit("+"), F.lit("%2B")))
