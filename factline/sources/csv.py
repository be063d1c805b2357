"""CSV exports: read by header as text, or with inferred types; load a dataset.

A CSV read binds columns by the header names, never by position, so a file
with reordered or extra columns still lands each value in its named column;
the contract check then runs on those names. Reading as text and casting
afterwards avoids an inference pass over the data and keeps ids such as
``007`` intact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factline.contracts import ORDER_CONTRACTS
from factline.errors import ContractError, SnapshotError
from factline.sources.filesystem import FileSystem

# Options shared by the writer and the readers: RFC 4180 quoting, text kept
# as is (the writer trims white space unless told not to), NULL as an empty
# field.
CSV_OPTIONS: dict[str, str] = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "enforceSchema": "false",  # part files whose header has another order of columns are refused
    "encoding": "UTF-8",
    "compression": "gzip",  # of written files; a file is read whole by one task in any case
}

#: File (or folder of part files) of each order table inside a snapshot.
DEFAULT_FILE_NAMES: dict[str, str] = {c.name: c.file_name for c in ORDER_CONTRACTS}


LARGE_FILE = 1 << 30
"""Bytes from which it pays to look for line breaks inside values, because a file without them can be split."""


def _whole_files(spark: SparkSession, path: str) -> str:
    """``true`` if each file of ``path`` must be read by one task to find its records.

    A quoted value may hold line breaks, so a record's end can't be found from the middle
    of a file. Exports in many files lose nothing by that. For a large file, one pass over
    its lines tells whether a quoted value goes on in the next: a line then has an odd
    number of quotes.
    """
    if max(FileSystem(spark).file_sizes(path).values(), default=0) < LARGE_FILE:
        return "true"
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return str(not spark.read.text(path).where(quotes % 2 == 1).isEmpty()).lower()


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A CSV export with a header row; every column as text, empty fields NULL.

    Line breaks, quotes and commas inside quoted values are part of the text.
    """
    return spark.read.options(**CSV_OPTIONS, multiLine=_whole_files(spark, path)).option("inferSchema", "false").csv(path)


def load_exports(spark: SparkSession, exports: Mapping[str, str], required: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Exports of one table that differ in the order and number of their columns, as one table.

    ``exports`` maps each export's name, which becomes the column ``export``, to its path.
    Values are matched by header name; ``columns`` that an export lacks are NULL there. One
    that lacks a ``required`` column fails the load, naming both, before any row is read.
    """
    tables = {name: read_csv_text(spark, path) for name, path in exports.items()}
    for name, table in tables.items():
        missing = [c for c in required if c not in table.columns]
        if missing:
            raise ContractError(f"Export {name} lacks required columns: {missing}")
    parts = []
    for name, table in tables.items():
        values = [F.col(f"`{c}`") if c in table.columns else F.lit(None).cast("string").alias(c) for c in columns]
        parts.append(table.select(F.lit(name).alias("export"), *values))
    return reduce(DataFrame.union, parts)


def read_csv_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """A CSV export with a header row and inferred column types.

    Inference costs an extra pass over the sampled data; ``sampling_ratio``
    bounds it on large files.
    """
    return (
        spark.read.options(**CSV_OPTIONS, multiLine=_whole_files(spark, path))
        .option("inferSchema", "true")
        .option("samplingRatio", str(sampling_ratio))
        .csv(path)
    )


def load_dataset(
    spark: SparkSession, base: str, file_names: Mapping[str, str] = DEFAULT_FILE_NAMES
) -> dict[str, DataFrame]:
    """Every table of a snapshot folder, read as text by header.

    Fails naming the first missing file before any data is read.
    """
    fs = FileSystem(spark)
    tables = {}
    for name, file_name in file_names.items():
        path = f"{base.rstrip('/')}/{file_name}"
        if not fs.has_data(path):
            raise SnapshotError(f"[{name}] Missing input file: {path}")
        tables[name] = read_csv_text(spark, path)
    return tables


def dataset_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: ``row_count`` (data lines read) and ``column_names`` in file order."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.array(*[F.lit(c) for c in df.columns]).cast("array<string>").alias("column_names"),
        )
        for name, df in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
