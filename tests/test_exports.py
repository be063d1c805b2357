"""CSV text with line breaks, exports whose columns differ, and repairs of raw rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from factline.errors import ContractError
from factline.operators.repair import hold_back_outliers, repaired_places
from factline.sources import csv
from factline.sources.snapshots import write_csv

TEXTS = ["line one\nline two", 'a "quoted" word', 'ends with "', "a, b", " outer space ", '\n"', "two\n\nbreaks", None, "plain"]


@pytest.mark.parametrize("large", [1 << 30, 0])
def test_text_with_line_breaks_comes_back_unchanged(spark, scratch_dir, monkeypatch, large):
    monkeypatch.setattr(csv, "LARGE_FILE", large)
    rows = [(str(i), t, "end") for i, t in enumerate(TEXTS)]
    write_csv(spark.createDataFrame(rows, "id string, city string, last string").coalesce(1), f"{scratch_dir}/t")
    assert sorted(map(tuple, csv.read_csv_text(spark, f"{scratch_dir}/t").collect())) == rows
    write_csv(spark.createDataFrame([("1", "x")], "id string, city string"), f"{scratch_dir}/plain")
    assert csv._whole_files(spark, f"{scratch_dir}/plain") == ("false" if large == 0 else "true")


def test_exports_match_by_header(spark, scratch_dir):
    write_csv(spark.createDataFrame([("1", "a\nb")], "id string, name string"), f"{scratch_dir}/old")
    write_csv(spark.createDataFrame([("new", "c", "2")], "extra string, name string, id string"), f"{scratch_dir}/new")
    paths = {n: f"{scratch_dir}/{n}" for n in ("old", "new")}
    got = csv.load_exports(spark, paths, ["id"], ["id", "extra", "name"])
    assert got.columns == ["export", "id", "extra", "name"]
    assert sorted(map(tuple, got.collect())) == [("new", "2", "new", "c"), ("old", "1", None, "a\nb")]
    with pytest.raises(ContractError, match="old.*extra"):
        csv.load_exports(spark, paths, ["id", "extra"], ["id"])


def test_places_get_one_spelling(spark):
    """Places made up for the test: other case, decomposed accents, odd white space, ties."""
    rows = [(1, 10, "São  José", "aa"), (2, 10, " SÃO JOSÉ ", None), (3, 10, None, "BB"), (4, 10, "b", "AA"), (5, None, None, ""), (6, 20, "y", "x"), (7, 20, "x", "x"), (8, 20, " ", None)]
    customers = spark.createDataFrame(rows, "n int, customer_zip_code_prefix long, customer_city string, customer_state string")
    repaired = repaired_places(customers)
    got = {r.n: (r.customer_city, r.customer_state) for r in repaired.collect()}
    place = "são josé"
    assert got == {1: (place, "AA"), 2: (place, "AA"), 3: (place, "BB"), 4: ("b", "AA"), 5: (None, None), 6: ("y", "X"), 7: ("x", "X"), 8: ("x", "X")}
    assert {tuple(r) for r in repaired_places(repaired).collect()} == {tuple(r) for r in repaired.collect()}


def test_doubtful_prices_are_held_back(spark, scratch_dir):
    prices = ["10.00", "12.00", " 11 ", "1200", "1100", "0.10", "0", "-5", "Infinity", "N/A", None, "NaN"]
    items = spark.createDataFrame([("o", i, "p", p) for i, p in enumerate(prices)] + [("o", 99, "q", "0.00"), ("o", 98, None, "7")], "order_id string, order_item_id long, product_id string, price string")
    hold_back_outliers(items, f"{scratch_dir}/held", f"{scratch_dir}/passed")
    held = {r.order_item_id: (r.price, r.usual_price) for r in spark.read.parquet(f"{scratch_dir}/held").collect()}
    assert held == {3: (1200.0, 11.5), 5: (0.1, 11.5), 6: (0.0, 11.5), 7: (-5.0, 11.5), 8: (float("inf"), 11.5), 99: (0.0, None)}
    passed = csv.read_csv_text(spark, f"{scratch_dir}/passed").select(F.col("order_item_id").cast("int"), "price").collect()
    assert sorted(map(tuple, passed), key=str) == sorted([(i, p) for i, p in enumerate(prices) if i not in held] + [(98, "7")], key=str)
