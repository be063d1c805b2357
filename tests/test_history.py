"""Histories over snapshots and the erasure of persons, on small hand-made tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from factline.plans import erasure
from factline.plans.fact_job import run_fact_job
from factline.sinks.history import merge_snapshot, read_history
from factline.sinks.runs import read_all_runs
from factline.sources.csv import read_csv_text
from factline.sources.snapshots import is_complete, land_snapshot

STATE = "id string, status string"


def test_history_of_states(spark, scratch_dir):
    root = f"{scratch_dir}/history"
    snapshots = {
        "s1": [("kept", "x"), ("changed", "x"), ("gone", "x"), ("back", None)],
        "s2": [("kept", "x"), ("changed", "y"), ("new", "x")],
        "s3": [("kept", "x"), ("changed", "y"), ("new", None), ("back", None)],
    }

    def merge(name):
        merge_snapshot(spark.createDataFrame(snapshots[name], STATE), root, name, "id")

    def history():
        rows = read_history(spark, root, "id", spark.createDataFrame([], STATE).schema).collect()
        return sorted(map(tuple, rows), key=str)

    for name in snapshots:
        merge(name)
    want = sorted([
        ("kept", "x", "s1", None), ("changed", "x", "s1", "s2"), ("changed", "y", "s2", None), ("gone", "x", "s1", "s2"),
        ("back", None, "s1", "s2"), ("back", None, "s3", None), ("new", "x", "s2", "s3"), ("new", None, "s3", None),
    ], key=str)
    assert history() == want
    for name in snapshots:
        merge(name)
    assert history() == want
    with pytest.raises(ValueError, match="s0"):
        merge_snapshot(spark.createDataFrame([("kept", "x")], STATE), root, "s0", "id")
    os.remove(f"{root}/snapshot=s3/_SUCCESS")  # the merge of s3 was stopped
    assert {r[3] for r in history() if r[0] == "kept"} == {None} and not [r for r in history() if r[2] == "s3"]
    merge("s3")
    assert history() == want


def marketplace(spark):
    """Three persons; customer record c3 is shared by two of them."""
    customers = spark.createDataFrame(
        [("c1", "ann", "x", "AA"), ("c2", "bob", "x", "AA"), ("c3", "bob", "x", "AA"), ("c3", "ann", "y", "AA"), ("c4", "eve", "x", "AA"), (None, "ann", "x", "AA")],
        "customer_id string, customer_unique_id string, customer_city string, customer_state string")
    headers = spark.createDataFrame([(f"o{i}", f"c{i}", "delivered", "2022-01-01") for i in range(1, 5)], "order_id string, customer_id string, order_status string, order_purchase_timestamp string")
    items = spark.createDataFrame([(f"o{i}", n, "1.00", "1.00") for i in range(1, 5) for n in (1, 2)], "order_id string, order_item_id long, price string, freight_value string")
    return {"customers": customers, "order_headers": headers, "order_items": items}


def test_erasure_can_be_stopped_anywhere_and_repeated(spark, scratch_dir, monkeypatch):
    snap = land_snapshot(spark, marketplace(spark), f"{scratch_dir}/in", "20240101_000000")
    runs, request = f"{scratch_dir}/runs", f"{scratch_dir}/requests/7"
    for run_id in ("r1", "r 2"):
        run_fact_job(spark, snap, runs, run_id, f"{scratch_dir}/audit")
    listed = spark.createDataFrame([("ann",), ("nobody",), (None,)], "customer_unique_id string")

    def stop_while_replacing(root, run_id):
        def write(df):
            df.where("false").write.mode("overwrite").parquet(f"{root}/{run_id}")  # the old files are gone, the new ones not there
            raise RuntimeError("stopped")
        return write

    with monkeypatch.context() as m:
        m.setattr(erasure, "run_folder_sink", stop_while_replacing)
        with pytest.raises(RuntimeError):
            erasure.erase_persons(spark, listed, request, [snap], runs)
    for _ in range(2):
        erasure.erase_persons(spark, listed, request, [snap], runs)
        left = read_all_runs(spark, runs).groupBy("run_id", "customer_id").agg(F.count("*").alias("n")).collect()
        assert sorted(map(tuple, left)) == [(r, c, 2) for r in ("r 2", "r1") for c in ("c2", "c4")]
        rows = read_csv_text(spark, f"{snap}/customers").select("customer_id", "customer_unique_id").collect()
        assert sorted(map(tuple, rows)) == [("c2", "bob"), ("c4", "eve")]
        assert is_complete(spark, snap)
    run_fact_job(spark, snap, runs, "later", f"{scratch_dir}/audit")
    assert {r.customer_id for r in read_all_runs(spark, runs).where("run_id = 'later'").collect()} == {"c2", "c4"}


def test_erasure_keeps_tables_compressed(spark, scratch_dir):
    snap = land_snapshot(spark, marketplace(spark), f"{scratch_dir}/in", "20240101_000000")
    run_fact_job(spark, snap, f"{scratch_dir}/runs", "r1", f"{scratch_dir}/audit")
    listed = spark.createDataFrame([("ann",)], "customer_unique_id string")
    erasure.erase_persons(spark, listed, f"{scratch_dir}/requests/1", [snap], f"{scratch_dir}/runs")
    for folder, end in ((f"{snap}/customers", ".csv.gz"), (f"{scratch_dir}/runs/r1", ".zstd.parquet")):
        parts = [f for f in os.listdir(folder) if f.startswith("part-")]
        assert parts and all(f.endswith(end) for f in parts)
