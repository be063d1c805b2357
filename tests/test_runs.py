"""Round trips through files: landing, lookup, runs, reruns, sinks and the audit."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from factline.contracts import TableContract
from factline.errors import ContractError, GateError, SnapshotError
from factline.plans.audit import read_audit
from factline.plans.fact_job import backfill, run_fact_job, run_latest_snapshot
from factline.sinks.runs import (
    latest_only_sink,
    publish_table,
    read_all_runs,
    read_latest,
    read_run,
    read_run_partitions,
    refresh_table,
    run_partition_sink,
)
from factline.sources.csv import load_dataset, read_csv_text
from factline.sources.filesystem import FileSystem
from factline.sources.snapshots import is_complete, land_snapshot, latest_snapshot, list_snapshots, mark_complete, snapshot_completeness, write_csv

from test_edge_fixture import edge_tables


def tables(spark):
    c, o, i = edge_tables(spark)
    return {"customers": c, "order_headers": o, "order_items": i}


def test_csv_round_trip_keeps_text_and_reads_empty_as_null(spark, scratch_dir):
    df = spark.createDataFrame([("a", "  padded  ", "x,y"), ("b", "", 'say "hi"'), ("c", None, "é́")],
                               "k string, v string, w string")
    snap = land_snapshot(spark, {"t": df}, scratch_dir, "20240101_000000",
                         contracts=[TableContract("t", "t", (), (), (), (), ())])
    back = sorted(tuple(r) for r in read_csv_text(spark, f"{snap}/t").collect())
    assert back == [("a", "  padded  ", "x,y"), ("b", None, 'say "hi"'), ("c", None, "é́")]


def test_landing_refuses_missing_table_and_leaves_nothing(spark, scratch_dir):
    t = tables(spark)
    t["order_items"] = None
    with pytest.raises(SnapshotError, match="order_items"):
        land_snapshot(spark, t, scratch_dir, "20240101_000000")
    assert FileSystem(spark).list_folders(scratch_dir, include_hidden=True) == []


def test_latest_snapshot_and_completeness(spark, scratch_dir):
    with pytest.raises(SnapshotError, match=scratch_dir):
        latest_snapshot(spark, scratch_dir)
    land_snapshot(spark, tables(spark), scratch_dir, "20240101_000000")
    land_snapshot(spark, tables(spark), scratch_dir, "20240201_000000")
    assert latest_snapshot(spark, scratch_dir).endswith("20240201_000000")
    assert list_snapshots(spark, scratch_dir) == ["20240101_000000", "20240201_000000"]
    assert snapshot_completeness(spark, scratch_dir).where("NOT present").count() == 0
    with pytest.raises(SnapshotError, match="Missing input file"):
        load_dataset(spark, f"{scratch_dir}/20240301_000000")


def test_job_runs_rerun_and_audit(spark, scratch_dir):
    snap = land_snapshot(spark, tables(spark), f"{scratch_dir}/in", "20240101_000000")
    out, audit = f"{scratch_dir}/runs", f"{scratch_dir}/audit"
    result = run_fact_job(spark, snap, out, "r1", audit)
    assert result.metrics.output_row_count == 4 and read_run(spark, out, "r1").count() == 4
    run_fact_job(spark, snap, out, "r1", audit)
    assert read_all_runs(spark, out).count() == 4
    run_fact_job(spark, snap, out, "r2", audit)
    assert read_all_runs(spark, out).groupBy("run_id").count().count() == 2

    def stop(df):
        return df.withColumn("order_id", F.when(F.spark_partition_id() >= 0, F.raise_error(F.lit("stop"))))
    with pytest.raises(Exception):
        run_fact_job(spark, snap, out, "r3", audit, before_write=stop)
    assert read_all_runs(spark, out).where("run_id = 'r3'").count() == 0
    rows = {r.correlation_id + r.status: r for r in read_audit(spark, audit).collect()}
    assert set(rows) == {"r1success", "r2success", "r3failed"} and len(read_audit(spark, audit).collect()) == 4
    failed = rows["r3failed"]
    assert failed.output_row_count == 0 and failed.input_row_count == 27 and "stop" in failed.error


def test_gates_fail_before_writing(spark, scratch_dir):
    t = tables(spark)
    empty = {k: v.limit(0) for k, v in t.items()}
    snap = land_snapshot(spark, empty, f"{scratch_dir}/in", "20240101_000000")
    with pytest.raises(GateError, match="0 rows"):
        run_fact_job(spark, snap, f"{scratch_dir}/runs", "r", f"{scratch_dir}/audit")
    no_facts = dict(t)
    no_facts["order_headers"] = t["order_headers"].where("order_status = 'cancelled'")
    snap2 = land_snapshot(spark, no_facts, f"{scratch_dir}/in", "20240201_000000")
    with pytest.raises(GateError, match="no rows"):
        run_fact_job(spark, snap2, f"{scratch_dir}/runs", "r", f"{scratch_dir}/audit")
    assert not FileSystem(spark).exists(f"{scratch_dir}/runs/r")
    broken = dict(t)
    broken["order_items"] = t["order_items"].drop("freight_value", "order_item_id")
    snap3 = land_snapshot(spark, broken, f"{scratch_dir}/in", "20240301_000000")
    with pytest.raises(ContractError, match=r"order_items.*order_item_id.*freight_value"):
        run_fact_job(spark, snap3, f"{scratch_dir}/runs", "r", f"{scratch_dir}/audit")
    assert [r.status for r in read_audit(spark, f"{scratch_dir}/audit").collect()] == ["failed"] * 3


def test_latest_only_and_partitioned_sinks(spark, scratch_dir):
    t = tables(spark)
    part = dict(t)
    part["order_items"] = t["order_items"].where("order_id = 'o2'")
    a = land_snapshot(spark, part, f"{scratch_dir}/in", "20240101_000000")
    b = land_snapshot(spark, t, f"{scratch_dir}/in", "20240201_000000")
    latest = f"{scratch_dir}/latest"
    for snap in (a, b):
        run_fact_job(spark, snap, "unused", "x", f"{scratch_dir}/audit", sink=latest_only_sink(latest))
    assert read_latest(spark, latest).count() == 4
    broken = lambda facts: facts.withColumn("total_value", F.raise_error(F.lit("made up for the test")).cast("double"))
    with pytest.raises(Exception, match="made up for the test"):
        run_fact_job(spark, a, "unused", "x", f"{scratch_dir}/audit", sink=latest_only_sink(latest), before_write=broken)
    assert read_latest(spark, latest).count() == 4  # readers keep the last good run
    assert read_latest(spark, f"{scratch_dir}/never written").count() == 0
    table = f"{scratch_dir}/partitioned"
    for ts, snap in (("t1", a), ("t2", a), ("t1", b)):
        run_fact_job(spark, snap, "unused", ts, f"{scratch_dir}/audit", sink=run_partition_sink(table, ts))
    counts = {r.run_timestamp: r["count"] for r in read_run_partitions(spark, table).groupBy("run_timestamp").count().collect()}
    assert counts == {"t1": 4, "t2": 1}
    one = read_run_partitions(spark, table).where("run_timestamp = 't2'")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(run_timestamp" in plan and "t2" in plan


def test_catalog_table_sees_later_runs(spark, scratch_dir):
    snap = land_snapshot(spark, tables(spark), f"{scratch_dir}/in", "20240101_000000")
    run_fact_job(spark, snap, f"{scratch_dir}/runs", "r1", f"{scratch_dir}/audit")
    name = publish_table(spark, "facts_test_db", "facts", f"{scratch_dir}/runs",
                         database_location=f"{scratch_dir}/db")
    assert spark.table(name).count() == 4
    run_fact_job(spark, snap, f"{scratch_dir}/runs", "r2", f"{scratch_dir}/audit")
    refresh_table(spark, name)
    assert spark.table(name).count() == 8
    spark.sql(f"DROP TABLE {name}")


def test_backfill_restarts_where_it_stopped(spark, scratch_dir):
    for stamp in ("20240101_000000", "20240201_000000", "20240301_000000"):
        land_snapshot(spark, tables(spark), f"{scratch_dir}/in", stamp)
    first = backfill(spark, f"{scratch_dir}/in", f"{scratch_dir}/runs", f"{scratch_dir}/audit", max_runs=2)
    assert [r.run_id for r in first] == ["20240101_000000", "20240201_000000"]
    second = backfill(spark, f"{scratch_dir}/in", f"{scratch_dir}/runs", f"{scratch_dir}/audit")
    assert [r.run_id for r in second] == ["20240301_000000"]
    assert backfill(spark, f"{scratch_dir}/in", f"{scratch_dir}/runs", f"{scratch_dir}/audit") == []
    assert read_audit(spark, f"{scratch_dir}/audit").count() == 3


def test_run_latest_snapshot_reports_missing_tables(spark, scratch_dir):
    land_snapshot(spark, tables(spark), f"{scratch_dir}/in", "20240101_000000")
    write_csv(tables(spark)["customers"], f"{scratch_dir}/in/20240201_000000/customers")
    with pytest.raises(SnapshotError, match=r"order_headers.*order_items"):
        run_latest_snapshot(spark, f"{scratch_dir}/in", f"{scratch_dir}/runs", f"{scratch_dir}/audit", snapshot=f"{scratch_dir}/in/20240201_000000")
    failed = read_audit(spark, f"{scratch_dir}/audit").collect()
    assert len(failed) == 1 and failed[0].status == "failed" and "order_items" in failed[0].error
    with pytest.raises(SnapshotError, match="No snapshot"):
        run_latest_snapshot(spark, f"{scratch_dir}/empty", f"{scratch_dir}/runs", f"{scratch_dir}/audit", run_id="r9")
    assert read_audit(spark, f"{scratch_dir}/audit").where("correlation_id = 'r9' AND status = 'failed'").count() == 1


def test_snapshot_counts_once_all_its_files_are_there(spark, scratch_dir):
    base, runs, audit = (f"{scratch_dir}/{n}" for n in ("in", "runs", "audit"))
    land_snapshot(spark, tables(spark), base, "20240101_000000")
    late = f"{base}/20240201_000000"
    for name in ("customers", "order_headers"):
        write_csv(tables(spark)[name], f"{late}/{name}")
    with pytest.raises(SnapshotError, match="order_items"):
        mark_complete(spark, late)
    write_csv(tables(spark)["order_items"], f"{late}/order_items")
    assert not is_complete(spark, late) and latest_snapshot(spark, base).endswith("20240101_000000")
    assert [r.run_id for r in backfill(spark, base, runs, audit)] == ["20240101_000000"]
    mark_complete(spark, late)
    assert latest_snapshot(spark, base) == late
    # A marker that arrived before the last file of its table, as when a folder is copied.
    part = next(p for p in os.listdir(f"{late}/order_items") if p.startswith("part"))
    os.rename(f"{late}/order_items/{part}", f"{scratch_dir}/{part}")
    assert not is_complete(spark, late) and backfill(spark, base, runs, audit) == []
    os.rename(f"{scratch_dir}/{part}", f"{late}/order_items/{part}")
    assert [r.run_id for r in backfill(spark, base, runs, audit)] == ["20240201_000000"]


def test_failed_rerun_shows_no_rows(spark, scratch_dir):
    snap = land_snapshot(spark, tables(spark), f"{scratch_dir}/in", "20240101_000000")
    run_fact_job(spark, snap, f"{scratch_dir}/runs", "r", f"{scratch_dir}/audit")
    run_fact_job(spark, snap, f"{scratch_dir}/runs", "other", f"{scratch_dir}/audit")
    with pytest.raises(SnapshotError):
        run_fact_job(spark, f"{scratch_dir}/nowhere", f"{scratch_dir}/runs", "r", f"{scratch_dir}/audit")
    assert read_run(spark, f"{scratch_dir}/runs", "r").count() == 0
    assert {r.run_id for r in read_all_runs(spark, f"{scratch_dir}/runs").collect()} == {"other"}


def test_csv_inferred_types(spark, scratch_dir):
    from factline.sources.csv import read_csv_inferred
    df = spark.createDataFrame([("o1", 1, "10.50", "2.00"), ("o2", 2, "N/A", "1.00"), ("o3", None, "", "0.5")],
                               "order_id string, order_item_id bigint, price string, freight_value string")
    write_csv(df, f"{scratch_dir}/items")
    inferred = dict(read_csv_inferred(spark, f"{scratch_dir}/items").dtypes)
    assert inferred == {"order_id": "string", "order_item_id": "int", "price": "string", "freight_value": "double"}
    text = dict(read_csv_text(spark, f"{scratch_dir}/items").dtypes)
    assert set(text.values()) == {"string"}


def test_csv_short_long_and_header_only_files(spark, scratch_dir):
    import os
    os.makedirs(f"{scratch_dir}/ragged")
    with open(f"{scratch_dir}/ragged/part-0.csv", "w", encoding="utf-8") as f:
        f.write("a,b,c\n1,2\n3,4,5,6\n,\"\",x\n")
    rows = [tuple(r) for r in read_csv_text(spark, f"{scratch_dir}/ragged").collect()]
    assert rows == [("1", "2", None), ("3", "4", "5"), (None, None, "x")]
    os.makedirs(f"{scratch_dir}/header_only")
    with open(f"{scratch_dir}/header_only/part-0.csv", "w", encoding="utf-8") as f:
        f.write("a,b\n")
    header_only = read_csv_text(spark, f"{scratch_dir}/header_only")
    assert header_only.columns == ["a", "b"] and header_only.count() == 0


def test_one_empty_table_passes_the_input_gate(spark, scratch_dir):
    from factline.operators.quality import check_min_input, min_input_report
    t = tables(spark)
    t["customers"] = t["customers"].limit(0)
    row = min_input_report(t).first()
    check_min_input(row)
    assert (row.total_rows, row.min_rows, row.passed) == (23, 1, True)
    snap = land_snapshot(spark, t, f"{scratch_dir}/in", "20240101_000000")
    with pytest.raises(GateError, match="no rows"):
        run_fact_job(spark, snap, f"{scratch_dir}/runs", "r", f"{scratch_dir}/audit")
    audit = read_audit(spark, f"{scratch_dir}/audit").first()
    assert (audit.status, audit.input_row_count, audit.output_row_count) == ("failed", 23, 0)


def test_run_differences_counts_copies(spark, scratch_dir):
    from factline.contracts import FACT_SCHEMA
    from factline.sinks.runs import run_differences
    row = ("o1", "c1", None, "SP", "delivered", None, 1.0, 2.0, 3.0)
    other = ("o2", "c2", "x", "", "delivered", None, float("nan"), 0.0, float("nan"))
    spark.createDataFrame([row, other], FACT_SCHEMA).write.parquet(f"{scratch_dir}/runs/a")
    spark.createDataFrame([row, row, row], FACT_SCHEMA).write.parquet(f"{scratch_dir}/runs/b")
    got = sorted((r.order_id, r.change, r.copies) for r in run_differences(spark, f"{scratch_dir}/runs", "a", "b").collect())
    assert got == [("o1", "added", 2), ("o2", "removed", 1)]
    assert run_differences(spark, f"{scratch_dir}/runs", "a", "a").count() == 0


def test_snapshot_names_compare_as_text(spark, scratch_dir):
    land_snapshot(spark, tables(spark), scratch_dir, "20240101_000000")
    land_snapshot(spark, tables(spark), scratch_dir, "tmp")
    assert latest_snapshot(spark, scratch_dir).endswith("/tmp")
    listed = {(r.snapshot, r.present) for r in snapshot_completeness(spark, scratch_dir).collect()}
    assert listed == {("20240101_000000", True), ("tmp", True)}


def test_late_items_report(spark, scratch_dir):
    from factline.plans.reports import late_items_report
    from factline.sources.snapshots import read_all_snapshots
    items = spark.createDataFrame([("o1", 1), ("o2", 1), ("o2", 2), ("o3", 1), (None, 1)],
                                  "order_id string, order_item_id bigint")
    early = spark.createDataFrame([("o1",)], "order_id string")
    late = spark.createDataFrame([("o1",), ("o2",)], "order_id string")
    for snap, headers in (("20240101_000000", early), ("20240201_000000", late)):
        write_csv(items, f"{scratch_dir}/{snap}/order_items")
        write_csv(headers, f"{scratch_dir}/{snap}/order_headers")
    write_csv(items, f"{scratch_dir}/_landing-partial/order_items")
    report = late_items_report(read_all_snapshots(spark, scratch_dir, "order_items"),
                               read_all_snapshots(spark, scratch_dir, "order_headers"))
    got = {r.snapshot: (r.orphan_items, r.late_items, r.never_items) for r in report.collect()}
    assert got == {"20240101_000000": (3, 2, 1), "20240201_000000": (1, 0, 1)}


def test_catalog_table_refuses_another_root(spark, scratch_dir):
    snap = land_snapshot(spark, tables(spark), f"{scratch_dir}/in", "20240101_000000")
    run_fact_job(spark, snap, f"{scratch_dir}/runs", "r1", f"{scratch_dir}/audit")
    name = publish_table(spark, "facts_root_db", "facts", f"{scratch_dir}/runs", database_location=f"{scratch_dir}/db")
    assert publish_table(spark, "facts_root_db", "facts", f"{scratch_dir}/runs/") == name
    with pytest.raises(ValueError, match="already exists"):
        publish_table(spark, "facts_root_db", "facts", f"{scratch_dir}/other")
    spark.sql(f"DROP TABLE {name}")


def test_snapshots_and_runs_are_stored_compressed(spark, scratch_dir):
    snapshot = land_snapshot(spark, tables(spark), f"{scratch_dir}/in", "20240101_000000")
    assert is_complete(spark, snapshot)
    run_fact_job(spark, snapshot, f"{scratch_dir}/unused", "t1", f"{scratch_dir}/audit", sink=run_partition_sink(f"{scratch_dir}/facts", "t1"))
    assert read_run_partitions(spark, f"{scratch_dir}/facts").count() == 4
    landed = [f for _, _, files in os.walk(snapshot) for f in files if f.startswith("part-")]
    stored = [f for _, _, files in os.walk(f"{scratch_dir}/facts") for f in files if f.startswith("part-")]
    assert landed and all(f.endswith(".csv.gz") for f in landed)
    assert stored and all(f.endswith(".zstd.parquet") for f in stored)
