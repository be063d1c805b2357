"""The command line lands CSV exports, runs the job and backfills."""

from __future__ import annotations

from factline.__main__ import main
from factline.sinks.runs import read_all_runs
from factline.sources.snapshots import write_csv

from test_edge_fixture import edge_tables


def test_land_run_and_backfill(spark, scratch_dir):
    customers, orders, items = edge_tables(spark)
    for name, df in (("customers", customers), ("order_headers", orders), ("order_items", items)):
        write_csv(df, f"{scratch_dir}/export/{name}")
    base, out, audit = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/audit"
    main(["land", "--source", f"{scratch_dir}/export", "--base", base, "--stamp", "20240101_000000"], spark)
    main(["land", "--source", f"{scratch_dir}/export", "--base", base, "--stamp", "20240201_000000"], spark)
    result = main(["run", "--base", base, "--output", out, "--audit", audit], spark)
    assert result == {"run_id": "20240201_000000", "snapshot": f"{base}/20240201_000000", "rows": 4}
    assert main(["backfill", "--base", base, "--output", out, "--audit", audit], spark) == {"runs": ["20240101_000000"]}
    assert read_all_runs(spark, out).count() == 8
