"""The fact job: one landed CSV snapshot in, one run of facts and one audit record out.

Steps, in order:

1. read the three tables as text by header (``load_dataset``);
2. minimum-input gate on the summed row count (before any column check);
3. required-column check, table by table, naming every missing column;
4. the fact build (critical NULL drop, dedup, casts, joins);
5. empty-output gate, before anything is written;
6. write the facts through the chosen sink (by default ``<root>/<run_id>``);
7. append exactly one audit record, ``success`` or ``failed`` with the error.

The fact rows are persisted once, so the gate count and the write share one
evaluation of the joins instead of computing them twice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from factline.contracts import JOB_NAME, MIN_INPUT_ROWS, ORDER_CONTRACTS, TableContract
from factline.errors import SnapshotError
from factline.operators.quality import check_min_input, check_output_rows, check_required_columns, min_input_report
from factline.plans.audit import RunMetrics, append_audit, read_audit
from factline.plans.order_facts import build_order_facts
from factline.sinks.runs import Sink, clear_run, run_folder_sink
from factline.sources.csv import DEFAULT_FILE_NAMES, load_dataset
from factline.sources.snapshots import check_tables, is_complete, latest_snapshot, list_snapshots


@dataclass(frozen=True)
class RunResult:
    run_id: str
    snapshot: str
    metrics: RunMetrics


def run_fact_job(
    spark: SparkSession,
    snapshot: str,
    output_root: str,
    run_id: str,
    audit_root: str,
    *,
    sink: Sink | None = None,
    job_name: str = JOB_NAME,
    file_names: Mapping[str, str] = DEFAULT_FILE_NAMES,
    contracts: Sequence[TableContract] = ORDER_CONTRACTS,
    min_rows: int = MIN_INPUT_ROWS,
    before_write: Callable[[DataFrame], DataFrame] | None = None,
) -> RunResult:
    """Run the fact job on one snapshot folder; raises after auditing a failure.

    ``sink`` defaults to ``<output_root>/<run_id>``; a rerun with the same
    id replaces only that folder, and empties it first: whatever ends the rerun,
    no rows of the earlier one pass for its own. ``before_write`` may add a last step to
    the facts (it must keep their columns).
    """
    metrics = RunMetrics(job_name, run_id)
    facts = None
    try:
        if sink is None:
            clear_run(spark, output_root, run_id)
            sink = run_folder_sink(output_root, run_id)
        tables = load_dataset(spark, snapshot, file_names)
        gate = min_input_report(tables, min_rows).first()
        metrics.input_row_count = int(gate["total_rows"])
        check_min_input(gate)
        for c in contracts:
            check_required_columns(tables[c.name], c.required, c.name)
        build = build_order_facts(
            tables["customers"], tables["order_headers"], tables["order_items"]
        )
        facts = build.facts.persist(StorageLevel.MEMORY_AND_DISK)
        fact_rows = facts.count()
        check_output_rows(fact_rows)
        sink(before_write(facts) if before_write else facts)
        metrics.mark_success(fact_rows)
    except BaseException as error:  # an interrupted run has failed too
        metrics.mark_failure(f"{type(error).__name__}: {error}")
        raise
    finally:
        if facts is not None:
            facts.unpersist()
        append_audit(spark, audit_root, metrics)
    return RunResult(run_id, snapshot, metrics)


def run_latest_snapshot(
    spark: SparkSession,
    base: str,
    output_root: str,
    audit_root: str,
    run_id: str | None = None,
    snapshot: str | None = None,
    **options,
) -> RunResult:
    """Find the latest complete snapshot under ``base``, or take the given
    ``snapshot`` if it holds every table, and run the fact job on it.

    The run id defaults to the snapshot's folder name. A failed lookup is
    audited too (with the given run id, or an empty one), then raised.
    """
    try:
        file_names = options.get("file_names", DEFAULT_FILE_NAMES)
        chosen = snapshot or latest_snapshot(spark, base, file_names)
        check_tables(spark, chosen, file_names)
    except SnapshotError as error:
        metrics = RunMetrics(options.get("job_name", JOB_NAME), run_id or "")
        metrics.mark_failure(f"{type(error).__name__}: {error}")
        append_audit(spark, audit_root, metrics)
        raise
    name = chosen.rstrip("/").rsplit("/", 1)[-1]
    return run_fact_job(spark, chosen, output_root, run_id or name, audit_root, **options)


def finished_runs(spark: SparkSession, audit_root: str) -> set[str]:
    """Run ids with a success record in the audit table."""
    from factline.sources.filesystem import FileSystem

    if not FileSystem(spark).exists(audit_root):
        return set()
    done = read_audit(spark, audit_root).where("status = 'success'").select("correlation_id").distinct()
    return {r[0] for r in done.collect()}


def backfill(
    spark: SparkSession,
    base: str,
    output_root: str,
    audit_root: str,
    max_runs: int | None = None,
    **options,
) -> list[RunResult]:
    """Run the fact job once per landed snapshot, oldest first.

    Snapshots with a success record are skipped, so a restarted backfill
    picks up where it stopped. Incomplete snapshots are skipped too (they
    are run once complete). ``max_runs`` bounds the runs of one call. A failed
    run doesn't keep later snapshots waiting: all failures are raised at the end.
    """
    done = finished_runs(spark, audit_root)
    results, failures = [], []
    for name in sorted(list_snapshots(spark, base)):
        if name in done:
            continue
        path = f"{base.rstrip('/')}/{name}"
        if not is_complete(spark, path, options.get("file_names", DEFAULT_FILE_NAMES)):
            continue
        if max_runs is not None and len(results) + len(failures) >= max_runs:
            break
        try:
            results.append(run_fact_job(spark, path, output_root, name, audit_root, **options))
        except Exception as error:
            failures.append(error)
    if failures:
        raise failures[0] if len(failures) == 1 else ExceptionGroup("Snapshots failed", failures)
    return results
