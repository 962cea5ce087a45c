"""Physical plans: one exchange for the indicators, pushed filters, no Python evaluation."""

from __future__ import annotations

from barworks.jobs import bar_jobs, payload_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_indicators_share_one_exchange(spark, data_root):
    plan = plan_text(bar_jobs.analysis_columns(spark, f"{data_root}/sf0.001"))
    assert plan.count("Exchange hashpartitioning") == 1


def test_snapshot_reuses_indicator_partitioning(spark, data_root):
    plan = plan_text(bar_jobs.latest_per_symbol(spark, f"{data_root}/sf0.001"))
    assert plan.count("Exchange") == 1


def test_symbol_scan_pushes_filter(spark, data_root):
    plan = plan_text(bar_jobs.scan_symbol(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(symbol), EqualTo(symbol,QZX)]" in plan


def test_no_python_evaluation(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for df in [payload_jobs.clean_bars(spark, folder), bar_jobs.snapshot_cards(spark, folder)]:
        plan = plan_text(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_stored_keys_are_pruned_by_date(spark, data_root):
    from barworks.plans.store import BarStore
    from barworks.sources.tables import scan_table
    from barworks.storage import run_folder

    bars = scan_table(spark, f"{data_root}/sf0.001/price_bars.parquet")
    store = BarStore.create(spark, f"{run_folder(spark, 'test-plan')}/store", bars)
    plan = plan_text(store.keys(exclude_run="run-1", since="2024-09-01"))
    assert "GreaterThanOrEqual(date,2024-09-01)" in plan
    assert "ReadSchema: struct<symbol:string,date:date>" in plan
    assert "PartitionFilters: [isnotnull(ingest_run" in plan


def test_spread_windows_shuffle_by_symbol_and_span(spark, data_root):
    from barworks.operators import indicators
    from barworks.sources.tables import scan_table

    bars = scan_table(spark, f"{data_root}/sf0.001/price_bars.parquet")
    plan = plan_text(indicators.add_indicators_spread(bars, span_days=30, tiebreak="id"))
    assert "hashpartitioning(symbol#" in plan and "_span" in plan
