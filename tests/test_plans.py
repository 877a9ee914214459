"""Plan shape: no Python in the hot path, pruned scans, no pair-producing joins."""

import pytest

from gridwise.operators.readings import quarantine_lines, without_copies
from gridwise.plans import queries as q
from gridwise.plans.reference_sql import REFERENCE_SQL
from gridwise.sources.tables import load_table
from gridwise.streaming import meter_stream

NO_STORE = [n for n in sorted(REFERENCE_SQL) if n not in {
    "rollup_baseline", "quarantine_bad_readings", "import_plant_readings", "merge_readings",
    "build_features", "csv_export", "disruption_report", "outage_report",
    "stream_import_readings", "stream_monthly_totals", "stream_latest_reading"}]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NO_STORE)
def test_plan_has_no_python_or_pair_joins(spark, data_root, name):
    plan = _plan(getattr(q if hasattr(q, name) else meter_stream, name)(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(q.latest_reading(spark, f"{data_root}/sf0.001"))
    assert "source_file" not in plan and "ReadSchema" in plan


def test_group_limit_before_shuffle_for_first_plants(spark, data_root):
    plan = _plan(q.plant_pivot(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_preview_filter_reaches_the_scan(spark, data_root):
    plan = _plan(q.upload_preview(spark, f"{data_root}/sf0.001"))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "row_num" in line]
    assert any("GreaterThanOrEqual(row_num,1)" in s and "LessThanOrEqual(row_num,5)" in s
               for s in scans)


def test_bad_dates_are_picked_before_the_shuffle(spark, data_root):
    plan = _plan(quarantine_lines(load_table(spark, f"{data_root}/sf0.001", "plant_readings")))
    assert "Filter" in plan[plan.rindex("Exchange"):]


def test_reimports_are_counted_with_one_shuffle(spark, data_root):
    plan = _plan(q.reimported_months(spark, f"{data_root}/sf0.001"))
    assert plan.count("Exchange hashpartitioning") == 1 and "Expand" not in plan


def test_meter_readings_are_sorted_only_where_they_arrive(spark, data_root):
    stored = load_table(spark, f"{data_root}/sf0.001", "hourly_output").selectExpr("*", "0L epoch")
    plan = _plan(meter_stream.touched_totals(stored, load_table(spark, f"{data_root}/sf0.001", "plants"), 0))
    assert "Aggregate" not in plan[plan.rindex("Exchange hashpartitioning(plant_id"):]


def test_imported_lines_are_sorted_only_where_they_arrive(spark, data_root):
    plan = _plan(without_copies(load_table(spark, f"{data_root}/sf0.001", "plant_readings")))
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.rindex("Exchange"):]


def test_reporting_plants_are_not_held_month_by_month(spark, data_root):
    plan = _plan(q.approx_reporting_plants(spark, f"{data_root}/sf0.001"))
    first = next(line for line in reversed(plan.splitlines()) if "Aggregate" in line)
    assert "bit_or" in first and "plant_id" in first


def test_preview_counts_lines_without_a_row_for_each(spark, data_root):
    plan = _plan(q.upload_preview(spark, f"{data_root}/sf0.001"))
    assert "bit_or" in plan and "partial_count" not in plan
