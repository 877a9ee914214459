"""Every exact query equals its reference SQL, run by DuckDB on the same tables."""

import pytest

from frames import diff_multisets, duck_connection, duck_rows, spark_rows
from gridwise.plans import queries as q
from gridwise.plans.reference_sql import REFERENCE_SQL
from gridwise.streaming import meter_stream
from gridwise.streaming import readings_stream as st

DATA_SETS = ["sf0.01", "odd"]


def _query(name):
    return next(getattr(module, name) for module in (q, st, meter_stream) if hasattr(module, name))


@pytest.fixture(scope="module", params=DATA_SETS)
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, duck_connection(folder)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, tables, name):
    folder, con = tables
    got = spark_rows(_query(name)(spark, folder))
    want = duck_rows(con, REFERENCE_SQL[name])
    assert diff_multisets(got, want) == []


@pytest.mark.parametrize("name", ["baseline_series", "disruption_timeline", "forecast_series",
                                  "actual_vs_predicted", "history_with_forecast"])
def test_ordered_outputs(spark, data_root, name):
    rows = _query(name)(spark, f"{data_root}/sf0.01").collect()
    keys = [(r["grid_id"], r["dt"]) for r in rows]
    assert keys == sorted(keys)


def test_incident_impact_order(spark, data_root):
    rows = q.incident_impact(spark, f"{data_root}/sf0.01").collect()
    keys = [(r["total_deviation_mwh"], r["incident_type"]) for r in rows]
    assert keys == sorted(keys)
