"""The grid tables and how to load them from a folder of Parquet files.

Each table is one Parquet file (or folder) named ``<table>.parquet``.  Only
the columns an operator selects are read: Spark prunes the scan and pushes
filters into it, so loading a table costs nothing until a query runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Spark types of the grid tables, as stored.
TABLE_SCHEMAS: dict[str, str] = {
    "plants": "plant_id bigint, grid_id bigint, plant_name string, capacity_mw double, "
              "lat double, lng double, commissioned date",
    "plant_readings": "plant_id bigint, grid_id bigint, batch_id bigint, row_num int, "
                      "date_text string, net_generation_mwh double, loaded_at timestamp, "
                      "source_file string",
    "grid_edges": "edge_id bigint, grid_id bigint, kind string, voltage string, "
                  "src_lat double, src_lng double, dst_lat double, dst_lng double",
    "scenarios": "scenario string, multiplier double",
    "outage_sets": "outage_id bigint, grid_id bigint, plant_id bigint, label string",
    "baseline_totals": "grid_id bigint, date_text string, total_generation_mwh double",
    "scored_history": "grid_id bigint, dt date, total_generation_mwh double, prediction string",
    "forecast_points": "grid_id bigint, dt date, pred_mean double",
    "disruption_results": "event_id bigint, grid_id bigint, dt date, incident_type string, "
                          "baseline_mwh double, simulated_mwh double, disruption_pct double, "
                          "notes string",
    "user_registry": "username string, password_hash string, role string",
    "access_requests": "request_id bigint, username string, passphrase string, "
                       "requested_at timestamp",
    "hourly_output": "plant_id bigint, hour_start timestamp, output_mwh double, received_at timestamp",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy scan of one table under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, data_dir, n) for n in names]


def register_views(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> list[str]:
    """Register the grid tables under ``data_dir`` as temporary views for ``spark.sql``.

    Views are lazy scans, so SQL over them gets the same column pruning and
    filter push-down as the DataFrame operators.  Returns the view names.
    """
    names = names or list(TABLE_SCHEMAS)
    for name in names:
        load_table(spark, data_dir, name).createOrReplaceTempView(name)
    return names
