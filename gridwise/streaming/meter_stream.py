"""Hourly output of grids, kept current while meter files stream in.

Meters send an hour again when its value is revised, however old the hour.
Every micro-batch stores its readings under their day and the batch id, then
sums again the grid hours that it touches, reading only the days concerned.

* The reading received last is a maximum, so neither the order of arrival nor
  the split into micro-batches matters, and copies change nothing.
* A replayed micro-batch overwrites its own folders and no others, so a
  restart after a stop neither loses nor repeats readings.
* An hour whose last reading was taken back is stored with no plants, which
  hides the totals stored for it before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwise.functions.values import usable_value
from gridwise.operators.metered import utc_day
from gridwise.sources.store import TableStore, default_store
from gridwise.sources.tables import load_table
from gridwise.streaming.readings_stream import add_batch, current_rows, run_batches, table_stream, write_epoch

READINGS = "meter_readings"
TOTALS = "grid_output"


def touched_totals(stored: DataFrame, plants: DataFrame, epoch_id: int) -> DataFrame:
    """Totals of the grid hours that have a reading of micro-batch ``epoch_id``.

    ``stored`` holds all readings of those hours.  Hours without a usable
    value left come out with ``n_plants`` 0.  Readings of unknown plants are
    left out.
    """
    last = F.max(F.struct("received_at", "output_mwh")).alias("last")
    # Few readings are revisions: sorting them where they are read would gain nothing.  The join needs them by plant too.
    hours = stored.repartition("plant_id").groupBy("plant_id", "hour_start").agg(last, F.max("epoch").alias("epoch"))
    value = F.when(usable_value("last.output_mwh"), F.col("last.output_mwh"))
    return (hours.join(plants.select("plant_id", "grid_id"), "plant_id").groupBy("grid_id", "hour_start")
            .agg(F.sum(value).alias("output_mwh"), F.count(value).alias("n_plants"), F.max("epoch").alias("epoch"))
            .where(F.col("epoch") == epoch_id).drop("epoch"))


def run_grid_output_stream(readings: DataFrame, plants: DataFrame, store: TableStore,
                           checkpoint: str | None = None) -> None:
    """Take in the readings that have landed and bring the totals up to date."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        dated = batch.where(F.col("hour_start").isNotNull()).withColumn("day", utc_day("hour_start"))
        stored = add_batch(dated, store, READINGS, "day", epoch_id, spread=("hour_start", "plant_id"))
        write_epoch(touched_totals(stored, plants, epoch_id), store, TOTALS, epoch_id)

    run_batches(readings, checkpoint or store.path(f"_checkpoints/{TOTALS}"), write)


def grid_output(store: TableStore) -> DataFrame:
    """The current total of every grid hour with a usable reading."""
    return (current_rows(store, TOTALS, ["grid_id", "hour_start"]).where(F.col("n_plants") > 0)
            .select("grid_id", "hour_start", "output_mwh", "n_plants"))


def stream_grid_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the meter readings into the hourly totals; return the totals."""
    store = default_store(spark)
    run_grid_output_stream(table_stream(spark, data_dir, "hourly_output"), load_table(spark, data_dir, "plants"), store)
    return grid_output(store)
