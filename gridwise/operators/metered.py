"""Hourly output of metered plants: revisions, daily figures and peaks of whole grids.

Meters send an hour again when its value is revised; the reading received
last counts, even if it takes the value back to NULL.  Days and months are
those of UTC, whatever the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwise.functions.values import usable_value


def utc_day(ts: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def current_hours(hourly: DataFrame) -> DataFrame:
    """``(plant_id, hour_start, mwh)``: the usable value of each plant's hour, after all revisions.

    The newest reading is a maximum, so the order of arrival and repeated
    rows do not matter.
    """
    last = F.max(F.struct("received_at", F.col("output_mwh").alias("mwh"))).alias("last")
    return (hourly.groupBy("plant_id", "hour_start").agg(last)
            .select("plant_id", "hour_start", "last.mwh").where(usable_value("mwh")))


def _peak(value: str | Column, *more: str) -> Column:
    """The hour with the largest value, the earliest of equal ones."""
    hour = F.unix_seconds("hour_start")
    return F.max(F.struct((F.col(value) if isinstance(value, str) else value).alias("rank"), (-hour).alias("_hour"), *more))


def plant_daily_output(hourly: DataFrame, plants: DataFrame) -> DataFrame:
    """Per plant and day: energy, peak hour and capacity factor over the hours reported."""
    days = (current_hours(hourly).groupBy("plant_id", utc_day("hour_start").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_hours"), F.sum("mwh").alias("output_mwh"), _peak("mwh").alias("peak")))
    factor = F.when(F.col("capacity_mw") != 0, F.col("output_mwh") / (F.col("capacity_mw") * F.col("n_hours")))
    return (days.join(plants.select("plant_id", "grid_id", "capacity_mw"), "plant_id", "left")
            .select("grid_id", "plant_id", "day", "n_hours", "output_mwh", F.col("peak.rank").alias("peak_mwh"),
                    F.timestamp_seconds(-F.col("peak._hour")).alias("peak_start"), factor.alias("capacity_factor")))


def grid_hours(hourly: DataFrame, plants: DataFrame) -> DataFrame:
    """Per grid and hour: the summed output of its metered plants, and their number."""
    return (current_hours(hourly).join(plants.select("plant_id", "grid_id"), "plant_id")
            .groupBy("grid_id", "hour_start").agg(F.sum("mwh").alias("output_mwh"), F.count(F.lit(1)).alias("n_plants")))


def grid_peak_hours(hourly: DataFrame, plants: DataFrame) -> DataFrame:
    """Per grid and month: the hour of the highest total, and how far the mean hour lies below it.

    Totals that agree to six decimals tie, so the order in which plants are
    summed does not decide the hour.
    """
    peak = _peak(F.round("output_mwh", 6), "output_mwh", "n_plants")
    months = (grid_hours(hourly, plants).groupBy("grid_id", F.trunc(utc_day("hour_start"), "month").alias("month"))
              .agg(peak.alias("peak"), F.avg("output_mwh").alias("avg_mwh")))
    top = F.col("peak.output_mwh")
    return months.select("grid_id", "month", F.timestamp_seconds(-F.col("peak._hour")).alias("peak_start"), top.alias("peak_mwh"),
                         "peak.n_plants", "avg_mwh", F.when(top > 0, F.col("avg_mwh") / top).alias("load_factor"))
