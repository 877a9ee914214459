"""Analysis of stored disruption simulations.

``disruption_results`` holds simulated events with the grid's baseline and
simulated generation and the disrupted fraction (0 to 0.6; 0 means no
disruption).  A row is disrupted when its fraction is above 0; NULL, NaN,
zero and negative fractions are not.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from gridwise.functions.values import strip_whitespace, usable_value
from gridwise.operators.skew import salted_join

# Days on each side of a disrupted date shown as its window.
WINDOW_DAYS = 15
# Years drawn for each grid and forecast year: the simulated share of worse years is within half a percent of 5 %.
SIMULATED_YEARS = 20_000


def _disrupted(df: DataFrame) -> DataFrame:
    frac = F.col("disruption_pct")
    return df.where((frac > 0) & ~F.isnan(frac))


def disruption_timeline(disruptions: DataFrame) -> DataFrame:
    """Every stored event with baseline and simulated generation, unfiltered."""
    return disruptions.select("grid_id", "dt", "event_id", "incident_type", "baseline_mwh",
                              "simulated_mwh", F.col("disruption_pct").alias("disruption_frac"))


def disrupted_dates(disruptions: DataFrame) -> DataFrame:
    """Distinct disrupted dates per grid with the number of disrupted events."""
    return (_disrupted(disruptions).groupBy("grid_id", "dt")
            .agg(F.count(F.lit(1)).alias("n_events")))


def disruption_windows(disruptions: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """A window of ``days`` either side of each disrupted date; overlaps stay."""
    return (_disrupted(disruptions).select("grid_id", "dt").distinct()
            .select("grid_id", "dt", F.date_sub("dt", days).alias("window_start"),
                    F.date_add("dt", days).alias("window_end")))


def incident_impact(disruptions: DataFrame) -> DataFrame:
    """Per grid and incident type: mean disruption, total deviation, event dates.

    Types are trimmed and lower-cased; NULL types are dropped.  The deviation
    sums ``baseline - simulated`` over rows having both (0 if none); its
    absolute value is taken after summing.  ``event_count`` counts distinct
    dates, not rows.
    """
    kind = F.lower(strip_whitespace("incident_type"))
    dev = F.col("baseline_mwh") - F.col("simulated_mwh")
    agg = (_disrupted(disruptions).where(F.col("incident_type").isNotNull())
           .groupBy("grid_id", kind.alias("incident_type"))
           .agg(F.avg("disruption_pct").alias("avg_disruption"),
                F.coalesce(F.sum(dev), F.lit(0.0)).alias("total_deviation_mwh"),
                F.count_distinct("dt").alias("event_count")))
    return agg.select("grid_id", "incident_type", "avg_disruption",
                      (F.col("avg_disruption") * 100).alias("avg_disruption_pct"),
                      "total_deviation_mwh", F.abs("total_deviation_mwh").alias("abs_loss_mwh"),
                      "event_count")


def disruption_recovery(disruptions: DataFrame, history: DataFrame) -> DataFrame:
    """Per grid and incident type: months until generation returns to its pre-event level.

    For each disrupted event (fraction above 0, known type) in month ``M``,
    the pre-event level is the grid's stored total in its last history month
    before ``M``; the event has recovered in the first later history month
    whose total is at least that level.  ``history`` is ``(grid_id, dt,
    total_mwh)`` with usable totals.

    Events are first reduced to distinct ``(grid_id, month)``, and each grid's
    monthly totals are gathered into one array: its length is bounded by the
    calendar (one entry per month), not by the number of events or readings.
    Recovery per event month is then found with array functions, so no event
    is paired with more than its own grid's months.
    """
    monthly = (history.groupBy("grid_id", F.trunc("dt", "month").alias("m"))
               .agg(F.sum("total_mwh").alias("total")))
    series = (monthly.groupBy("grid_id")
              .agg(F.array_sort(F.collect_list(F.struct("m", "total"))).alias("series")))
    kind = F.lower(strip_whitespace("incident_type"))
    events = (_disrupted(disruptions).where(F.col("incident_type").isNotNull())
              .select("event_id", "grid_id", F.trunc("dt", "month").alias("m"),
                      kind.alias("incident_type")))
    months = events.select("grid_id", "m").distinct()
    before = F.filter("series", lambda x: x["m"] < F.col("m"))
    pre = F.element_at(before, -1)["total"]
    rec = (months.join(series, "grid_id")
           .select("grid_id", "m", "series", F.when(F.size(before) > 0, pre).alias("pre")))
    after = F.filter("series", lambda x: (x["m"] > F.col("m")) & (x["total"] >= F.col("pre")))
    recovered_at = F.when(F.size(after) > 0, F.element_at(after, 1)["m"])
    per_month = rec.select(
        "grid_id", "m", "pre",
        F.months_between(recovered_at, F.col("m")).cast("int").alias("months_to_recover"))
    # Salted: one grid month may carry a large share of all events.
    joined = salted_join(events, per_month, ["grid_id", "m"], ["event_id"])
    measured = F.col("pre").isNotNull()
    return (joined.groupBy("grid_id", "incident_type")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count_if(measured).alias("n_measured"),
                 F.count("months_to_recover").alias("n_recovered"),
                 F.avg("months_to_recover").alias("avg_months_to_recover"),
                 F.max("months_to_recover").alias("max_months_to_recover")))


def forecast_error_near_disruptions(scored: DataFrame, disruptions: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Per grid: mean error of predictions within ``days`` of a disrupted date, and of all others.

    ``scored`` holds ``(grid_id, dt, actual_mwh, predicted_mwh)``.  Dates are
    matched by buckets as long as a window, so that a disrupted date lies in
    two buckets at most and a grid's bucket has one row, with at most as many
    days as two windows.  Each prediction counts once, however many
    disruptions are near.
    """
    length = 2 * days + 1
    day = F.unix_date("dt")
    near = (disrupted_dates(disruptions).select("grid_id", day.alias("day"))
            .select("grid_id", "day", F.explode(F.array_distinct(F.array(
                F.floor((F.col("day") - days) / length), F.floor((F.col("day") + days) / length)))).alias("bucket"))
            .groupBy("grid_id", "bucket").agg(F.collect_set("day").alias("disrupted")))
    rows = (scored.where(usable_value("actual_mwh") & usable_value("predicted_mwh"))
            .select("grid_id", day.alias("at"), F.floor(day / length).alias("bucket"),
                    F.abs(F.col("actual_mwh") - F.col("predicted_mwh")).alias("error")))
    hit = F.coalesce(F.exists("disrupted", lambda d: F.abs(d - F.col("at")) <= days), F.lit(False))
    return (rows.join(near, ["grid_id", "bucket"], "left").select("grid_id", "error", hit.alias("hit"))
            .groupBy("grid_id").agg(
                F.count_if("hit").alias("n_disrupted"), F.avg(F.when(F.col("hit"), F.col("error"))).alias("mae_disrupted"),
                F.count_if(~F.col("hit")).alias("n_normal"), F.avg(F.when(~F.col("hit"), F.col("error"))).alias("mae_normal")))


def monthly_losses(disruptions: DataFrame) -> DataFrame:
    """Per grid, the fraction of generation lost in each month from its first to its last event.

    ``losses`` is an array with one value per month, at most 1.
    """
    months = disruptions.groupBy("grid_id", F.trunc("dt", "month").alias("month")).agg(
        F.least(F.lit(1.0), F.sum(F.when((F.col("disruption_pct") > 0) & ~F.isnan("disruption_pct"), F.col("disruption_pct"))
                                  .otherwise(0.0))).alias("loss"))
    span = F.months_between(F.max("month"), F.min("month")).cast("int") + 1
    some = F.array_sort(F.collect_list("loss"))
    # Months without an event lost nothing.
    return (months.groupBy("grid_id").agg(span.alias("n"), some.alias("some"))
            .select("grid_id", F.concat(F.array_repeat(F.lit(0.0), F.col("n") - F.size("some")), "some").alias("losses")))


@F.pandas_udf(DoubleType())
def _low_outcome(planned: pd.Series, losses: pd.Series, seed: pd.Series) -> pd.Series:
    """The 5th percentile of simulated yearly totals."""
    results = []
    for months, past, number in zip(planned, losses, seed):
        random = np.random.default_rng(number)
        kept = 1 - np.asarray(past)
        years = sum(value * kept[random.integers(0, len(kept), SIMULATED_YEARS)] for value in months)
        results.append(np.sort(years)[SIMULATED_YEARS // 20 - 1])
    return pd.Series(results, dtype="float64")


def disruption_risk(forecast: DataFrame, disruptions: DataFrame) -> DataFrame:
    """Per grid and forecast year: generation to expect, and the level undercut in one year of twenty.

    ``forecast`` holds ``(grid_id, dt, predicted_mwh)``.  In each simulated
    year every forecast month loses what one past month of the grid lost,
    drawn at random.  Draws depend on grid and year only, so a rerun gives
    the same levels.
    """
    years = (forecast.where(usable_value("predicted_mwh")).groupBy("grid_id", F.year("dt").alias("year"))
             .agg(F.sum("predicted_mwh").alias("planned_mwh"),
                  F.transform(F.array_sort(F.collect_list(F.struct("dt", "predicted_mwh"))), lambda x: x["predicted_mwh"]).alias("months")))
    mean = F.aggregate("losses", F.lit(0.0), lambda a, x: a + x) / F.size("losses")
    return (years.join(monthly_losses(disruptions), "grid_id")
            .select("grid_id", "year", "planned_mwh", (F.col("planned_mwh") * (1 - mean)).alias("expected_mwh"),
                    _low_outcome("months", "losses", F.abs(F.xxhash64("grid_id", "year") % 2**31)).alias("low_mwh")))
