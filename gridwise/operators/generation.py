"""Generation reports over stored monthly grid totals.

Every report starts from the grid's history: stored totals whose date parses
and whose value is usable (neither NULL nor NaN; NaN is skipped the way
missing values are).  All reports are grouped by ``grid_id`` and use partial
aggregation, so a grid with far more rows than the others costs no more than
its share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridwise.functions.dates import month_abbrev, parse_date_text
from gridwise.functions.values import nan_to_null


def parsed_totals(baseline_totals: DataFrame) -> DataFrame:
    """Stored totals with ``dt`` parsed and NaN as NULL; unreadable dates dropped."""
    return (baseline_totals
            .select("grid_id", parse_date_text("date_text").alias("dt"),
                    nan_to_null("total_generation_mwh").alias("total_mwh"))
            .where(F.col("dt").isNotNull()))


def baseline_series(baseline_totals: DataFrame) -> DataFrame:
    """The grid's usable history: ``(grid_id, dt, total_mwh)``, not yet ordered."""
    return parsed_totals(baseline_totals).where(F.col("total_mwh").isNotNull())


def generation_summary(history: DataFrame) -> DataFrame:
    """Headline figures per grid: count, minimum, peak and mean."""
    return (history.groupBy("grid_id")
            .agg(F.count("total_mwh").alias("n"), F.min("total_mwh").alias("min_mwh"),
                 F.max("total_mwh").alias("peak_mwh"), F.avg("total_mwh").alias("avg_mwh")))


def yearly_totals(history: DataFrame) -> DataFrame:
    """Total of every calendar year from a grid's first to last year; empty years 0.

    The year scaffold comes from each grid's year range; the per-year sums
    are joined onto it.  Both sides hold one row per grid and year.
    """
    sums = (history.groupBy("grid_id", F.year("dt").alias("year"))
            .agg(F.sum("total_mwh").alias("total_mwh")))
    years = (sums.groupBy("grid_id")
             .agg(F.min("year").alias("y0"), F.max("year").alias("y1"))
             .select("grid_id", F.explode(F.sequence("y0", "y1")).alias("year")))
    return (years.join(sums, ["grid_id", "year"], "left")
            .select("grid_id", "year", F.coalesce("total_mwh", F.lit(0.0)).alias("total_mwh")))


def last_two_years(yearly: DataFrame) -> DataFrame:
    """Per grid spanning two or more years: the last year, its total and the previous.

    A window over one grid's years: its size is bounded by the calendar,
    not by the number of readings.
    """
    w = Window.partitionBy("grid_id").orderBy("year")
    last = Window.partitionBy("grid_id")
    return (yearly
            .select("grid_id", "year", "total_mwh", F.lag("total_mwh").over(w).alias("prev"),
                    F.max("year").over(last).alias("last_year"))
            .where((F.col("year") == F.col("last_year")) & F.col("prev").isNotNull())
            .select("grid_id", "last_year", F.col("total_mwh").alias("last_total"),
                    F.col("prev").alias("prev_total")))


def yoy_growth(yearly: DataFrame) -> DataFrame:
    """Growth in percent of the last calendar year over the one before.

    The last year counts even when partial.  Grids spanning one year give
    no row; a previous total of 0 gives NULL growth.
    """
    prev = F.col("prev_total")
    return last_two_years(yearly).select(
        "grid_id", "last_year",
        (F.try_divide(F.col("last_total") - prev, F.when(prev != 0, prev)) * 100.0)
        .alias("growth_pct"))


def monthly_profile(history: DataFrame) -> DataFrame:
    """Mean total for each month of the year: the seasonal profile."""
    return (history.groupBy("grid_id", F.month("dt").alias("month"))
            .agg(F.avg("total_mwh").alias("avg_mwh"), F.count("total_mwh").alias("n")))


def peak_month(profile: DataFrame) -> DataFrame:
    """The month with the highest mean; the earliest month wins a tie.

    A max over ``(avg, -month)`` pairs: one aggregate, no sort.
    """
    best = F.max(F.struct(F.col("avg_mwh"), (-F.col("month")).alias("neg_month"))).alias("b")
    return (profile.groupBy("grid_id").agg(best)
            .select("grid_id", (-F.col("b.neg_month")).alias("month"),
                    month_abbrev(-F.col("b.neg_month")).alias("month_name"),
                    F.col("b.avg_mwh").alias("avg_mwh")))


def generation_report(history: DataFrame) -> DataFrame:
    """Summary, year-over-year growth and peak month per grid in one table."""
    summary = generation_summary(history).withColumnRenamed("n", "n_points")
    prev = F.col("prev_total")
    growth = last_two_years(yearly_totals(history)).select(
        "grid_id",
        ((F.try_divide(F.col("last_total"), F.when(prev != 0, prev)) - 1.0) * 100.0)
        .alias("growth_pct"))
    peak = peak_month(monthly_profile(history)).select(
        "grid_id", F.col("month_name").alias("peak_month"))
    return (summary.join(growth, "grid_id", "left").join(peak, "grid_id", "left")
            .select("grid_id", "n_points", "min_mwh", "peak_mwh", "avg_mwh", "growth_pct",
                    "peak_month"))


def approx_percentiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile per grid, exact row count.

    ``percentile_approx`` keeps a bounded sketch per grid and merges sketches
    across partitions; a rank error of ``1/accuracy`` of the rows.
    """
    q = F.percentile_approx("total_mwh", [0.5, 0.9], accuracy).alias("q")
    return (history.groupBy("grid_id").agg(F.count("total_mwh").alias("n"), q)
            .select("grid_id", "n", F.col("q")[0].alias("p50_mwh"),
                    F.col("q")[1].alias("p90_mwh")))


def reconcile_baseline(baseline_totals: DataFrame, rolled: DataFrame) -> DataFrame:
    """Stored grid totals beside the sum of plant readings, per grid and month.

    A full outer join on ``(grid_id, dt)``; ``diff_mwh`` is stored minus
    rolled, NULL when either side is missing.
    """
    stored = (parsed_totals(baseline_totals)
              .groupBy("grid_id", F.trunc("dt", "month").alias("dt"))
              .agg(F.sum("total_mwh").alias("stored_mwh")))
    rolled = rolled.select("grid_id", "dt", F.col("total_mwh").alias("rolled_mwh"))
    return (stored.join(rolled, ["grid_id", "dt"], "full")
            .select("grid_id", "dt", "stored_mwh", "rolled_mwh",
                    (F.col("stored_mwh") - F.col("rolled_mwh")).alias("diff_mwh")))
