"""Model features, forecast scaffolds and evaluation of stored model output."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridwise.functions.json_values import prediction_value

# Forecast horizon in months.
HORIZON_MONTHS = 24
# Row offsets used as lag features.
LAG_OFFSETS = (1, 2, 12)


def build_features(series: DataFrame) -> DataFrame:
    """Per grid and month: target, calendar parts and the targets 1, 2, 12 rows earlier.

    ``series`` holds ``(grid_id, dt, total_mwh)``, for example
    ``parsed_totals(baseline_totals)`` or a rolled-up baseline.  Rows are kept
    even when the total is NULL.  Lags count rows, not months, in order of date, a NULL total
    before a smaller one on a shared date.  The window is partitioned by
    grid, and one grid holds one row per month, so no task sorts more than
    one grid's calendar.
    """
    w = Window.partitionBy("grid_id").orderBy(F.col("dt"), F.col("total_mwh").asc_nulls_first())
    lags = [F.lag("total_mwh", k).over(w).alias(f"lag_{k}") for k in LAG_OFFSETS]
    return series.select(
        "grid_id", "dt", F.col("total_mwh").alias("target_mwh"),
        F.year("dt").alias("year"), F.month("dt").alias("month"), *lags)


def future_dates(series: DataFrame, months: int = HORIZON_MONTHS) -> DataFrame:
    """The ``months`` month starts after each grid's last month in ``series``.

    ``series`` holds ``(grid_id, dt)``; its totals do not matter.
    """
    last = (series.groupBy("grid_id")
            .agg(F.trunc(F.max("dt"), "month").alias("last")))
    dt = F.add_months(F.col("last"), F.col("k"))
    return (last.select("grid_id", "last", F.explode(F.sequence(F.lit(1), F.lit(months))).alias("k"))
            .select("grid_id", dt.alias("dt"), F.year(dt).alias("year"),
                    F.month(dt).alias("month"), F.lit(1).alias("day")))


def actual_vs_predicted(scored_history: DataFrame) -> DataFrame:
    """Stored actual generation beside the prediction unpacked from the model output."""
    return scored_history.select(
        "grid_id", "dt", F.col("total_generation_mwh").alias("actual_mwh"),
        prediction_value("prediction").alias("predicted_mwh"))


def model_metrics(scored_history: DataFrame, forecast_points: DataFrame) -> DataFrame:
    """Per grid: MAE and R squared of stored predictions, and forecast horizon.

    ``SS_res`` uses rows with both values, ``SS_tot`` every row with an
    actual (around the mean of every actual), as missing values are skipped
    separately in each sum.  ``SS_tot`` is ``var_pop * count``, computed in
    one numerically stable pass.  MAE and R squared are NULL without a
    complete row; R squared also when ``SS_tot`` is 0.
    """
    avp = actual_vs_predicted(scored_history)
    a, p = F.col("actual_mwh"), F.col("predicted_mwh")
    both = a.isNotNull() & p.isNotNull()
    m = (avp.groupBy("grid_id")
         .agg(F.count_if(both).alias("n_both"),
              F.avg(F.when(both, F.abs(a - p))).alias("mae"),
              F.sum(F.when(both, (a - p) * (a - p))).alias("ss_res"),
              (F.var_pop(a) * F.count(a)).alias("ss_tot")))
    horizon = forecast_points.groupBy("grid_id").agg(F.count(F.lit(1)).alias("horizon_months"))
    r2 = F.when((F.col("n_both") > 0) & (F.col("ss_tot") != 0),
                1 - F.col("ss_res") / F.col("ss_tot"))
    return (m.join(horizon, "grid_id", "left")
            .select("grid_id", "n_both", "mae", r2.alias("r2"),
                    F.coalesce("horizon_months", F.lit(0)).cast("bigint").alias("horizon_months")))


def forecast_series(forecast_points: DataFrame) -> DataFrame:
    """The stored forecast, its value column named ``predicted_mwh``.

    Accepts either ``pred_mean`` or ``predicted_mwh`` as the stored name.
    """
    value = "predicted_mwh" if "predicted_mwh" in forecast_points.columns else "pred_mean"
    return forecast_points.select("grid_id", "dt", F.col(value).alias("predicted_mwh"))


def history_with_forecast(history: DataFrame, forecast: DataFrame) -> DataFrame:
    """History and forecast stacked, unmerged: a date in both gives two rows."""
    past = history.select("grid_id", "dt", F.col("total_mwh").alias("actual_mwh"),
                          F.lit(None).cast("double").alias("predicted_mwh"))
    ahead = forecast.select("grid_id", "dt", F.lit(None).cast("double").alias("actual_mwh"),
                            "predicted_mwh")
    return past.unionByName(ahead)
