"""Ready-to-run queries: each takes a session and a folder of grid tables.

Every function reads the tables it needs from ``data_dir`` and returns a
lazy DataFrame; jobs that must write tables write them to a fresh table
store in the session's shared checkpoint folder first.  Nothing is collected
here except the size-checked scenario catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwise.functions.dates import parse_date_text
from gridwise.functions.values import strip_whitespace, usable_value
from gridwise.operators import access, disruption, forecast, generation, metered, model, network, readings
from gridwise.plans import jobs
from gridwise.sources.store import default_store
from gridwise.sources.tables import load_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return load_table(spark, data_dir, name)


def _history(spark, data_dir) -> DataFrame:
    return generation.baseline_series(_t(spark, data_dir, "baseline_totals"))


# -- generation reports ------------------------------------------------------
def baseline_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each grid's usable stored monthly totals with parsed dates, in date order."""
    return _history(spark, data_dir).orderBy("grid_id", "dt")


def generation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid: count, minimum, peak and mean of stored monthly totals."""
    return generation.generation_summary(_history(spark, data_dir))


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid, every calendar year from first to last with its total (empty years 0)."""
    return generation.yearly_totals(_history(spark, data_dir))


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid, growth of the last (possibly partial) year over the previous, in percent."""
    return generation.yoy_growth(generation.yearly_totals(_history(spark, data_dir)))


def monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid and month of the year: mean total and count (seasonal profile)."""
    return generation.monthly_profile(_history(spark, data_dir))


def peak_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid, the month of the year with the highest mean (earliest on a tie)."""
    return generation.peak_month(generation.monthly_profile(_history(spark, data_dir)))


def generation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary, growth and peak month per grid in one table."""
    return generation.generation_report(_history(spark, data_dir))


def approx_generation_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid, median and 90th percentile of monthly totals (sketch)."""
    return generation.approx_percentiles(_history(spark, data_dir))


def reconcile_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored grid totals beside the sum of plant readings, per grid and month."""
    rolled = readings.rollup_baseline(_t(spark, data_dir, "plant_readings"))
    return generation.reconcile_baseline(_t(spark, data_dir, "baseline_totals"), rolled)


# -- readings ----------------------------------------------------------------
def parse_reading_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw date text with its parsed date or NULL."""
    texts = (_t(spark, data_dir, "plant_readings").select("date_text")
             .unionByName(_t(spark, data_dir, "baseline_totals").select("date_text"))
             .where(F.col("date_text").isNotNull()).distinct())
    return texts.select("date_text", parse_date_text("date_text").alias("dt"))


def stack_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """One long table of usable readings tagged with plant name and grid."""
    return readings.stack_plants(_t(spark, data_dir, "plant_readings"),
                                 _t(spark, data_dir, "plants"))


def rollup_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly grid totals summed from readings (writes the derived baseline)."""
    return jobs.write_baseline(readings.rollup_baseline(_t(spark, data_dir, "plant_readings")), default_store(spark))


def latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each plant's newest usable reading and its date."""
    return readings.latest_reading(_t(spark, data_dir, "plant_readings"))


def plant_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every plant with location, capacity and latest reading (0 when none)."""
    latest = readings.latest_reading(_t(spark, data_dir, "plant_readings"))
    plants = _t(spark, data_dir, "plants")
    return (plants.join(latest.select("plant_id", "dt", "mwh"), "plant_id", "left")
            .select("plant_id", "grid_id", strip_whitespace("plant_name").alias("plant_name"),
                    "capacity_mw", "lat", "lng",
                    F.coalesce("mwh", F.lit(0.0)).alias("latest_mwh"),
                    F.col("dt").alias("latest_dt")))


def plant_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid and date, the first six plants' values side by side."""
    return readings.plant_pivot(_t(spark, data_dir, "plant_readings"),
                                _t(spark, data_dir, "plants"))


def plant_yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant and year: total and months reported."""
    return readings.plant_yearly_totals(_t(spark, data_dir, "plant_readings"))


def approx_reporting_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid and month, distinct plants with a usable reading."""
    return readings.reporting_plants(_t(spark, data_dir, "plant_readings"))


def reimported_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant months supplied by two or more uploads, for review."""
    return readings.reimported_months(_t(spark, data_dir, "plant_readings"))


def upload_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five lines of every upload, with its line count."""
    return readings.upload_preview(_t(spark, data_dir, "plant_readings"))


def reading_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid, counts of repeated lines, bad dates, NULL, NaN and negative values."""
    return readings.reading_quality_profile(_t(spark, data_dir, "plant_readings"))


def quarantine_bad_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload lines whose date is missing or unreadable, with the reason (writes them)."""
    store = default_store(spark)
    store.overwrite(readings.quarantine_lines(_t(spark, data_dir, "plant_readings")),
                    jobs.QUARANTINE)
    return store.read(jobs.QUARANTINE)


def import_plant_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imports uploads: quarantines bad lines, appends the rest once (rerunnable)."""
    store = default_store(spark)
    jobs.import_readings(_t(spark, data_dir, "plant_readings"), store)
    return jobs.imported_readings(store)


def merge_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value per plant and month, the latest load winning (upsert by year)."""
    merged = jobs.merge_uploads(_t(spark, data_dir, "plant_readings"), default_store(spark))
    return merged.select("grid_id", "plant_id", "dt", "mwh", "batch_id", "loaded_at")


# Lines loaded at or after this instant (UTC) count as new in the incremental refresh.
REFRESH_CUTOFF = "2020-01-01 00:00:00Z"


# Totals from this date on are kept from the forecast that is held against them.
RANGE_CHECK_FROM = "2024-01-01"


def incremental_baseline_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline as of the cutoff, then an update of only the months touched since."""
    store = default_store(spark)
    lines = _t(spark, data_dir, "plant_readings")
    before = lines.where(F.col("loaded_at") < F.lit(REFRESH_CUTOFF).cast("timestamp"))
    jobs.write_baseline(readings.rollup_baseline(before), store)
    return jobs.incremental_baseline_refresh(lines, store, REFRESH_CUTOFF)


# -- disruptions -------------------------------------------------------------
def disruption_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored disruption event with baseline and simulated generation."""
    return (disruption.disruption_timeline(_t(spark, data_dir, "disruption_results"))
            .orderBy("grid_id", "dt", "event_id"))


def disrupted_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid, distinct disrupted dates and their event counts."""
    return disruption.disrupted_dates(_t(spark, data_dir, "disruption_results"))


def disruption_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A window of 15 days either side of each disrupted date."""
    return disruption.disruption_windows(_t(spark, data_dir, "disruption_results"))


def incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid and incident type: mean disruption, total deviation, event dates."""
    return (disruption.incident_impact(_t(spark, data_dir, "disruption_results"))
            .orderBy("total_deviation_mwh", "incident_type"))


def disruption_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes timeline, windows and impact; returns the impact."""
    impact = jobs.disruption_report(_t(spark, data_dir, "disruption_results"),
                                    default_store(spark))
    return impact.select("grid_id", "incident_type", "avg_disruption", "total_deviation_mwh",
                         "event_count")


def disruption_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid, how far stored predictions miss near disruptions and elsewhere."""
    scored = forecast.actual_vs_predicted(_t(spark, data_dir, "scored_history"))
    return disruption.forecast_error_near_disruptions(scored, _t(spark, data_dir, "disruption_results"))


def disruption_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid and forecast year: expected generation, and the level undercut in one year of twenty."""
    stored = forecast.forecast_series(_t(spark, data_dir, "forecast_points"))
    return disruption.disruption_risk(stored, _t(spark, data_dir, "disruption_results"))


# -- metered plants ------------------------------------------------------------
def plant_daily_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metered plant and day: energy, peak hour and capacity factor."""
    return metered.plant_daily_output(_t(spark, data_dir, "hourly_output"), _t(spark, data_dir, "plants"))


def grid_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid and month, the hour in which its metered plants produced most."""
    return metered.grid_peak_hours(_t(spark, data_dir, "hourly_output"), _t(spark, data_dir, "plants"))


# -- credentials -------------------------------------------------------------
def match_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credential checks matched to the registry by trimmed name and SHA-256."""
    return access.match_digests(_t(spark, data_dir, "access_requests"),
                                _t(spark, data_dir, "user_registry"))


# -- forecasting -------------------------------------------------------------
def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid and month: target, calendar parts, lags 1, 2, 12 rows (writes features)."""
    store = default_store(spark)
    series = generation.parsed_totals(_t(spark, data_dir, "baseline_totals"))
    store.overwrite(forecast.build_features(series), jobs.FEATURES)
    return store.read(jobs.FEATURES)


def future_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid, the 24 month starts after its last history month."""
    return forecast.future_dates(generation.parsed_totals(_t(spark, data_dir, "baseline_totals")))


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored actuals beside predictions unpacked from the stored model output."""
    return (forecast.actual_vs_predicted(_t(spark, data_dir, "scored_history"))
            .orderBy("grid_id", "dt"))


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid: MAE and R squared of stored predictions, forecast horizon."""
    return forecast.model_metrics(_t(spark, data_dir, "scored_history"),
                                  _t(spark, data_dir, "forecast_points"))


def forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored forecast per grid in date order."""
    return forecast.forecast_series(_t(spark, data_dir, "forecast_points")).orderBy("grid_id", "dt")


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """History and forecast stacked, unmerged, in date order."""
    stored = forecast.forecast_series(_t(spark, data_dir, "forecast_points"))
    return forecast.history_with_forecast(_history(spark, data_dir), stored).orderBy("grid_id", "dt")


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes history, forecast and full report as CSV; returns the report read back."""
    stored = forecast.forecast_series(_t(spark, data_dir, "forecast_points"))
    return jobs.csv_export(_history(spark, data_dir), stored, default_store(spark))


def _fitted(spark, data_dir) -> model.Forecaster:
    return model.fit_forecaster(_history(spark, data_dir))


def fit_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the forest; report its in-sample fit per grid."""
    store = default_store(spark)
    model.fit_forecaster(_history(spark, data_dir)).save(store.path(jobs.MODEL))
    fitted = model.Forecaster.load(spark, store.path(jobs.MODEL))
    return model.training_fit(_history(spark, data_dir), fitted)


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores past months having a value 12 rows earlier (writes predictions)."""
    store = default_store(spark)
    fitted = _fitted(spark, data_dir)
    series = generation.parsed_totals(_t(spark, data_dir, "baseline_totals"))
    store.overwrite(model.score_history(forecast.build_features(series), fitted), jobs.PREDICTIONS)
    return store.read(jobs.PREDICTIONS)


def score_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores the 24 future months of every grid (writes the forecast)."""
    store = default_store(spark)
    fitted = _fitted(spark, data_dir)
    series = generation.parsed_totals(_t(spark, data_dir, "baseline_totals"))
    store.overwrite(model.score_future(forecast.future_dates(series), fitted), jobs.FORECAST)
    return store.read(jobs.FORECAST)


def forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrains, saves and publishes a fresh 24-month forecast."""
    series = generation.parsed_totals(_t(spark, data_dir, "baseline_totals"))
    return jobs.retrain_and_forecast(series, default_store(spark))


def forecast_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds features, predictions and forecast; rerunnable."""
    store = default_store(spark)
    fitted = _fitted(spark, data_dir)
    series = generation.parsed_totals(_t(spark, data_dir, "baseline_totals"))
    return jobs.forecast_refresh(series, fitted, store).forecast


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refits before each year 2021-2025 and scores that year, per grid."""
    return model.forecast_backtest(_history(spark, data_dir))


def forecast_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24-month forecast with its ranges, and the same as of the end of 2023 beside what came."""
    store = default_store(spark)
    series = generation.parsed_totals(_t(spark, data_dir, "baseline_totals"))
    past = series.where(F.col("dt") < F.lit(RANGE_CHECK_FROM).cast("date"))
    ahead = jobs.publish_ranges(series, store).withColumn("run", F.lit("forecast"))
    store.overwrite(model.forecast_ranges(past), "forecast_check")
    both = ahead.unionByName(store.read("forecast_check").withColumn("run", F.lit("check")))
    actual = (series.where(usable_value("total_mwh")).groupBy("grid_id", F.trunc("dt", "month").alias("dt"))
              .agg(F.max("total_mwh").alias("actual_mwh")))
    return both.join(actual, ["grid_id", "dt"], "left").select(
        "run", "grid_id", "dt", "predicted_mwh", "low_mwh", "high_mwh", "actual_mwh")


def promote_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """A model of the history to 2022 in use, one to 2024 as candidate, both judged on 2025."""
    store = default_store(spark)
    history = _history(spark, data_dir)
    model.fit_forecaster(history.where("dt < '2023-01-01'")).save(store.path(jobs.MODEL))
    series = generation.parsed_totals(_t(spark, data_dir, "baseline_totals"))
    return jobs.promote_forecaster(history, series, 2025, store)


def import_and_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import, baseline rebuild, refit and the three derived tables in one job."""
    return jobs.import_and_refresh(_t(spark, data_dir, "plant_readings"), default_store(spark))


def import_and_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits and saves a model on the lines up to the cutoff, then imports the rest and rescores with it."""
    store = default_store(spark)
    lines = _t(spark, data_dir, "plant_readings")
    is_new = F.col("loaded_at") >= F.lit(REFRESH_CUTOFF).cast("timestamp")
    jobs.import_readings(lines.where(~is_new), store)
    history = jobs.rebuild_baseline(store).where(F.col("total_mwh").isNotNull())
    model.fit_forecaster(history).save(store.path(jobs.MODEL))
    return jobs.import_and_rescore(lines.where(is_new), store)


def outage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes plant status, edge status and loads; returns the per-case report."""
    return jobs.outage_report(_t(spark, data_dir, "outage_sets"), _t(spark, data_dir, "plants"),
                              _t(spark, data_dir, "grid_edges"), _t(spark, data_dir, "scenarios"),
                              default_store(spark))


def outage_supply_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every outage, the network points that no active path links to an online plant."""
    return network.outage_supply_loss(_t(spark, data_dir, "outage_sets"), _t(spark, data_dir, "plants"),
                                      _t(spark, data_dir, "grid_edges"))


def critical_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose loss alone splits their grid's network, with what they would cut off."""
    return network.critical_lines(_t(spark, data_dir, "grid_edges"), _t(spark, data_dir, "plants"))


def plant_capacity_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant and year, generation against capacity x hours; impossible months."""
    return readings.plant_capacity_factor(_t(spark, data_dir, "plant_readings"),
                                          _t(spark, data_dir, "plants"))


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload lines above their plant's physical monthly ceiling."""
    return readings.implausible_readings(_t(spark, data_dir, "plant_readings"),
                                         _t(spark, data_dir, "plants"))


def disruption_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid and incident type, months until generation regains its pre-event level."""
    return disruption.disruption_recovery(_t(spark, data_dir, "disruption_results"),
                                          _history(spark, data_dir))


def missing_plant_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months without a usable reading between each plant's first and last reported month."""
    return readings.missing_plant_months(_t(spark, data_dir, "plant_readings"))
