"""Jobs that write tables: import, refresh, reports and exports.

Each job is rerunnable.  Derived tables are overwritten from their inputs,
and the one append (imported readings) skips lines already present, so a
rerun after a stop at any step leaves the same tables.  Steps read what the
previous step wrote rather than recomputing it, which also cuts lineage: a
lost executor costs at most the current step.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwise.functions.dates import parse_date_text
from gridwise.functions.values import nan_to_null
from gridwise.operators import disruption as dis
from gridwise.operators import forecast as fc
from gridwise.operators import model as mdl
from gridwise.operators import outage as out
from gridwise.operators import readings as rd
from gridwise.sources import uploads as up
from gridwise.sources.store import TableStore, with_load_month

READINGS = "readings"
QUARANTINE = "quarantine"
INCOMING = "incoming_lines"
RECORDS = "csv_records"
UPLOAD_FILES = "upload_files"
UPLOAD_COUNTS = "upload_counts"
UPLOAD_REPORT = "upload_report"
BASELINE = "baseline"
FEATURES = "features"
PREDICTIONS = "predictions"
FORECAST = "forecast"
MODEL = "model"
CANDIDATE = "candidate_model"
READINGS_SCHEMA = ("grid_id bigint, plant_id bigint, batch_id bigint, row_num int, dt date, mwh double, "
                   "loaded_at timestamp, load_month string")
CURRENT_SCHEMA = ("grid_id bigint, plant_id bigint, dt date, mwh double, batch_id bigint, "
                  "loaded_at timestamp, row_num int, year int")
BASELINE_SCHEMA = "grid_id bigint, total_mwh double, n_lines bigint, dt date"
READINGS_KEY = ["load_month", "batch_id", "row_num"]


def import_readings(uploads: DataFrame, store: TableStore) -> DataFrame:
    """Import uploaded lines: quarantine bad dates, append the rest once.

    ``uploads`` has the ``plant_readings`` columns, in any order and with
    others beside them; without a date or a generation column it is rejected.
    Lines are parsed once and stored, then split.  Accepted ones go to the
    readings table, partitioned by month of loading; the append skips lines
    already imported, and reads only the partitions the new lines touch.
    Returns accepted and rejected line counts per upload, kept as the
    ``upload_counts`` of the latest import.
    """
    missing = {"date_text", "net_generation_mwh"} - set(uploads.columns)
    if missing:
        raise ValueError(f"the upload lacks {', '.join(sorted(missing))}")
    dated = F.col("dt").isNotNull()
    # Once a date is read its text is of no more use, so only unreadable ones are kept.
    parsed = uploads.select("grid_id", "plant_id", *rd.LINE_KEY, "loaded_at", "net_generation_mwh", "date_text",
                            parse_date_text("date_text").alias("dt"))
    store.overwrite(rd.without_copies(parsed.withColumn("date_text", F.when(~dated, F.col("date_text")))), INCOMING)
    lines = store.read(INCOMING).withColumn("mwh", nan_to_null("net_generation_mwh"))
    store.append_new(rd.quarantine_lines(lines.where(~dated)), QUARANTINE, ["batch_id", "row_num"])
    good = lines.where(dated).select("grid_id", "plant_id", "batch_id", "row_num", "dt", "mwh", "loaded_at")
    store.append_new(with_load_month(good), READINGS, READINGS_KEY, partition_by=["load_month"])
    store.overwrite(lines.groupBy("batch_id").agg(F.count_if(dated).alias("accepted"), F.count_if(~dated).alias("rejected")),
                    UPLOAD_COUNTS)
    return store.read(UPLOAD_COUNTS)


def import_csv_uploads(folder: str, plants: DataFrame, store: TableStore) -> DataFrame:
    """Import every CSV upload under ``folder``, laid out as ``plant_id=<id>/<file>.csv``.

    Files lacking the date or the generation column are rejected whole.  Of
    the others, lines whose date parses are appended to the readings table
    and the rest quarantined; a rerun appends nothing twice.  Returns one row
    per file, kept as the table ``upload_report``: its status, its lines,
    how many were accepted, and their total.
    """
    spark = plants.sparkSession
    store.overwrite(up.read_upload_records(spark, folder), RECORDS)
    records = store.read(RECORDS)
    store.overwrite(up.upload_files(spark, folder, records), UPLOAD_FILES)
    files = store.read(UPLOAD_FILES)
    import_readings(up.uploads_as_readings(records, files, plants), store)
    dated = parse_date_text("date_text").isNotNull()
    value = F.when(dated, nan_to_null("net_generation_mwh"))
    sums = records.groupBy("source_file").agg(F.count_if(dated).alias("n_dated"), F.sum(value).alias("total_mwh"))
    imported = F.col("status") == "imported"
    accepted = F.when(imported, F.col("n_dated")).otherwise(0)
    store.overwrite(files.join(sums, "source_file", "left").select(
        "source_file", "plant_id", "status", "n_lines", accepted.alias("n_accepted"), (F.col("n_lines") - accepted).alias("n_rejected"),
        F.when(imported, F.col("total_mwh")).alias("total_mwh")), UPLOAD_REPORT)
    return store.read(UPLOAD_REPORT)


def imported_readings(store: TableStore) -> DataFrame:
    """The readings table in the ``plant_readings`` layout of import_lines."""
    return store.read(READINGS, READINGS_SCHEMA).select("grid_id", "plant_id", "batch_id", "row_num", "dt",
                                       "mwh", "loaded_at")


def baseline_totals(store: TableStore) -> DataFrame:
    """The baseline table: ``grid_id, dt, total_mwh, n_lines``, one row per grid and month."""
    return store.read(BASELINE, BASELINE_SCHEMA).select("grid_id", "dt", "total_mwh", "n_lines")


def write_baseline(totals: DataFrame, store: TableStore) -> DataFrame:
    """Replace the whole baseline table, which has one partition per month."""
    store.overwrite(totals.select("grid_id", "dt", "total_mwh", "n_lines").repartitionByRange("dt", "grid_id"),
                    BASELINE, partition_by=["dt"])
    return baseline_totals(store)


def rebuild_baseline(store: TableStore) -> DataFrame:
    """Monthly grid totals from the imported readings, as a new baseline table."""
    lines = store.read(READINGS, READINGS_SCHEMA)
    rolled = (lines.groupBy("grid_id", F.trunc("dt", "month").alias("dt"))
              .agg(F.sum("mwh").alias("total_mwh"), F.count(F.lit(1)).alias("n_lines")))
    return write_baseline(rolled, store)


def incremental_baseline_refresh(readings: DataFrame, store: TableStore, cutoff) -> DataFrame:
    """Rewrite only the baseline months touched by lines loaded since ``cutoff``.

    Touched grid months are recomputed from all of their lines.  Only the
    partitions of touched months are read and written: other grids' totals in
    them are carried over, and all other months stay as they are.  Returns
    the touched grid months with their previous and new totals.
    """
    touched = rd.incremental_rollup(readings, cutoff)
    store.overwrite(touched, "baseline_changes")
    changes = store.read("baseline_changes")
    # As many values as there are months of readings.
    months = [r.dt for r in changes.select("dt").distinct().collect()]
    kept = (baseline_totals(store).where(F.col("dt").isin(months))
            .join(changes.select("grid_id", "dt"), ["grid_id", "dt"], "left_anti"))
    store.overwrite_partitions(kept.unionByName(changes.select("grid_id", "dt", "total_mwh", "n_lines")),
                               BASELINE, ["dt"], spread=("grid_id",))
    return changes.select("grid_id", "dt", "total_mwh", "previous_mwh", "new_lines")


CURRENT = "current_readings"


def merge_uploads(uploads: DataFrame, store: TableStore) -> DataFrame:
    """Upsert uploads into the current readings table, one value per plant and month.

    The table is partitioned by reading year.  Only the years the uploads
    touch are read, merged with the new lines (latest load wins) and
    rewritten; other years are left as they are.  Merging the same uploads
    again, or in another order, gives the same table.
    """
    new = rd.merge_readings(uploads).withColumn("year", F.year("dt"))
    existed = store.exists(CURRENT)
    if existed:
        current = store.read(CURRENT)
        low, high = new.agg(F.min("year"), F.max("year")).first()
        current = current.where(F.col("year").between(low, high))
        merged = rd.merge_readings(uploads, current.drop("year")).withColumn("year", F.year("dt"))
    else:
        merged = new
    store.overwrite_partitions(merged, CURRENT, ["year"], reads_table=existed, spread=("plant_id", "dt"))
    return store.read(CURRENT, CURRENT_SCHEMA)


@dataclass
class RefreshResult:
    features: DataFrame
    predictions: DataFrame
    forecast: DataFrame


def forecast_refresh(series: DataFrame, forecaster: mdl.Forecaster,
                     store: TableStore) -> RefreshResult:
    """Rebuild features, rescore history and reforecast; three overwrites.

    ``series`` is ``(grid_id, dt, total_mwh)``.  Each table is rebuilt from
    the one written before it, so a rerun after a stop repeats no append and
    ends with the same three tables.
    """
    store.overwrite(fc.build_features(series), FEATURES)
    features = store.read(FEATURES)
    store.overwrite(mdl.score_history(features, forecaster), PREDICTIONS)
    store.overwrite(mdl.score_future(fc.future_dates(series), forecaster), FORECAST)
    return RefreshResult(features, store.read(PREDICTIONS), store.read(FORECAST))


def retrain_and_forecast(series: DataFrame, store: TableStore,
                         seed: int = mdl.DEFAULT_SEED) -> DataFrame:
    """Refit the forest on current history, save it, publish a fresh forecast.

    ``series`` is ``(grid_id, dt, total_mwh)``.  Only months with a total
    train the model; the forecast starts after a grid's last month, whatever
    its total.
    """
    history = series.where(F.col("total_mwh").isNotNull())
    forecaster = mdl.fit_forecaster(history, seed=seed)
    forecaster.save(store.path(MODEL))
    forecaster = mdl.Forecaster.load(history.sparkSession, store.path(MODEL))
    store.overwrite(mdl.score_future(fc.future_dates(series), forecaster), FORECAST)
    return store.read(FORECAST)


def publish_ranges(series: DataFrame, store: TableStore) -> DataFrame:
    """Overwrite the forecast table with a fresh forecast and its ranges."""
    store.overwrite(mdl.forecast_ranges(series), FORECAST)
    return store.read(FORECAST)


def promote_forecaster(history: DataFrame, series: DataFrame, year: int, store: TableStore) -> DataFrame:
    """Retrain on the months before ``year`` and put the new model to use if it does better on that year.

    Both models score every month of the year.  The one with the smaller
    mean absolute error over all of them is in use afterwards, the old one on
    a tie, and its forecast of the months after ``series`` is published.
    Returns both models' errors per grid and whether the new one was promoted.
    """
    spark = history.sparkSession
    current = mdl.Forecaster.load(spark, store.path(MODEL))
    mdl.fit_forecaster(history.where(F.year("dt") < year)).save(store.path(CANDIDATE))
    candidate = mdl.Forecaster.load(spark, store.path(CANDIDATE))
    store.overwrite(mdl.compare_forecasters(history.where(F.year("dt") == year), current, candidate), "model_comparison")
    report = store.read("model_comparison")
    old, new = report.agg(*[F.sum(F.col("n_scored") * F.col(c)) for c in ("mae_current", "mae_candidate")]).first()
    better = old is not None and new < old
    in_use = candidate if better else current
    store.overwrite(mdl.score_future(fc.future_dates(series), in_use), FORECAST)
    if better:
        candidate.save(store.path(MODEL))
    return report.withColumn("promoted", F.lit(better))


def import_and_refresh(uploads: DataFrame, store: TableStore,
                       seed: int = mdl.DEFAULT_SEED) -> DataFrame:
    """Import uploads, then rebuild baseline, features, scores and forecast.

    The baseline is rolled up from the imported readings, the forest is
    refitted on it and saved, and the three derived tables are rewritten.
    Returns the forecast.
    """
    import_readings(uploads, store)
    baseline = rebuild_baseline(store).select("grid_id", "dt", "total_mwh")
    history = baseline.where(F.col("total_mwh").isNotNull())
    forecaster = mdl.fit_forecaster(history, seed=seed)
    forecaster.save(store.path(MODEL))
    forecaster = mdl.Forecaster.load(uploads.sparkSession, store.path(MODEL))
    return forecast_refresh(baseline, forecaster, store).forecast


def import_and_rescore(uploads: DataFrame, store: TableStore) -> DataFrame:
    """Import uploads and bring all scores up to date with the saved model.

    The model under ``MODEL`` is only read.  Features, history scores and the
    24-month forecast are overwritten, for grids it has never seen too: those
    are scored at the overall level of its training data.  Returns the
    forecast.
    """
    forecaster = mdl.Forecaster.load(uploads.sparkSession, store.path(MODEL))
    import_readings(uploads, store)
    baseline = rebuild_baseline(store).select("grid_id", "dt", "total_mwh")
    return forecast_refresh(baseline, forecaster, store).forecast


def disruption_report(disruptions: DataFrame, store: TableStore) -> DataFrame:
    """Write timeline, windows and impact tables; return the impact table."""
    store.overwrite(dis.disruption_timeline(disruptions), "disruption_timeline")
    store.overwrite(dis.disruption_windows(disruptions), "disruption_windows")
    store.overwrite(dis.incident_impact(disruptions), "incident_impact")
    return store.read("incident_impact")


def outage_report(outage_sets: DataFrame, plants: DataFrame, edges: DataFrame,
                  scenarios: DataFrame, store: TableStore) -> DataFrame:
    """Write plant status, edge status and survivor loads; return the case report."""
    store.overwrite(out.plant_status(outage_sets, plants), "plant_status")
    store.overwrite(out.edge_status(outage_sets, plants, edges), "edge_status")
    store.overwrite(out.redistribute_load(outage_sets, plants, scenarios), "survivor_loads")
    store.overwrite(out.outage_report(outage_sets, plants, edges, scenarios), "outage_report")
    return store.read("outage_report")


def csv_export(history: DataFrame, forecast: DataFrame, store: TableStore) -> DataFrame:
    """Write the three report downloads as CSV with a header line.

    History ``(grid_id, dt, total_mwh)``, forecast ``(grid_id, dt,
    predicted_mwh)`` and the full report (both stacked), the last sorted by
    grid and date.  Returns the full report read back from its CSV.
    """
    store.write_csv(history.select("grid_id", "dt", "total_mwh"), "history_csv")
    store.write_csv(forecast.select("grid_id", "dt", "predicted_mwh"), "forecast_csv")
    full = fc.history_with_forecast(history, forecast).orderBy("grid_id", "dt")
    store.write_csv(full, "report_csv")
    return store.read_csv("report_csv",
                          "grid_id bigint, dt date, actual_mwh double, predicted_mwh double")
