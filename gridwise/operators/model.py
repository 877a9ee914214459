"""Random-forest generation model: fitting, scoring, saving and back-testing.

One forest serves every grid.  Its inputs are the calendar (year, month,
day = 1) and the grid, encoded as the grid's mean training total ("grid
level"): a single numeric input that scales to any number of grids, where
indexing grid ids as categories would need one split bin per grid.  It
learns each total relative to its grid's level, so small and large grids
share one seasonal shape instead of being lumped together by size.  The lag
features are not inputs; trees do not extrapolate, so with calendar inputs
the second forecast year may repeat the first.

Predictions are held within the grid's smallest and largest training
totals, so every prediction lies within the training range.

Spark's forest depends on how its input is partitioned, even under a fixed
seed, so training data is hash-partitioned and sorted on a fixed key before
fitting, and means come from exact decimal sums: refitting the same input
gives the same model, however it is split.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwise.functions.json_values import PREDICTION_KEY
from gridwise.functions.values import usable_value
from gridwise.operators.forecast import HORIZON_MONTHS, future_dates

FEATURES = ["grid_level", "year", "month", "day"]
DEFAULT_SEED = 20240101
# Tasks that fit the forest, unless the session sets ``gridwise.train.partitions``
# (raise it with the cluster; another number gives another, equally good forest).
TRAIN_PARTITIONS = 16
PARTITIONS_CONF = "gridwise.train.partitions"


class NoTrainingRows(ValueError):
    """The history holds no usable row to fit on."""


@dataclass
class Forecaster:
    """A fitted forest plus the per-grid statistics it was trained with."""

    model: PipelineModel
    grid_stats: DataFrame   # grid_id, grid_level, grid_min, grid_max
    fallback: dict          # the same statistics over all training rows

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_mwh`` for rows carrying ``grid_id, year, month, day``.

        The forest predicts the total relative to the grid's level; the
        level restores its scale, and the result is held within the grid's
        training range (the overall range for a grid it has not seen).
        """
        cols = df.columns
        fb = self.fallback
        scored = (df.join(self.grid_stats, "grid_id", "left")
                  .select(*[c for c in cols if c not in ("year", "month", "day")],
                          *[F.col(c).cast("double").alias(c) for c in ("year", "month", "day")],
                          *[F.coalesce(c, F.lit(fb[c])).alias(c)
                            for c in ("grid_level", "grid_min", "grid_max")]))
        out = self.model.transform(scored)
        value = F.least(F.greatest(F.col("prediction") * F.col("grid_level"), F.col("grid_min")),
                        F.col("grid_max"))
        return out.select(*[c for c in cols if c not in ("year", "month", "day")],
                          F.col("year").cast("int").alias("year"),
                          F.col("month").cast("int").alias("month"),
                          F.col("day").cast("int").alias("day"),
                          value.alias("predicted_mwh"))

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(f"{path}/forest")
        spark = self.grid_stats.sparkSession
        self.grid_stats.write.mode("overwrite").parquet(f"{path}/grid_stats")
        (spark.createDataFrame([tuple(float(self.fallback[c]) for c in _STATS)],
                               ", ".join(f"{c} double" for c in _STATS))
         .write.mode("overwrite").parquet(f"{path}/fallback"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forecaster":
        model = PipelineModel.load(f"{path}/forest")
        stats = spark.read.parquet(f"{path}/grid_stats")
        fallback = spark.read.parquet(f"{path}/fallback").first().asDict()
        return cls(model, stats, fallback)


_STATS = ("grid_level", "grid_min", "grid_max")


def training_rows(history: DataFrame) -> DataFrame:
    """``(grid_id, dt, total_mwh, year, month, day)`` from a usable history."""
    return history.select("grid_id", "dt", "total_mwh", F.year("dt").alias("year"),
                          F.month("dt").alias("month"), F.lit(1).alias("day"))


def exact_mean_of(value: Column) -> Column:
    """Mean that does not depend on the order of the rows, as a float sum would."""
    return F.sum(value.cast("decimal(28,6)")).cast("double") / F.count(value)


def exact_mean(column: str) -> Column:
    return exact_mean_of(F.col(column)).alias("grid_level")


def fit_forecaster(history: DataFrame, seed: int = DEFAULT_SEED, num_trees: int = 20,
                   max_depth: int = 8, max_bins: int = 64,
                   partitions: int | None = None) -> Forecaster:
    """Fit the forest on every grid's usable monthly history.

    The label is each total divided by its grid's mean training total, so
    grids of very different size share one seasonal and yearly shape; the
    grid's level is also an input, so the shape may differ by size.
    """
    partitions = partitions or int(history.sparkSession.conf.get(PARTITIONS_CONF, str(TRAIN_PARTITIONS)))
    train = training_rows(history)
    stats = (train.groupBy("grid_id")
             .agg(exact_mean("total_mwh"), F.min("total_mwh").alias("grid_min"),
                  F.max("total_mwh").alias("grid_max")))
    overall = train.agg(exact_mean("total_mwh"),
                        F.min("total_mwh").alias("grid_min"),
                        F.max("total_mwh").alias("grid_max")).first().asDict()
    if overall["grid_level"] is None:
        raise NoTrainingRows("no usable history to train on")
    level = F.when(F.col("grid_level") != 0, F.col("grid_level")).otherwise(F.lit(1.0))
    stats = stats.withColumn("grid_level", level)
    if overall["grid_level"] == 0:
        overall["grid_level"] = 1.0
    data = (train.join(stats, "grid_id")
            .select("grid_id", "dt", "grid_level",
                    *[F.col(c).cast("double").alias(c) for c in ("year", "month", "day")],
                    (F.col("total_mwh") / F.col("grid_level")).alias("label"))
            .repartition(partitions, "grid_id", "dt")
            .sortWithinPartitions("grid_id", "dt", "label"))
    forest = RandomForestRegressor(featuresCol="features", labelCol="label", seed=seed,
                                   numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins,
                                   featureSubsetStrategy="all", subsamplingRate=0.8)
    pipeline = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest])
    return Forecaster(pipeline.fit(data), stats, overall)


def training_fit(history: DataFrame, forecaster: Forecaster) -> DataFrame:
    """Per grid: training rows and in-sample mean absolute error."""
    scored = forecaster.predict(training_rows(history))
    return (scored.groupBy("grid_id")
            .agg(F.count(F.lit(1)).alias("n_train"),
                 F.avg(F.abs(F.col("total_mwh") - F.col("predicted_mwh"))).alias("train_mae")))


def score_history(features: DataFrame, forecaster: Forecaster) -> DataFrame:
    """Score past months having a value 12 rows earlier; NULL targets are scored too.

    ``prediction`` keeps the raw model output as a struct.
    """
    rows = (features.where(F.col("lag_12").isNotNull())
            .select("grid_id", "dt", F.col("target_mwh").alias("actual_mwh"), "year", "month",
                    F.lit(1).alias("day")))
    return forecaster.predict(rows).select(
        "grid_id", "dt", "actual_mwh", "predicted_mwh", "year", "month", "day",
        F.struct(F.col("predicted_mwh").alias(PREDICTION_KEY)).alias("prediction"))


def score_future(dates: DataFrame, forecaster: Forecaster) -> DataFrame:
    """Forecast each future month: ``(grid_id, dt, predicted_mwh)``."""
    return forecaster.predict(dates.select("grid_id", "dt", "year", "month", "day")).select(
        "grid_id", "dt", "predicted_mwh")


def forecast_backtest(history: DataFrame, years=range(2021, 2026),
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """Refit before each cutoff year and score that year, per grid.

    One fit per cutoff year (a fixed, short list).  The fits are independent
    distributed jobs, so they are submitted together from a few threads and
    share the cluster instead of waiting on each other's small stages.  A
    grid without training rows before the cutoff is scored by the shared
    model at the overall training level.
    """
    rows = training_rows(history)
    years = list(years)

    def one(y: int) -> DataFrame | None:
        cutoff = F.make_date(F.lit(y), F.lit(1), F.lit(1))
        try:
            fitted = fit_forecaster(history.where(F.col("dt") < cutoff), seed=seed)
        except NoTrainingRows:
            return None  # nothing before this cutoff: the year cannot be back-tested
        scored = fitted.predict(rows.where(F.year("dt") == y))
        return (scored.groupBy("grid_id")
                .agg(F.count(F.lit(1)).alias("n_scored"),
                     F.avg(F.abs(F.col("total_mwh") - F.col("predicted_mwh"))).alias("mae"))
                .select("grid_id", F.lit(y).alias("cutoff_year"), "n_scored", "mae"))

    with ThreadPoolExecutor(max_workers=max(1, len(years))) as pool:
        parts = [p for p in pool.map(one, years) if p is not None]
    if not parts:
        schema = "grid_id bigint, cutoff_year int, n_scored bigint, mae double"
        return history.sparkSession.createDataFrame([], schema)
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


# Share of actual totals below and above a forecast's range.
RANGE_TAILS = (0.05, 0.95)


def relative_errors(scored: DataFrame) -> DataFrame:
    """``(grid_id, error)``: how far each total lies from its prediction, as a share of the prediction."""
    return scored.where(F.col("predicted_mwh") != 0).select(
        "grid_id", ((F.col("total_mwh") - F.col("predicted_mwh")) / F.abs("predicted_mwh")).alias("error"))


def forecast_ranges(series: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Forecast of every grid's next 24 months with a range that nine of ten actual totals should meet.

    A model fitted without the last 24 months is held against them.  Its
    errors there are measured in units of what it misses by, on average, in
    the grid's earlier months, so steady grids get narrow ranges and erratic
    ones wide.  The 5th and 95th percentile of those units, over all grids,
    make the range around the forecast of a model of the whole history.
    """
    history = series.where(usable_value("total_mwh"))
    last = history.agg(F.max("dt")).first()[0]
    if last is None:
        raise NoTrainingRows("no usable history to train on")
    cut = F.add_months(F.trunc(F.lit(last), "month"), 1 - HORIZON_MONTHS)
    earlier = history.where(F.col("dt") < cut)
    tested = fit_forecaster(earlier, seed=seed)
    spread = (relative_errors(tested.predict(training_rows(earlier))).groupBy("grid_id")
              .agg(exact_mean_of(F.abs("error")).alias("spread")).where("spread > 0"))
    usual = spread.agg(exact_mean_of(F.col("spread"))).first()[0] or 0.0
    errors = relative_errors(tested.predict(training_rows(history.where(F.col("dt") >= cut)))).join(spread, "grid_id")
    # Units are rounded, so the percentiles are exact and hold few distinct values.
    low, high = errors.agg(F.percentile(F.round(F.col("error") / F.col("spread"), 2), F.array(*map(F.lit, RANGE_TAILS)))).first()[0] or (0.0, 0.0)
    ahead = score_future(future_dates(series), fit_forecaster(history, seed=seed)).join(spread, "grid_id", "left")
    predicted = F.col("predicted_mwh")
    width = F.abs(predicted) * F.coalesce("spread", F.lit(usual))
    return ahead.select("grid_id", "dt", "predicted_mwh", (predicted + width * min(low, 0.0)).alias("low_mwh"),
                        (predicted + width * max(high, 0.0)).alias("high_mwh"))


def compare_forecasters(rows: DataFrame, current: Forecaster, candidate: Forecaster) -> DataFrame:
    """Per grid: number of ``rows (grid_id, dt, total_mwh)`` and both models' mean absolute error on them."""
    rows = current.predict(training_rows(rows)).withColumnRenamed("predicted_mwh", "current")
    miss = F.abs(F.col("total_mwh") - F.col("predicted_mwh"))
    return candidate.predict(rows).groupBy("grid_id").agg(
        F.count(F.lit(1)).alias("n_scored"), F.avg(F.abs(F.col("total_mwh") - F.col("current"))).alias("mae_current"),
        F.avg(miss).alias("mae_candidate"))
