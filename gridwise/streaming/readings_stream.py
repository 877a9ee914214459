"""Continuous import of uploaded reading lines with Structured Streaming.

Uploads land as Parquet files with the ``plant_readings`` columns.  No
watermark is used, so no line is dropped, however late it lands:

* the import appends from each micro-batch only the lines that are not yet
  stored, as the batch import does; a retried append or a replayed
  micro-batch adds nothing;
* monthly totals are summed again for the months that a micro-batch touches,
  from the stored lines of those months only;
* the newest reading per plant is a maximum, which copies do not change;
* changed rows of a rollup go to a folder named after the batch id, so a
  replayed micro-batch overwrites its own output;
* progress lives in the checkpoint folder, so a restart after a stop neither
  loses nor repeats lines;
* ``compact`` folds the per-batch folders of a rollup into a snapshot, so
  readers of a long-running stream only read the snapshot and newer batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwise.functions.dates import month_start, parse_date_text
from gridwise.functions.values import nan_to_null
from gridwise.plans import jobs
from gridwise.sources.store import TableStore, default_store
from gridwise.sources.tables import TABLE_SCHEMAS, table_path

# What one micro-batch takes at most.  Each one reads stored rows of the dates it touches again, so a
# backlog of many small files should not be split by their number.
BYTES_PER_BATCH = 8 << 30


def read_uploads(spark: SparkSession, folder: str, pattern: str | None = None,
                 max_files_per_trigger: int | None = None, table: str = "plant_readings") -> DataFrame:
    """Stream of uploaded lines from the Parquet files in ``folder``, with the columns of ``table``.

    ``pattern`` keeps only file names matching a glob, for example
    ``plant_readings.parquet`` in a folder holding other tables too.  Files
    in sub-folders (one per landing day or upload job) are included.  A
    micro-batch takes up to ``BYTES_PER_BATCH``, or ``max_files_per_trigger``
    files if that is given.
    """
    reader = (spark.readStream.schema(TABLE_SCHEMAS[table])
              .option("recursiveFileLookup", "true"))
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder)
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH).parquet(folder)


def parsed(lines: DataFrame) -> DataFrame:
    return lines.select("grid_id", "plant_id", "batch_id", "row_num", "date_text",
                        "net_generation_mwh", "loaded_at",
                        parse_date_text("date_text").alias("dt"),
                        nan_to_null("net_generation_mwh").alias("mwh"))


def write_epoch(rows: DataFrame, store: TableStore, table: str, epoch_id: int) -> None:
    """Write the rows that a micro-batch changed; a replay replaces them."""
    rows.write.mode("overwrite").parquet(f"{store.path(table)}/epoch={epoch_id}")


def add_batch(rows: DataFrame, store: TableStore, table: str, part: str, epoch_id: int,
              spread: tuple[str, ...]) -> DataFrame:
    """Store a micro-batch; return all stored rows of the days or months that it touches.

    Rows go to a folder per value of the date column ``part`` and, inside it,
    per batch id (column ``epoch``).  A replay overwrites its own folders only.
    Folders of other dates are not even listed, so the work does not grow
    with the history.  The dates are fetched: one per day or month touched.
    """
    marked = rows.withColumn("epoch", F.lit(epoch_id).cast("bigint"))
    dates = [row[0] for row in marked.select(part).distinct().collect()]
    store.overwrite_partitions(marked, table, [part, "epoch"], reads_table=False, spread=spread)
    if not dates:
        return marked
    root = store.path(table)
    return (store.spark.read.schema(marked.schema).option("basePath", root)
            .parquet(*[f"{root}/{part}={date}" for date in dates]))


def run_batches(lines: DataFrame, checkpoint: str, write) -> None:
    """Hand all lines that have landed to ``write(batch, epoch_id)``, then stop."""
    query = (lines.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(write).trigger(availableNow=True).start())
    query.awaitTermination()


def run_import_stream(lines: DataFrame, store: TableStore, checkpoint: str | None = None) -> None:
    """Import lines as they land: accepted lines and quarantined lines."""
    run_batches(lines, checkpoint or store.path("_checkpoints/import"),
                lambda batch, epoch_id: jobs.import_readings(batch, store))


def run_totals_stream(lines: DataFrame, store: TableStore, table: str = "monthly_totals",
                      checkpoint: str | None = None) -> None:
    """Store lines as they land and write the new totals of the grid months they touch."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        dated = (parsed(batch).where(F.col("dt").isNotNull())
                 .select("grid_id", "batch_id", "row_num", "mwh", month_start("dt").alias("dt")))
        stored = add_batch(dated, store, f"{table}_lines", "dt", epoch_id, spread=("batch_id", "row_num"))
        once = (stored.groupBy("grid_id", "dt", "batch_id", "row_num")
                .agg(F.max("mwh").alias("mwh"), F.max("epoch").alias("epoch")))
        totals = (once.groupBy("grid_id", "dt")
                  .agg(F.sum("mwh").alias("total_mwh"), F.count(F.lit(1)).alias("n_lines"), F.max("epoch").alias("epoch"))
                  .where(F.col("epoch") == epoch_id).drop("epoch"))
        write_epoch(totals, store, table, epoch_id)

    run_batches(lines, checkpoint or store.path(f"_checkpoints/{table}"), write)


def latest_reading_stream(lines: DataFrame) -> DataFrame:
    """Running newest usable reading per plant (a max, so late lines are safe)."""
    rows = parsed(lines).where(F.col("dt").isNotNull() & F.col("mwh").isNotNull())
    return (rows.groupBy("plant_id").agg(F.max(F.struct("dt", "mwh", "grid_id")).alias("best"))
            .select("best.grid_id", "plant_id", "best.dt", "best.mwh"))


def run_update_stream(updates: DataFrame, store: TableStore, table: str,
                      checkpoint: str | None = None) -> None:
    """Write each micro-batch's changed rows to ``table/epoch=<id>``.

    ``update`` mode emits the full current value of every key that changed,
    so replaying a micro-batch rewrites the same rows.
    """
    q = (updates.writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint or store.path(f"_checkpoints/{table}"))
         .foreachBatch(lambda rows, epoch_id: write_epoch(rows, store, table, epoch_id))
         .trigger(availableNow=True).start())
    q.awaitTermination()


def current_rows(store: TableStore, table: str, key: list[str]) -> DataFrame:
    """The newest value per key across the micro-batch folders of ``table``.

    When the table has been compacted, only the latest compacted snapshot
    and the micro-batches after it are read (the batch id is a partition
    column, so older folders are pruned).
    """
    updates = store.spark.read.parquet(store.path(table))
    value_cols = [c for c in updates.columns if c not in (*key, "epoch")]
    compacted = f"{table}_compacted"
    if store.exists(compacted):
        base = store.read(compacted)
        upto = base.agg(F.max("epoch")).first()[0]
        updates = base.select(*key, *value_cols, "epoch").unionByName(
            updates.where(F.col("epoch") > F.lit(upto)).select(*key, *value_cols, "epoch"))
    newest = F.max_by(F.struct(*value_cols), F.col("epoch")).alias("v")
    return updates.groupBy(*key).agg(newest).select(*key, *[f"v.{c}" for c in value_cols])


def compact(store: TableStore, table: str, key: list[str]) -> None:
    """Fold the micro-batch folders of ``table`` into one snapshot.

    The snapshot keeps, per key, the newest row and the batch id it came
    from; later readers start from it.  Nothing is deleted, so a compaction
    that stops half-way leaves the previous state readable.
    """
    updates = store.spark.read.parquet(store.path(table))
    last = updates.agg(F.max("epoch")).first()[0]
    if last is None:
        return
    value_cols = [c for c in updates.columns if c not in (*key, "epoch")]
    rows = current_rows(store, table, key).withColumn("epoch", F.lit(last))
    store.replace(rows.select(*key, *value_cols, "epoch"), f"{table}_compacted")


# -- queries over a folder of tables -----------------------------------------
def table_stream(spark: SparkSession, data_dir: str, table: str = "plant_readings") -> DataFrame:
    """The table as a stream, whether it is one file or a folder of files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, table))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return read_uploads(spark, path.toString(), pattern="*.parquet", table=table)
    return read_uploads(spark, data_dir, pattern=path.getName(), table=table)


def stream_import_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the uploaded lines through the import; return the readings table."""
    store = default_store(spark)
    run_import_stream(table_stream(spark, data_dir), store)
    return jobs.imported_readings(store)


def stream_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep monthly grid totals current while lines stream in."""
    store = default_store(spark)
    run_totals_stream(table_stream(spark, data_dir), store)
    return current_rows(store, "monthly_totals", ["grid_id", "dt"]).select(
        "grid_id", "dt", "total_mwh", "n_lines")


def stream_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each plant's newest usable reading current while lines stream in."""
    store = default_store(spark)
    run_update_stream(latest_reading_stream(table_stream(spark, data_dir)), store, "latest_reading")
    return current_rows(store, "latest_reading", ["plant_id"]).select(
        "grid_id", "plant_id", "dt", "mwh")
