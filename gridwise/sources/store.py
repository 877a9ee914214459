"""A folder of derived tables, written as Parquet on a shared file system.

Jobs write their outputs (imported readings, the derived baseline, features,
scored history, forecasts, reports) under one root folder.  The root should
be a shared location that every executor and a restarted driver can see;
by default it is a folder inside the cluster's ``spark.checkpoint.dir``.

Writes are rerunnable:

* ``overwrite`` replaces a table whose inputs do not include itself;
* ``append_new`` appends only rows whose key is not yet present, so a rerun
  after a stop never appends a line twice;
* ``replace`` publishes a new snapshot of a table that is rebuilt from its
  own previous contents (an upsert); readers always see the newest complete
  snapshot, and a failed run leaves the previous one in place.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STORE_CONF = "gridwise.store.dir"
_SNAPSHOT_PREFIX = "snapshot="


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, if any."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    return root or None


def default_store(spark: SparkSession) -> "TableStore":
    """A fresh store for one run.

    The root comes from ``gridwise.store.dir`` when set, else from the
    checkpoint folder.  Each call gets its own sub-folder, so separate runs
    never see each other's tables.
    """
    base = spark.conf.get(STORE_CONF, None) or checkpoint_root(spark)
    if not base:
        base = _local_fallback(spark)
    run = f"gridwise-{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:8]}"
    return TableStore(spark, f"{base.rstrip('/')}/{run}")


class TableStore:
    """Named Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths and listing -------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _exists(self, path: str) -> bool:
        fs, hpath = self._fs(path)
        return bool(fs.exists(hpath))

    def _snapshots(self, name: str) -> list[str]:
        """Complete snapshots of ``name``, oldest first."""
        fs, hpath = self._fs(self.path(name))
        if not fs.exists(hpath):
            return []
        done = []
        for status in fs.listStatus(hpath):
            child = status.getPath()
            if child.getName().startswith(_SNAPSHOT_PREFIX) and fs.exists(
                    self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
                done.append(child.toString())
        return sorted(done)

    def exists(self, name: str) -> bool:
        """Whether table ``name`` holds committed data files.

        A first write that stopped leaves a folder without any, and so does
        an append of no rows to a partitioned table; both are empty tables.
        """
        fs, hpath = self._fs(self.path(name))
        if not fs.exists(hpath):
            return False
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            path = files.next().getPath().toString()
            if "/_temporary/" not in path and path.rsplit("/", 1)[-1].startswith("part-"):
                return True
        return False

    # -- reading -----------------------------------------------------------
    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Table ``name``; with a ``schema``, one without data files is an empty table."""
        if schema and not self.exists(name):
            return self.spark.createDataFrame([], schema)
        snaps = self._snapshots(name)
        return self.spark.read.parquet(snaps[-1] if snaps else self.path(name))

    def read_csv(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.option("header", True).schema(schema).csv(self.path(name))

    # -- writing -----------------------------------------------------------
    def overwrite(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        """Replace table ``name`` with ``df``; rerunning gives the same table."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.path(name)

    def append_new(self, df: DataFrame, name: str, key: list[str],
                   partition_by: list[str] | None = None) -> None:
        """Append the rows of ``df`` whose ``key`` is not yet in the table.

        The table's files are listed when the plan is built, before anything
        is written, so the anti-join sees only earlier appends.  When the
        table is partitioned and the key includes the partition columns, the
        anti-join reads only the partitions the new rows touch; ``df`` is then
        read twice and should itself be a stored table.  Rows are
        range-partitioned by partition and key before writing, so each
        partition gets few files per append, and one holding a large share
        of the rows is still split over several tasks.
        """
        fresh = df
        if self.exists(name):
            existing = self.spark.read.parquet(self.path(name)).select(*key)
            if partition_by and len(partition_by) == 1:
                existing = self._touched_partitions(existing, df, partition_by[0])
            fresh = df.join(existing, on=key, how="left_anti")
        if partition_by:
            # Range partitioning keeps each partition's rows in few tasks (few files)
            # while splitting a partition that holds a large share of the rows.
            fresh = fresh.repartitionByRange(*partition_by, *[k for k in key if k not in partition_by])
        writer = fresh.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def _touched_partitions(self, existing: DataFrame, new: DataFrame, column: str) -> DataFrame:
        """``existing`` limited to the partitions that ``new`` writes to.

        Their values are fetched: as many as the folders that the append
        creates or adds to.
        """
        return existing.where(F.col(column).isin([r[0] for r in new.select(column).distinct().collect()]))

    def overwrite_partitions(self, df: DataFrame, name: str, partition_by: list[str],
                             reads_table: bool = True, spread: tuple[str, ...] = ()) -> None:
        """Replace only the partitions of ``name`` that ``df`` has rows for.

        When ``df`` is computed from the table itself (``reads_table``), it is
        first checkpointed to the shared checkpoint folder, which cuts its
        lineage to the table.  It is then written with dynamic partition
        overwrite, which swaps in the touched partitions at commit and leaves
        the rest alone.
        """
        settled = df
        if reads_table:
            ensure_checkpoint_dir(self.spark)
            settled = df.checkpoint(eager=True)
        # Ranges over partition and row keep files few and split a large partition over tasks.
        (settled.repartitionByRange(*partition_by, *[c for c in spread if c not in partition_by]).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
         .parquet(self.path(name)))

    def replace(self, df: DataFrame, name: str) -> str:
        """Publish ``df`` as the newest snapshot of ``name``.

        ``df`` may read the current snapshot: the new one goes to its own
        folder, which becomes visible only once the write has committed.
        """
        stamp = f"{time.time_ns():020d}"
        target = f"{self.path(name)}/{_SNAPSHOT_PREFIX}{stamp}"
        df.write.mode("errorifexists").parquet(target)
        return target

    def write_csv(self, df: DataFrame, name: str) -> str:
        """Write ``df`` as CSV files with a header line."""
        df.write.mode("overwrite").option("header", True).csv(self.path(name))
        return self.path(name)


def _local_fallback(spark: SparkSession) -> str:
    """A scratch checkpoint folder, only for a session running in local mode.

    On a cluster the folder must be shared, so it has to be configured.
    """
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir or gridwise.store.dir to a shared folder")
    folder = tempfile.mkdtemp(prefix="gridwise-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` at the configured checkpoint folder.

    ``DataFrame.checkpoint`` needs the folder set on the context; the
    session setting ``spark.checkpoint.dir`` names it.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark) or _local_fallback(spark))


def with_load_month(df: DataFrame, ts_col: str = "loaded_at") -> DataFrame:
    """Add the UTC month of loading, the partition column of the readings table.

    Computed from the instant (seconds since the epoch), so the value does
    not depend on the session time zone and reruns always agree.
    """
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts_col)) / 86400).cast("int"))
    return df.withColumn("load_month", F.date_format(utc_day, "yyyy-MM"))
