"""Uploaded plant readings: de-duplication, date parsing and rollups.

``plant_readings`` holds one row per line of an uploaded CSV file.  A retried
append repeats lines exactly, so lines are identified by ``(batch_id,
row_num)`` and such copies count once.  A re-import of the same months under
a new ``batch_id`` is a separate upload and counts again, as appends do.

Dates are parsed once per line with the native expression in
``gridwise.functions.dates``; values have NaN turned into NULL so that
aggregates skip them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridwise.functions.dates import month_start, parse_date_text
from gridwise.functions.values import nan_to_null, strip_whitespace

LINE_KEY = ["batch_id", "row_num"]


def distinct_lines(readings: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ``(batch_id, row_num)`` line, with ``columns`` kept.

    Copies are identical rows, so any copy may stand for the line.  The
    aggregation is partial per partition first, so copies within a
    partition collapse before the shuffle.
    """
    cols = list(dict.fromkeys([*LINE_KEY, *columns]))
    return readings.select(*cols).dropDuplicates(LINE_KEY)


def without_copies(lines: DataFrame) -> DataFrame:
    """One row per ``(batch_id, row_num)`` line, all columns kept.

    For tables with few copies: lines are shuffled as they come, a thousand
    neighbours of an upload together, which packs much better than single
    lines do, and are sorted only where they arrive.
    """
    block = F.shiftright("row_num", 10)
    return (lines.withColumn("_block", block).repartition("batch_id", "_block")
            .dropDuplicates([*LINE_KEY, "_block"]).drop("_block"))


def parsed_lines(readings: DataFrame, extra: list[str] | None = None, dedupe: bool = True,
                 dated: bool = False, usable: bool = False) -> DataFrame:
    """Lines with ``dt`` (parsed date, NULL when unreadable) and ``mwh``.

    Columns: ``grid_id, plant_id, batch_id, row_num, dt, mwh`` plus ``extra``.
    ``dated`` keeps lines whose date parses, ``usable`` lines whose value is
    neither NULL nor NaN.  Copies are identical, so filtering before or after
    the de-duplication gives the same lines.  Filtering after it lets the
    date be parsed once per row: a filter below the projection would be
    rewritten to parse the text a second time.
    """
    rows = readings.select(
        "grid_id", "plant_id", *LINE_KEY,
        parse_date_text("date_text").alias("dt"),
        nan_to_null("net_generation_mwh").alias("mwh"),
        *(extra or []),
    )
    if dedupe:
        rows = rows.dropDuplicates(LINE_KEY)
    if dated:
        rows = rows.where(F.col("dt").isNotNull())
    if usable:
        rows = rows.where(F.col("mwh").isNotNull())
    return rows


def import_lines(readings: DataFrame) -> DataFrame:
    """Lines that can be imported: one per distinct line whose date parses.

    ``dt`` is the parsed date as written, ``mwh`` the value with NaN as NULL.
    """
    return (parsed_lines(readings, extra=["loaded_at"], dated=True)
            .select("grid_id", "plant_id", "batch_id", "row_num", "dt", "mwh", "loaded_at"))


def quarantine_lines(readings: DataFrame) -> DataFrame:
    """Distinct lines whose date is missing or unreadable, with the reason.

    ``reason`` is ``missing_date`` for NULL or blank text, else ``bad_date``.
    Raw text and value are kept unchanged.  With ``import_lines`` this splits
    the distinct lines exactly in two.
    """
    # Few lines are bad, so they are picked before copies are looked for.
    bad = readings.where(parse_date_text("date_text").isNull())
    lines = distinct_lines(bad, ["plant_id", "date_text", "net_generation_mwh"])
    trimmed = F.btrim(F.col("date_text"), F.lit(" \t"))
    return (lines
            .select("batch_id", "row_num", "plant_id", "date_text", "net_generation_mwh",
                    F.when(trimmed.isNull() | (trimmed == ""), F.lit("missing_date"))
                     .otherwise(F.lit("bad_date")).alias("reason")))


def stack_plants(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """One long table of usable readings tagged with plant name and grid.

    Replaces one table per plant: every distinct line with a parsed date and
    a usable value.  ``plant`` is the trimmed plant name, NULL for a
    ``plant_id`` without a plants row.
    """
    names = plants.select("plant_id", strip_whitespace("plant_name").alias("plant"))
    lines = parsed_lines(readings, dated=True, usable=True)
    # Plants are unique by plant_id, so this join cannot multiply lines.
    return (lines.join(names, "plant_id", "left")
            .select("grid_id", "plant_id", "plant", "batch_id", "row_num", "dt", "mwh"))


def rollup_baseline(readings: DataFrame) -> DataFrame:
    """Monthly total generation per grid, summed over its plants' lines.

    One row per grid and month with at least one line whose date parses.
    ``total_mwh`` sums usable values (NULL when there are none, negatives as
    they are); ``n_lines`` counts the parsed lines whatever their value.
    The sum is partial per partition before the shuffle on the grid key.
    """
    return (parsed_lines(readings, dated=True)
            .groupBy("grid_id", month_start("dt").alias("dt"))
            .agg(F.sum("mwh").alias("total_mwh"), F.count(F.lit(1)).alias("n_lines")))


def latest_reading(readings: DataFrame) -> DataFrame:
    """Each plant's newest usable reading and its date.

    NULL values are removed before the newest date is chosen, so plants may
    report different dates.  A tie on the date goes to the larger value.
    Written as a max over ``(dt, mwh, grid_id)`` structs: a partial
    aggregate, so a plant with many lines never sorts them in one task.
    Repeated lines cannot change a maximum, so no de-duplication is needed.
    """
    lines = parsed_lines(readings, dedupe=False)
    kept = F.col("dt").isNotNull() & F.col("mwh").isNotNull()
    # The condition sits inside the aggregate so the date is parsed once per row.
    best = F.max(F.when(kept, F.struct("dt", "mwh", "grid_id"))).alias("best")
    return (lines.groupBy("plant_id").agg(best).where(F.col("best").isNotNull())
            .select("best.grid_id", "plant_id", "best.dt", "best.mwh"))


def plant_yearly_totals(readings: DataFrame) -> DataFrame:
    """Per plant and calendar year: total of usable values and distinct months."""
    lines = parsed_lines(readings, dated=True, usable=True)
    monthly = (lines.groupBy("plant_id", F.year("dt").alias("year"), month_start("dt").alias("m"))
               .agg(F.sum("mwh").alias("mwh"), F.max("grid_id").alias("grid_id")))
    return (monthly.groupBy("plant_id", "year")
            .agg(F.max("grid_id").alias("grid_id"), F.sum("mwh").alias("total_mwh"),
                 F.count(F.lit(1)).alias("n_months"))
            .select("grid_id", "plant_id", "year", "total_mwh", "n_months"))


def first_plants(plants: DataFrame, n: int = 6) -> DataFrame:
    """Each grid's ``n`` plants with the smallest ``plant_id``, numbered 1..n.

    ``row_number() <= n`` is planned as a group limit on both sides of the
    shuffle, so only ``n`` rows per grid and partition leave each task.
    """
    w = Window.partitionBy("grid_id").orderBy("plant_id")
    return (plants.select("grid_id", "plant_id")
            .withColumn("slot", F.row_number().over(w))
            .where(F.col("slot") <= n))


def plant_pivot(readings: DataFrame, plants: DataFrame, n: int = 6) -> DataFrame:
    """Per grid and date, the mean value of each of its first ``n`` plants.

    Columns ``p1..pn``; a slot without a plant or without a usable value on
    that date is NULL.  One row per grid and date on which at least one of
    those plants has a usable line.
    """
    slots = first_plants(plants, n).select("plant_id", "slot")
    # Lines of other plants go before copies are looked for.
    lines = parsed_lines(readings.join(slots, "plant_id"), extra=["slot"], dated=True, usable=True)
    wide = (lines.groupBy("grid_id", "dt").pivot("slot", list(range(1, n + 1)))
            .agg(F.avg("mwh")))
    return wide.select("grid_id", "dt", *[F.col(str(i)).alias(f"p{i}") for i in range(1, n + 1)])


def reimported_months(readings: DataFrame) -> DataFrame:
    """Plant months supplied by two or more uploads, for review of re-imports.

    ``n_values`` counts distinct usable values among the lines.
    """
    lines = (parsed_lines(readings, extra=["loaded_at"], dedupe=False, dated=True)
             .select("grid_id", "plant_id", month_start("dt").alias("dt"), "batch_id", "mwh", "loaded_at"))
    # Ranks count distinct uploads and values where the lines of a month meet, so lines are shuffled once.
    month = Window.partitionBy("plant_id", "dt")
    ranked = (lines.withColumn("n_batches", F.dense_rank().over(month.orderBy("batch_id")))
              .withColumn("n_values", F.when(F.col("mwh").isNotNull(), F.dense_rank().over(month.orderBy(F.col("mwh").asc_nulls_last())))))
    return (ranked.groupBy("plant_id", "dt")
            .agg(F.max("n_batches").cast("bigint").alias("n_batches"),
                 F.coalesce(F.max("n_values"), F.lit(0)).cast("bigint").alias("n_values"),
                 F.min("loaded_at").alias("first_loaded"),
                 F.max("loaded_at").alias("last_loaded"),
                 F.max("grid_id").alias("grid_id"))
            .where(F.col("n_batches") >= 2)
            .select("grid_id", "plant_id", "dt", "n_batches", "n_values",
                    "first_loaded", "last_loaded"))


def reporting_plants(readings: DataFrame) -> DataFrame:
    """Per grid and month, the number of distinct plants with a usable reading.

    Counted exactly, so it is within any error bound.  The months that a
    plant reported are the bits of a number, one for every five years: tasks
    hold and send a row per plant and five years in place of one per month.
    """
    lines = parsed_lines(readings, dedupe=False, dated=True, usable=True)
    months = lines.select("grid_id", "plant_id", (F.year("dt") * 12 + F.month("dt") - 1).alias("month"))
    spans = (months.groupBy("grid_id", "plant_id", F.expr("month div 60").alias("span"))
             .agg(F.expr("bit_or(shiftleft(1L, month % 60))").alias("reported")))
    each = spans.select("grid_id", F.explode(F.expr(
        "transform(filter(sequence(0, 59), b -> getbit(reported, b) = 1), b -> cast(span * 60 + b as int))")).alias("month"))
    return (each.groupBy("grid_id", "month").agg(F.count(F.lit(1)).alias("n_plants"))
            .select("grid_id", F.expr("make_date(cast(month div 12 as int), month % 12 + 1, 1)").alias("dt"), "n_plants"))


def upload_preview(readings: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` lines of every upload as received, with its line count.

    The line numbers of an upload are counted as the bits of numbers, 64 to
    one, so copies fall together and no task holds a row per line.
    """
    first = readings.where(F.col("row_num").between(1, n)).select(
        *LINE_KEY, "plant_id", "source_file", "date_text", "net_generation_mwh")
    # An upload's first lines travel together once, for the copies and for the count.
    head = first.repartition("batch_id").dropDuplicates(LINE_KEY)
    counts = (readings.groupBy("batch_id", F.shiftright("row_num", 6).alias("block"))
              .agg(F.expr("bit_or(shiftleft(1L, row_num & 63))").alias("lines"))
              .groupBy("batch_id").agg(F.sum(F.bit_count("lines")).alias("row_count")))
    return (head.join(counts, "batch_id")
            .select("batch_id", "row_num", "plant_id", "source_file", "date_text",
                    "net_generation_mwh", "row_count"))


def reading_quality_profile(readings: DataFrame) -> DataFrame:
    """Per grid, counts of the kinds of defects in uploaded lines.

    One scan: lines are first reduced to one row per line with the number of
    copies, then counted per grid.
    """
    v = F.col("net_generation_mwh")
    lines = (readings.select("grid_id", *LINE_KEY, "date_text", "net_generation_mwh")
             .groupBy("grid_id", *LINE_KEY)
             .agg(F.count(F.lit(1)).alias("copies"),
                  F.first("date_text").alias("date_text"),
                  F.first("net_generation_mwh").alias("net_generation_mwh")))
    return (lines.groupBy("grid_id")
            .agg(F.sum("copies").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(parse_date_text("date_text").isNull()).alias("n_bad_date"),
                 F.count_if(v.isNull()).alias("n_null"),
                 F.count_if(F.isnan(v)).alias("n_nan"),
                 F.count_if(v < 0).alias("n_negative"),
                 F.count_distinct("batch_id").alias("n_uploads"))
            .select("grid_id", "n_rows", "n_lines", (F.col("n_rows") - F.col("n_lines"))
                    .alias("n_repeated"), "n_bad_date", "n_null", "n_nan", "n_negative",
                    "n_uploads"))


def merge_readings(readings: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """One current value per plant and month; the latest load wins.

    The winner has the latest ``loaded_at``, then the larger ``batch_id``,
    then the larger ``row_num``; its value is taken even when NULL.  When
    ``current`` (an earlier merge result) is given, the uploads are merged
    into it.  The result is the same whatever the order or number of runs,
    because the winner is a maximum.
    """
    lines = (parsed_lines(readings, extra=["loaded_at"], dedupe=False, dated=True)
             .select("grid_id", "plant_id", month_start("dt").alias("dt"), "mwh",
                     "batch_id", "row_num", "loaded_at"))
    if current is not None:
        lines = lines.unionByName(current.select(
            "grid_id", "plant_id", "dt", "mwh", "batch_id",
            F.col("row_num").cast("int").alias("row_num") if "row_num" in current.columns
            else F.lit(None).cast("int").alias("row_num"), "loaded_at"))
    win = F.max(F.struct("loaded_at", "batch_id", "row_num", "mwh", "grid_id")).alias("w")
    return (lines.groupBy("plant_id", "dt").agg(win)
            .select("w.grid_id", "plant_id", "dt", "w.mwh", "w.batch_id", "w.loaded_at",
                    "w.row_num"))


def incremental_rollup(readings: DataFrame, cutoff) -> DataFrame:
    """Grid months touched by lines loaded at or after ``cutoff``.

    ``total_mwh`` is the month's total over all lines, ``previous_mwh`` over
    lines loaded before the cutoff, ``new_lines`` the lines loaded since.
    Untouched months are left out, so only they need rewriting.
    """
    lines = parsed_lines(readings, extra=["loaded_at"], dated=True)
    is_new = F.col("loaded_at") >= F.lit(cutoff).cast("timestamp")
    return (lines.groupBy("grid_id", month_start("dt").alias("dt"))
            .agg(F.sum("mwh").alias("total_mwh"),
                 F.sum(F.when(~is_new, F.col("mwh"))).alias("previous_mwh"),
                 F.count_if(is_new).alias("new_lines"),
                 F.count(F.lit(1)).alias("n_lines"))
            .where(F.col("new_lines") > 0))


def plant_capacity_factor(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Per plant and calendar year: generation against what its capacity allows.

    Each plant month takes its current value (the latest load wins, as in
    ``merge_readings``) so re-imported months are not counted twice.  A
    month's ceiling is ``capacity_mw * 24 * days in month``; a value above
    it is physically impossible (for example a unit error), and is counted
    in ``n_over_capacity``.  ``capacity_factor`` is the year's usable total
    over the ceilings of the months that have a usable value.
    """
    current = merge_readings(readings).where(F.col("mwh").isNotNull())
    caps = plants.select("plant_id", "capacity_mw")
    hours = F.dayofmonth(F.last_day("dt")) * 24
    rows = (current.join(caps, "plant_id")
            .select("grid_id", "plant_id", F.year("dt").alias("year"), "mwh", "capacity_mw",
                    hours.alias("hours"), (F.col("capacity_mw") * hours).alias("ceiling")))
    return (rows.groupBy("plant_id", "year")
            .agg(F.max("grid_id").alias("grid_id"), F.max("capacity_mw").alias("capacity_mw"),
                 F.count(F.lit(1)).alias("n_months"), F.sum("mwh").alias("total_mwh"),
                 F.sum("hours").alias("hours"), F.sum("ceiling").alias("ceiling_mwh"),
                 F.count_if(F.col("mwh") > F.col("ceiling")).alias("n_over_capacity"))
            .select("grid_id", "plant_id", "year", "capacity_mw", "n_months", "total_mwh",
                    F.col("hours").cast("bigint").alias("hours"),
                    (F.col("total_mwh") / F.col("ceiling_mwh")).alias("capacity_factor"),
                    "n_over_capacity"))


def implausible_readings(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Upload lines whose value exceeds what the plant could generate that month.

    The ceiling is ``capacity_mw * 24 * days in the month``; a larger value
    is physically impossible (typically a unit error such as kWh entered as
    MWh) and should be corrected before import.  One row per distinct line
    with a parsed date and a usable value above its ceiling; ``ratio`` is the
    value over the ceiling.
    """
    lines = parsed_lines(readings, extra=["source_file"], dedupe=False, dated=True, usable=True)
    caps = plants.select("plant_id", "capacity_mw")
    ceiling = F.col("capacity_mw") * F.dayofmonth(F.last_day("dt")) * 24
    # Few lines exceed their ceiling, so copies are looked for among those only.
    return (lines.join(caps, "plant_id")
            .select("grid_id", "plant_id", "batch_id", "row_num", "source_file", "dt", "mwh",
                    ceiling.alias("ceiling_mwh"))
            .where(F.col("mwh") > F.col("ceiling_mwh"))
            .dropDuplicates(LINE_KEY)
            .withColumn("ratio", F.col("mwh") / F.col("ceiling_mwh")))


def missing_plant_months(readings: DataFrame) -> DataFrame:
    """Months without a usable reading between a plant's first and last reported month.

    Each plant's span of months is laid out with ``sequence`` (one row per
    calendar month, so bounded by the calendar) and the months it reported
    are removed with an anti-join on ``(plant_id, dt)``.  Gaps point at
    uploads that never arrived.
    """
    months = (parsed_lines(readings, dedupe=False, dated=True, usable=True)
              .select("grid_id", "plant_id", month_start("dt").alias("dt")).distinct())
    span = (months.groupBy("plant_id")
            .agg(F.max("grid_id").alias("grid_id"), F.min("dt").alias("first"),
                 F.max("dt").alias("last")))
    every = span.select("grid_id", "plant_id", F.explode(
        F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("dt"))
    return every.join(months.select("plant_id", "dt"), ["plant_id", "dt"], "left_anti").select(
        "grid_id", "plant_id", "dt")
