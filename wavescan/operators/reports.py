"""Reports over summaries: cohorts, encounters, locations, labels, coverage.

A summary row can list several encounters (csns) and several care locations; reports per
encounter or location explode those arrays and aggregate, so a row counts fully for each
element it lists. A row matches a cohort only through its encounters joined with ','
(a row listing two encounters matches neither).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavescan import schema as S
from wavescan.functions.timing import micros_between
from wavescan.operators.joins import small_side
from wavescan.operators.numbering import numbered


def _passing() -> Column:
    return F.col("verdict") == F.lit(S.PASS)


def cohort_keys(cohort: DataFrame) -> DataFrame:
    """Distinct encounter ids of a cohort, as exact text."""
    return cohort.select("csn").where(F.col("csn").isNotNull()).distinct()


def cohort_rows(summary: DataFrame, cohort: DataFrame) -> DataFrame:
    """Summary rows whose encounters, joined with ',', are a cohort member; `csn` replaces
    `csns`. Repeated rows are kept."""
    keyed = summary.withColumn("csns", F.array_join("csns", ",")).withColumnRenamed("csns", "csn")
    return keyed.join(small_side(cohort_keys(cohort)), "csn", "left_semi")


def cohort_totals(summary: DataFrame, cohort: DataFrame) -> DataFrame:
    """Per matched encounter: its files and points of care (each row's locations joined
    with ',') in (start_time, file, wave_label) order with repeats, total qualified time
    and row count, failing rows and every label included."""
    rows = cohort_rows(summary, cohort)
    ordered = F.sort_array(
        F.collect_list(
            F.struct(
                "start_time",
                "file",
                "wave_label",
                F.array_join("points_of_care", ",").alias("poc"),
            )
        )
    )
    agg = rows.groupBy("csn").agg(
        ordered.alias("_rows"),
        F.sum("qualified_us").cast("bigint").alias("total_qualified_us"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.select(
        "csn",
        F.transform("_rows", lambda r: r["file"]).alias("files"),
        "total_qualified_us",
        "rows",
        F.transform("_rows", lambda r: r["poc"]).alias("points_of_care"),
    )


def _time_order() -> list[Column]:
    return [F.col("start_time").asc_nulls_first(), F.col("file").asc_nulls_first(), F.col("wave_label").asc_nulls_first()]


def encounter_timeline(summary: DataFrame, cohort: DataFrame) -> DataFrame:
    """Cohort rows numbered from 1 per encounter in (start_time, file, wave_label) order.

    Rows are sorted day by day, so a stay with very many recordings is not sorted in one task.
    """
    day = F.coalesce(F.unix_date(F.col("start_time").cast("date")), F.lit(-(2**31)))
    rows = numbered(cohort_rows(summary, cohort), ["csn"], day, _time_order(), "position")
    return rows.select(
        "csn",
        "position",
        "file",
        "wave_label",
        "start_time",
        "end_time",
        "qualified_us",
        "verdict",
    )


def nth_file(summary: DataFrame, cohort: DataFrame, n: int = -2) -> DataFrame:
    """Per matched encounter, the file at position n of its distinct files ordered by
    (earliest start_time, file): n >= 0 counts from 0 at the start, n < 0 from -1 at the
    end. An encounter with too few files gives no row."""
    files = cohort_rows(summary, cohort).groupBy("csn", "file").agg(F.min("start_time").alias("start_time"))
    if n >= 0:
        order = [F.col("start_time").asc_nulls_first(), F.col("file").asc_nulls_first()]
        target = n + 1
    else:
        order = [F.col("start_time").desc_nulls_last(), F.col("file").desc_nulls_last()]
        target = -n
    rank = F.row_number().over(Window.partitionBy("csn").orderBy(*order))
    return files.withColumn("_r", rank).where(F.col("_r") == target).select("csn", "file", "start_time")


def qualification_report(summary: DataFrame) -> DataFrame:
    """One row: passing_rows, total_rows (rows are (file, label) pairs, repeats counted)
    and passing_csns, the distinct encounters among passing rows."""
    exploded = summary.select("verdict", F.posexplode_outer("csns").alias("_pos", "_csn"))
    first = F.col("_pos").isNull() | (F.col("_pos") == 0)
    return exploded.agg(
        F.count_if(first & _passing()).alias("passing_rows"),
        F.count_if(first).alias("total_rows"),
        F.count_distinct(F.when(_passing(), F.col("_csn"))).alias("passing_csns"),
    )


def qualifying_locations(summary: DataFrame) -> DataFrame:
    """Distinct care locations listed by at least one passing row."""
    return (
        summary.where(_passing())
        .select(F.explode("points_of_care").alias("point_of_care"))
        .where(F.col("point_of_care").isNotNull())
        .distinct()
    )


def encounter_qualified_time(summary: DataFrame) -> DataFrame:
    """Per encounter listed in a summary row: rows, passing rows, distinct files and
    summed qualified time over the rows that list it."""
    rows = summary.select("file", "verdict", "qualified_us", F.explode("csns").alias("csn"))
    return rows.where(F.col("csn").isNotNull()).groupBy("csn").agg(
        F.count(F.lit(1)).alias("summary_rows"),
        F.count_if(_passing()).alias("passing_rows"),
        F.count_distinct("file").alias("files"),
        F.sum("qualified_us").cast("bigint").alias("qualified_us"),
    )


def location_qualified_time(summary: DataFrame) -> DataFrame:
    """Per care location listed in a summary row: rows, passing rows, summed qualified
    time, and distinct encounters among its passing rows.

    Locations and encounters are exploded together; a row's scalar measures are counted
    once per location through its first encounter position.
    """
    by_poc = summary.select("verdict", "qualified_us", "csns", F.explode("points_of_care").alias("point_of_care"))
    pairs = by_poc.where(F.col("point_of_care").isNotNull()).select(
        "point_of_care", "verdict", "qualified_us", F.posexplode_outer("csns").alias("_pos", "_csn")
    )
    first = F.col("_pos").isNull() | (F.col("_pos") == 0)
    return pairs.groupBy("point_of_care").agg(
        F.count_if(first).alias("summary_rows"),
        F.count_if(first & _passing()).alias("passing_rows"),
        F.sum(F.when(first, F.col("qualified_us"))).cast("bigint").alias("qualified_us"),
        F.count_distinct(F.when(_passing(), F.col("_csn"))).alias("encounters"),
    )


def label_qualification_rates(summary: DataFrame) -> DataFrame:
    """Per waveform label: rows, passing rows, distinct files and summed qualified time."""
    return summary.groupBy("wave_label").agg(
        F.count(F.lit(1)).alias("summary_rows"),
        F.count_if(_passing()).alias("passing_rows"),
        F.count_distinct("file").alias("files"),
        F.sum("qualified_us").cast("bigint").alias("qualified_us"),
    )


def coverage_ratio(summary: DataFrame) -> DataFrame:
    """Qualified time as a share of the file's span (null when the span is 0 or unknown)."""
    span = micros_between(F.col("start_time"), F.col("end_time"))
    return summary.select(
        "file",
        "wave_label",
        "qualified_us",
        span.alias("file_span_us"),
    ).withColumn(
        "coverage",
        F.when(F.col("file_span_us") != 0, F.col("qualified_us").cast("double") / F.col("file_span_us").cast("double")),
    )


def approx_encounter_counts(summary: DataFrame, log_entries: int = 14) -> DataFrame:
    """Approximate distinct encounters with qualifying signal per care location.

    One theta sketch of 2**log_entries entries per location: exact up to that many encounters,
    within about 1% above. A location whose passing rows list no encounter has 0.
    """
    pairs = (
        summary.where(_passing())
        .select(F.explode("points_of_care").alias("point_of_care"), "csns")
        .where(F.col("point_of_care").isNotNull())
        .select("point_of_care", F.explode_outer("csns").alias("csn"))
    )
    return pairs.groupBy("point_of_care").agg(
        F.expr(f"theta_sketch_estimate(theta_sketch_agg(csn, {log_entries}))").cast("bigint").alias("approx_encounters")
    )


def encounter_daily_qualified_time(qualifying: DataFrame) -> DataFrame:
    """Per encounter and calendar day of message start: qualified time, messages and files.

    `qualifying` holds the messages of qualifying channels (with csn, file, neuron_time and
    span_us). Messages without an encounter or a start time are left out. Aggregated per
    (csn, day) with partial aggregation, so an encounter holding a large share of all
    messages is summed on the map side.
    """
    keyed = qualifying.where(F.col("csn").isNotNull() & F.col("neuron_time").isNotNull()).select(
        "csn", F.col("neuron_time").cast("date").alias("day"), "file", "span_us"
    )
    return keyed.groupBy("csn", "day").agg(
        F.coalesce(F.sum("span_us"), F.lit(0)).cast("bigint").alias("qualified_us"),
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("file").alias("files"),
    )
