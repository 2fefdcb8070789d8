"""Incremental cleaning per delivery file and current-state merges.

Incremental cleaning writes each delivery file's cleaned rows into its own
partition of the target with dynamic partition overwrite, then records the
file in a commit log. A stop at any moment loses nothing: an uncommitted
file is simply redone, and its partition is replaced rather than appended
to, so no row is ever doubled. Readers see committed files only.

Current-state merges keep one row per natural flight key, the latest
delivery winning, in a table split by flight month; a merge rewrites only
the months its updates touch.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfact.operators.cleaning import CLEANED_ROWS_SQL, clean_flights
from skyfact.operators.keys import split_repeated
from skyfact.schema import NATURAL_FLIGHT_KEY, known_first

_DATA = "data"
_COMMITS = "_commits"
_VERSIONS = "_versions"


def read_or_none(spark: SparkSession, path: str, **options: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none."""
    try:
        return spark.read.options(**options).parquet(path)
    except AnalysisException:
        return None


def committed_files(spark: SparkSession, target_dir: str) -> set[str]:
    """Delivery files whose cleaned rows are all in the target."""
    log = read_or_none(spark, f"{target_dir}/{_COMMITS}")
    if log is None:
        return set()
    return {r[0] for r in log.select("src_file").distinct().collect()}


def read_committed(spark: SparkSession, target_dir: str) -> DataFrame:
    """The target's cleaned rows from committed files, with every column that
    any file had."""
    data = read_or_none(spark, f"{target_dir}/{_DATA}", mergeSchema="true")
    log = read_or_none(spark, f"{target_dir}/{_COMMITS}")
    if data is None or log is None:
        raise FileNotFoundError(f"nothing committed at {target_dir}")
    return known_first(data.join(log.select("src_file").distinct(), "src_file", "left_semi"))


def incremental_clean_load(
    raw: DataFrame, target_dir: str, files_per_pass: int | None = None, max_files: int | None = None, together: bool = False
) -> list[str]:
    """Clean the delivery files not yet committed and commit them one by one,
    in ascending file-name order. Returns the files committed by this call,
    at most ``max_files`` if given.

    All pending files, or ``files_per_pass`` at a time, are cleaned and written
    in one pass over ``raw``, each into a partition of its own. A file counts
    once its name is in the commit log. Whatever a stopped run wrote without
    committing is replaced by the next one. With ``together`` the tasks that read
    ``raw`` have the rows of a file together, and write them without a shuffle. The list of delivery files is small
    (one per month and re-send), so it is read to the driver.
    """
    spark = raw.sparkSession
    target_dir = target_dir.rstrip("/")
    done = committed_files(spark, target_dir)
    files = [r[0] for r in raw.select("src_file").distinct().orderBy("src_file").collect()]
    pending = [f for f in files if f not in done][:max_files]
    size = files_per_pass or max(1, len(pending))
    for i in range(0, len(pending), size):
        batch = pending[i : i + size]
        rows = clean_flights(raw.where(F.col("src_file").isin(batch)))
        (
            (rows if together else rows.hint("rebalance", F.col("src_file")))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("src_file")
            .parquet(f"{target_dir}/{_DATA}")
        )
        # One log file per delivery file: each is committed by itself.
        marks = spark.createDataFrame([(f,) for f in batch], "src_file string")
        marks.repartitionByRange(len(batch), "src_file").write.mode("append").parquet(f"{target_dir}/{_COMMITS}")
    return pending


# ---------------------------------------------------------------- current state by natural key


def single_and_latest(
    rows: DataFrame,
    key: list[str] = NATURAL_FLIGHT_KEY,
    version: tuple[str, ...] = ("src_file", "row_idx"),
) -> tuple[DataFrame, DataFrame]:
    """One row per key (NULLs equal, text exact), the one with the greatest
    ``version`` tuple, in two parts: rows that are alone with their key, which
    stay in the tasks that read them, and the latest rows of the other keys.
    ``max_by`` is combined map-side, so a key delivered a million times costs
    one row per task before the shuffle."""
    single, repeated = split_repeated(rows, key)
    best = F.max_by(F.struct(*[F.col(c) for c in rows.columns]), F.struct(*[F.col(c) for c in version]))
    return single, repeated.groupBy(*key).agg(best.alias("_row")).select("_row.*")


def latest_by_key(
    rows: DataFrame,
    key: list[str] = NATURAL_FLIGHT_KEY,
    version: tuple[str, ...] = ("src_file", "row_idx"),
) -> DataFrame:
    """Both parts of ``single_and_latest`` together."""
    single, latest = single_and_latest(rows, key, version)
    return single.union(latest)


def merge_latest(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Current state after merging ``updates``: later versions replace
    earlier ones; merging files one by one equals merging them at once."""
    return latest_by_key(updates if current is None else current.unionByName(updates, allowMissingColumns=True))


MONTH = "flight_month"
NO_DATE = "none"


def flight_month() -> Column:
    """The month of the flight date, by which tables of flights are split."""
    return F.coalesce(F.date_format("FlightDate", "yyyy-MM"), F.lit(NO_DATE))


def _manifest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    return read_or_none(spark, f"{table_dir}/{_VERSIONS}")


def _latest_folders(manifest: DataFrame, months: list[str] | None = None) -> list[tuple[str, str]]:
    """(month, folder) of the newest version of each month (all months, or
    those listed). The manifest has one row per month and merge, so it stays
    small: calendar months times merges."""
    m = manifest if months is None else manifest.where(F.col(MONTH).isin(months))
    best = m.groupBy(MONTH).agg(F.max_by("folder", "version").alias("folder"))
    return [(r[0], r[1]) for r in best.collect()]


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The current-state table: the newest version of every month."""
    table_dir = table_dir.rstrip("/")
    manifest = _manifest(spark, table_dir)
    if manifest is None:
        return None
    paths = [f"{table_dir}/{folder}/{MONTH}={month}" for month, folder in _latest_folders(manifest)]
    return known_first(spark.read.option("mergeSchema", "true").parquet(*paths))


def merge_into(spark: SparkSession, table_dir: str, updates: DataFrame) -> DataFrame:
    """Merge cleaned ``updates`` into the current-state table at ``table_dir``.

    The table is split by flight month; every version of a natural key has
    the same flight date, so it lives in one month. A merge reads and
    rewrites only the months its updates touch (a delivery file touches a
    few), writing them into a new folder and then recording them in the
    manifest: readers never see a half-written state, and no folder that is
    read is ever overwritten.
    """
    table_dir = table_dir.rstrip("/")
    manifest = _manifest(spark, table_dir)
    months = [r[0] for r in updates.select(flight_month().alias("m")).distinct().collect()]
    current = None
    version = 1
    if manifest is not None:
        version = manifest.agg(F.max("version")).first()[0] + 1
        touched = _latest_folders(manifest, months)
        if touched:
            current = spark.read.option("mergeSchema", "true").parquet(
                *[f"{table_dir}/{folder}/{MONTH}={month}" for month, folder in touched]
            )
    folder = f"version={version:08d}-{uuid.uuid4().hex[:8]}"
    merged = merge_latest(current, updates).withColumn(MONTH, flight_month())
    # Rows of a month go to one task, large months to several.
    merged.hint("rebalance", F.col(MONTH)).write.partitionBy(MONTH).parquet(f"{table_dir}/{folder}")
    schema = T.StructType(
        [
            T.StructField(MONTH, T.StringType()),
            T.StructField("version", T.LongType()),
            T.StructField("folder", T.StringType()),
        ]
    )
    spark.createDataFrame([(m, version, folder) for m in months], schema).write.mode("append").parquet(
        f"{table_dir}/{_VERSIONS}"
    )
    return read_current(spark, table_dir)


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Current state after merging every cleaned row: per natural key the row of
# the greatest (src_file, row_idx).
LATEST_FLIGHTS_SQL = f"""WITH clean AS ({CLEANED_ROWS_SQL})
SELECT * FROM clean
QUALIFY row_number() OVER (
  PARTITION BY FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, Origin, Dest, CRSDepTime
  ORDER BY src_file DESC, row_idx DESC) = 1"""
