"""A warehouse that takes delivery files as they come, and gives them back.

The warehouse folder holds three tables, each split by flight month: every
cleaned row ever delivered, the current version of each flight, and the
airport-day operations of the current versions. A delivery touches few months.
Their flights and airport-days are built anew from the rows at hand, so the
measures equal those of a full build to the last digit, and an airport-day
that loses its last flight disappears.

A step writes into folders of its own and takes effect with the one row that
it then adds to the log. A stop before that row leaves files that nobody
reads; the step is done again on the next run.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfact.operators.cleaning import CLEANED_ROWS_SQL, clean_flights
from skyfact.operators.facts import airport_day_measures
from skyfact.plans.incremental import MONTH, NO_DATE, flight_month, read_or_none, single_and_latest
from skyfact.schema import known_first

DELIVERED, CURRENT, OPERATIONS = "delivered", "current", "operations"
_LOG = "_log"

# Fewest rows of a delivery file and month that a task writes where it read them.
ROWS_IN_PLACE = 10_000
_LOG_SCHEMA = "step long, folder string, added array<string>, removed array<string>, filled array<string>, emptied array<string>"


@dataclass
class WarehouseState:
    """What the log says: the folder with the rows of each applied file, the
    months in each such folder, and the folder with the newest flights of each
    month."""

    step: int = 0
    files: dict[str, str] = field(default_factory=dict)
    delivered: dict[str, list[str]] = field(default_factory=dict)
    months: dict[str, str] = field(default_factory=dict)


def warehouse_state(spark: SparkSession, target: str) -> WarehouseState:
    """The state of the warehouse at ``target``. The log has one row per step,
    so it is small."""
    state, log = WarehouseState(), read_or_none(spark, f"{target}/{_LOG}")
    for r in [] if log is None else log.orderBy("step").collect():
        state.step = r.step
        state.files = {f: d for f, d in state.files.items() if f not in r.removed} | dict.fromkeys(r.added, r.folder)
        state.delivered |= {r.folder: r.filled} if r.added else {}
        state.months = {m: d for m, d in state.months.items() if m not in r.emptied} | dict.fromkeys(r.filled, r.folder)
    return state


def _read(spark: SparkSession, target: str, table: str, places: Iterable[tuple[str, str]]) -> DataFrame | None:
    """The rows of ``table`` from the given places (month, folder), with every
    column that any of them has."""
    paths = [f"{target}/{table}/{folder}/{MONTH}={month}" for month, folder in sorted(places)]
    return spark.read.option("mergeSchema", "true").parquet(*paths) if paths else None


def _together(rows: DataFrame) -> DataFrame:
    """``rows``, which have a month column, with small months in one task and
    large ones in several."""
    return rows.hint("rebalance", F.col(MONTH))


def _write_by_month(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` in one folder per month."""
    rows.write.partitionBy(MONTH).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _write_deliveries(rows: DataFrame, path: str, least: int = ROWS_IN_PLACE) -> DataFrame:
    """Write cleaned ``rows`` in one folder per month.

    Most flights of a delivery file are from one month. The tasks that read them
    write them, so that they aren't shuffled. Only where such a task would have
    fewer than ``least`` rows of a file and month, on average, are these rows
    first brought together, so that late flights don't end in many small files.
    """
    place = F.concat(F.col(MONTH), F.lit("/"), F.col("src_file"))
    held = rows.select(place.alias("place"), F.spark_partition_id().alias("task")).groupBy("place", "task").count()
    many = held.groupBy("place").agg(F.avg("count").alias("held")).where(F.col("held") >= least)
    in_place = place.isin([r.place for r in many.collect()])
    return _write_by_month(rows.where(in_place).union(_together(rows.where(~in_place))), path)


def _months(rows: DataFrame) -> list[str]:
    return [r[0] for r in rows.select(MONTH).distinct().collect()]


def _commit(spark: SparkSession, target: str, state: WarehouseState, folder: str, versions: DataFrame | None, touched: list[str], added: list[str], removed: list[str]) -> None:
    """Write the current flights of the touched months, picked from their
    ``versions``, and their airport-days, then log the step.

    The versions are read from files that hold one month each. So flights with
    one version are written by the tasks that read them."""
    filled = []
    if versions is not None:
        single, latest = (part.withColumn(MONTH, flight_month()) for part in single_and_latest(versions))
        current = _write_by_month(single.union(_together(latest)), f"{target}/{CURRENT}/{folder}")
        filled = _months(current)
        days = airport_day_measures(current).withColumn(MONTH, F.date_format("ID_Tiempo", "yyyy-MM"))
        _write_by_month(_together(days), f"{target}/{OPERATIONS}/{folder}")
    row = (state.step + 1, folder, added, removed, filled, sorted(set(touched) - set(filled)))
    spark.createDataFrame([row], _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{target}/{_LOG}")


def _folder() -> Column:
    """The step folder that a row was read from. A file that was withdrawn and
    delivered again has rows in two."""
    return F.regexp_extract(F.col("_metadata.file_path"), "/(step=[^/]+)/", 1)


def _new_folder(state: WarehouseState) -> str:
    return f"step={state.step + 1:08d}-{uuid.uuid4().hex[:8]}"


def apply_deliveries(raw: DataFrame, target: str, files_per_step: int | None = None, max_steps: int | None = None) -> list[str]:
    """Bring the warehouse at ``target`` up to date with the delivery files of
    ``raw`` that it has not applied yet, in name order. Returns their names.

    Each flight, by its natural key, is represented by the row of the greatest
    file name, then row index, among all applied files. So the result depends
    neither on how many files a step takes (all that are pending unless given)
    nor on stops. A file that is applied already is passed over. The call
    returns after ``max_steps`` steps if given.
    """
    spark, target = raw.sparkSession, target.rstrip("/")
    applied = warehouse_state(spark, target).files
    pending = [r[0] for r in raw.select("src_file").distinct().orderBy("src_file").collect() if r[0] not in applied]
    size = files_per_step or max(1, len(pending))
    steps = [pending[i : i + size] for i in range(0, len(pending), size)][:max_steps]
    for files in steps:
        state = warehouse_state(spark, target)
        folder = _new_folder(state)
        rows = clean_flights(raw.where(F.col("src_file").isin(files))).withColumn(MONTH, flight_month())
        delivered = _write_deliveries(rows, f"{target}/{DELIVERED}/{folder}")
        touched = _months(delivered)
        before = _read(spark, target, CURRENT, [(m, d) for m, d in state.months.items() if m in touched])
        versions = delivered.drop(MONTH) if touched else None
        if before is not None:
            versions = before.unionByName(versions, allowMissingColumns=True)
        _commit(spark, target, state, folder, versions, touched, files, [])
    return [f for files in steps for f in files]


def withdraw_deliveries(spark: SparkSession, target: str, files: list[str]) -> list[str]:
    """Take delivery files back out of the warehouse at ``target``, in one
    step: each flight returns to its latest version among the other files, or
    disappears. Files that are not applied are passed over. Returns the names
    of those withdrawn; they can be applied again."""
    target = target.rstrip("/")
    state = warehouse_state(spark, target)
    removed = sorted(set(files) & set(state.files))
    if not removed:
        return []

    def delivered(names: set[str], months: set[str] | None = None) -> DataFrame | None:
        folders = {state.files[name] for name in names}
        places = [(m, d) for d in folders for m in state.delivered[d] if months is None or m in months]
        rows = _read(spark, target, DELIVERED, places)
        return None if rows is None else rows.where(F.concat("src_file", F.lit("/"), _folder()).isin([f"{n}/{state.files[n]}" for n in names]))

    gone = delivered(set(removed))
    touched = [] if gone is None else _months(gone.withColumn(MONTH, flight_month()))
    rest = delivered(set(state.files) - set(removed), set(touched))
    _commit(spark, target, state, _new_folder(state), rest, touched, [], removed)
    return removed


def read_current_flights(spark: SparkSession, target: str) -> DataFrame | None:
    """The current version of every flight, with every column ever delivered,
    or None if there are no flights."""
    flights = _read(spark, target.rstrip("/"), CURRENT, warehouse_state(spark, target.rstrip("/")).months.items())
    return None if flights is None else known_first(flights)


def read_operations(spark: SparkSession, target: str) -> DataFrame | None:
    """The written airport-day operations of the current flights, or None if
    no flight has a date."""
    months = warehouse_state(spark, target.rstrip("/")).months
    return _read(spark, target.rstrip("/"), OPERATIONS, [(m, d) for m, d in months.items() if m != NO_DATE])


# ---------------------------------------------------------------- reference SQL (DuckDB)


def operations_sql(files: str = "true") -> str:
    """Airport-day operations of the latest flight versions among the delivery
    files that meet the condition ``files``, built at once."""
    return f"""WITH clean AS ({CLEANED_ROWS_SQL}), v AS (
  SELECT * FROM clean WHERE {files} QUALIFY row_number() OVER (
    PARTITION BY FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, Origin, Dest, CRSDepTime
    ORDER BY src_file DESC, row_idx DESC) = 1)
SELECT OriginAirportID AS ID_Aeropuerto, FlightDate AS ID_Tiempo, count(*) AS Vuelos_Atendidos,
       CAST(sum(Cancelled) AS BIGINT) AS Vuelos_Cancelados, avg(DepDelayMinutes) AS Retrasos_Promedio_Salida,
       avg(ArrDelayMinutes) AS Retrasos_Promedio_Llegada, sum(TaxiOut) AS Total_TaxiOut, sum(TaxiIn) AS Total_TaxiIn,
       coalesce(sum(CarrierDelay), 0) AS Retrasos_Aerolinea, coalesce(sum(WeatherDelay), 0) AS Retrasos_Clima,
       coalesce(sum(NASDelay), 0) AS Retrasos_Trafico_Aereo, coalesce(sum(SecurityDelay), 0) AS Retrasos_Seguridad,
       coalesce(sum(LateAircraftDelay), 0) AS Retrasos_Llegada_Tardia_Avion,
       CAST(count_if(DepDelayMinutes > 60) AS BIGINT) AS Retrasos_Severos,
       (avg(DepDelayMinutes) + avg(ArrDelayMinutes)) / 2 AS Retrasos_Promedio_Total
FROM v WHERE FlightDate IS NOT NULL GROUP BY 1, 2"""


REFRESHED_OPERATIONS_SQL = operations_sql()
