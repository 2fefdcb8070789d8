"""The warehouse run: clean, stage, build, export, load and report.

Cleaning runs once: its output is written and every later step reads the
written table, so nothing upstream is recomputed per table or report.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfact.operators import cleaning, dimensions, facts, reports
from skyfact.operators.keys import number_rows
from skyfact.plans.incremental import incremental_clean_load, read_committed
from skyfact.sources import csv as csv_io
from skyfact.sources import jdbc
from skyfact.sources.parquet import read_written_table, write_table

# Each warehouse table with the keyless rows it is built from: a table is
# empty exactly when those rows are, and checking them is a cheap
# scan-and-filter that stops at the first row, unlike the numbered table.
WAREHOUSE_TABLES: list[tuple[str, Callable[[DataFrame], DataFrame], Callable[[DataFrame], DataFrame]]] = [
    ("fact_vuelos", facts.fact_vuelos, lambda c: c),
    ("fact_operaciones_aeropuertos", facts.fact_operaciones_aeropuertos, lambda c: c.where(F.col("FlightDate").isNotNull())),
    ("dim_aerolinea", dimensions.dim_aerolinea, lambda c: c),
    ("dim_aeropuerto", dimensions.dim_aeropuerto, lambda c: c),
    ("dim_tiempo", dimensions.dim_tiempo, lambda c: c),
    ("dim_cancelacion", dimensions.dim_cancelacion, lambda c: c.where(F.col("CancellationCode").isNotNull())),
    ("dim_desviaciones", dimensions.dim_desviaciones, dimensions.diversion_rows),
    ("dim_retraso", dimensions.dim_retraso, dimensions.delay_rows),
]

REPORTS: list[tuple[str, Callable[[DataFrame], DataFrame]]] = [
    ("top_airlines", reports.top_airlines),
    ("airport_delays", reports.airport_delays),
    ("cancellation_rates", reports.cancellation_rates),
    ("delays_by_hour", reports.delays_by_hour),
    ("route_overruns", reports.route_overruns),
]


def clean_and_write(raw: DataFrame, path: str) -> DataFrame:
    """Clean raw records, write the cleaned table at ``path`` (replacing
    earlier output) and return it read back with its declared types."""
    clean = cleaning.clean_flights(raw)
    write_table(clean, path)
    return read_written_table(raw.sparkSession, path, clean.schema)


def stage_round_trip(clean: DataFrame, path: str) -> DataFrame:
    """Write the gzip CSV stage of cleaned flights and read it back."""
    csv_io.write_clean_stage(clean, path)
    return csv_io.read_clean_stage(clean.sparkSession, path)


def build_warehouse(clean: DataFrame) -> dict[str, DataFrame]:
    """The two facts and six dimensions, by name."""
    return {name: build(clean) for name, build, _ in WAREHOUSE_TABLES}


def export_tables(tables: dict[str, tuple[DataFrame, bool]], out_dir: str) -> list[tuple[str, int, bool]]:
    """Write each table marked non-empty as a header CSV folder
    ``<out_dir>/<name>`` (replacing earlier output) and return (name, rows,
    written) per table. Rows are counted from the written files, which also
    checks that they read back. A Spark
    ``Observation`` on the write would save that read, but it leaves the
    session unable to serialize some later closures (Spark ML fits)."""
    done = []
    for name, (df, empty) in tables.items():
        if empty:
            done.append((name, 0, False))
            continue
        path = f"{out_dir.rstrip('/')}/{name}"
        csv_io.write_csv(df, path)
        done.append((name, csv_io.read_text_csv(df.sparkSession, path, multiLine="true").count(), True))
    return done


def warehouse_for_export(clean: DataFrame) -> dict[str, tuple[DataFrame, bool]]:
    """Each warehouse table with whether it is empty (decided on its keyless
    input rows, so an empty table is never built)."""
    out = {}
    for name, build, rows in WAREHOUSE_TABLES:
        empty = rows(clean).isEmpty()
        out[name] = (None if empty else build(clean), empty)
    return out


EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("written", T.BooleanType()),
    ]
)


def export_warehouse(clean: DataFrame, out_dir: str) -> DataFrame:
    """Build and export the warehouse; one summary row per table."""
    summary = export_tables(warehouse_for_export(clean), out_dir)
    return clean.sparkSession.createDataFrame(summary, EXPORT_SCHEMA)


def run_reports(loaded: DataFrame) -> dict[str, DataFrame]:
    """The five fixed reports over the loaded cleaned flights."""
    return {name: report(loaded) for name, report in REPORTS}


RUN_SCHEMA = T.StructType(
    [
        T.StructField("artifact", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def full_warehouse_run(
    spark: SparkSession,
    raw: DataFrame,
    work_dir: str,
    jdbc_url: str,
    jdbc_properties: dict[str, str] | None = None,
) -> DataFrame:
    """Clean raw flights, write and stage them, build and export the
    warehouse, load ``vuelos`` (overwrite) and run the five reports over
    the loaded rows. Each report is written below ``reports``. One row per
    artifact; a rerun replaces everything."""
    base = work_dir.rstrip("/")
    clean = clean_and_write(raw, f"{base}/clean_flights")
    staged, cleaned = stage_round_trip(clean, f"{base}/clean_stage").count(), clean.count()
    if staged != cleaned:
        raise ValueError(f"the stage holds {staged} rows of {cleaned}")
    exported = export_tables(warehouse_for_export(clean), f"{base}/warehouse")
    jdbc.load_table(clean, jdbc_url, "vuelos", mode="overwrite", properties=jdbc_properties)
    jdbc.read_table(spark, jdbc_url, "vuelos", properties=jdbc_properties).write.mode("overwrite").parquet(f"{base}/vuelos")
    loaded = spark.read.parquet(f"{base}/vuelos")
    rows = [("vuelos", "table", loaded.count())]
    rows += [(name, "table", n) for name, n, _ in exported]
    for name, report in run_reports(loaded).items():
        report.write.mode("overwrite").parquet(f"{base}/reports/{name}")
        rows.append((name, "report", spark.read.parquet(f"{base}/reports/{name}").count()))
    return spark.createDataFrame(rows, RUN_SCHEMA)


def numbered_flights(vuelos: DataFrame) -> DataFrame:
    """The loaded flights with their key in ``fact_vuelos``, ``ID_Vuelo``, in
    place of the row index."""
    return number_rows(vuelos, "ID_Vuelo", ["row_idx"]).select("ID_Vuelo", *[F.col(f"`{c}`") for c in vuelos.columns if c != "row_idx"])


def load_changing_deliveries(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Load the delivery CSV files at ``path`` that the cleaned table at
    ``target`` doesn't hold yet, and return the whole table, with every column
    that any file ever had.

    Files with the same columns are loaded together, and a cleaning rule only
    applies to files that have its column. Each delivery file is committed by
    itself, by the name in its ``src_file`` column.
    """
    for files in csv_io.csv_files_by_columns(spark, path, csv_io.LATIN_1).values():
        incremental_clean_load(csv_io.read_flight_csv(spark, files, multi_line=True), target, together=True)
    return read_committed(spark, target)


def register_views(clean: DataFrame, view_prefix: str = "") -> list[str]:
    """Register the cleaned flights as ``vuelos`` and the eight warehouse
    tables under their own names as temporary views, for ad-hoc Spark SQL
    (names with accents need backticks, e.g. `Año`). Returns the names."""
    names = []
    clean.createOrReplaceTempView(f"{view_prefix}vuelos")
    names.append(f"{view_prefix}vuelos")
    for name, df in build_warehouse(clean).items():
        df.createOrReplaceTempView(f"{view_prefix}{name}")
        names.append(f"{view_prefix}{name}")
    return names


# ---------------------------------------------------------------- reference SQL (DuckDB)

_TABLE_SQL = [
    ("fact_vuelos", facts.FACT_VUELOS_SQL),
    ("fact_operaciones_aeropuertos", facts.FACT_OPERACIONES_AEROPUERTOS_SQL),
    ("dim_aerolinea", dimensions.DIM_AEROLINEA_SQL),
    ("dim_aeropuerto", dimensions.DIM_AEROPUERTO_SQL),
    ("dim_tiempo", dimensions.DIM_TIEMPO_SQL),
    ("dim_cancelacion", dimensions.DIM_CANCELACION_SQL),
    ("dim_desviaciones", dimensions.DIM_DESVIACIONES_SQL),
    ("dim_retraso", dimensions.DIM_RETRASO_SQL),
]
_REPORT_SQL = [
    ("top_airlines", reports.TOP_AIRLINES_SQL),
    ("airport_delays", reports.AIRPORT_DELAYS_SQL),
    ("cancellation_rates", reports.CANCELLATION_RATES_SQL),
    ("delays_by_hour", reports.DELAYS_BY_HOUR_SQL),
    ("route_overruns", reports.ROUTE_OVERRUNS_SQL),
]

# Row count of each exported table and whether it was written.
EXPORT_SUMMARY_SQL = "SELECT table_name, row_count, row_count > 0 AS written FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count FROM ({q})" for n, q in _TABLE_SQL
) + "\n)"

# Rows of every artifact of the full run: the loaded table, the eight
# warehouse tables and the five reports.
FULL_RUN_SUMMARY_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'vuelos' AS artifact, 'table' AS kind, count(*) AS row_count FROM ({cleaning.CLEANED_ROWS_SQL})"]
    + [f"SELECT '{n}', 'table', count(*) FROM ({q})" for n, q in _TABLE_SQL]
    + [f"SELECT '{n}', 'report', count(*) FROM ({q})" for n, q in _REPORT_SQL]
)
