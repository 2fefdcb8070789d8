"""Streaming jobs over raw flight records arriving as Parquet files.

Every job keeps its progress (and, for aggregations, its state) in a
checkpoint folder, so it can be stopped at any moment and restarted
without losing or doubling anything:

* cleaning is stateless and appends to a file sink, whose commit log makes
  the output exactly-once;
* aggregations keep per-group state in the state store and emit the
  groups a batch changed (update mode); each batch's changes are written
  to a folder named by batch id, replacing it if the batch is replayed,
  and the current value of a group is its row from the latest batch;
  periodic snapshots of the current state keep reads from scanning the
  whole history.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skyfact.operators.cleaning import CLEANED_ROWS_SQL, clean_flights
from skyfact.operators.facts import FACT_OPERACIONES_AEROPUERTOS_SQL, airport_day_aggregates, mean_of_mean_delays
from skyfact.schema import RAW_FLIGHT_SCHEMA, known_first


def read_flight_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType = RAW_FLIGHT_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Raw flight records from Parquet files landing in ``source_dir``."""
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(source_dir)


def _run(writer, available_now: bool, trigger_every: str | None = None) -> StreamingQuery:
    """Start the query. With ``available_now`` it processes what has landed
    (in as many micro-batches as its file limit needs) and returns when
    done; otherwise it keeps running, every ``trigger_every`` (e.g.
    "1 minute") or as fast as files arrive, until the caller stops it."""
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    if trigger_every:
        writer = writer.trigger(processingTime=trigger_every)
    return writer.start()


def stream_clean_flights(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    trigger_every: str | None = None,
    schema: T.StructType = RAW_FLIGHT_SCHEMA,
) -> StreamingQuery:
    """Clean records as they arrive and append kept rows to ``target_dir``,
    with every column of ``schema``. A stream's columns are fixed when it
    starts; it can be restarted with more."""
    cleaned = clean_flights(read_flight_stream(spark, source_dir, schema, max_files_per_trigger))
    w = (
        known_first(cleaned)
        .writeStream.format("parquet")
        .option("path", target_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(w, available_now, trigger_every)


def read_stream_output(spark: SparkSession, target_dir: str) -> DataFrame:
    """Rows committed by ``stream_clean_flights`` (the file sink's log is honoured)."""
    return known_first(spark.read.option("mergeSchema", "true").parquet(target_dir))


_SNAPSHOTS = "_snapshots"


def _latest_snapshot(spark: SparkSession, out_dir: str, upto: int | None) -> int:
    try:
        snaps = spark.read.parquet(f"{out_dir}/{_SNAPSHOTS}").select("upto").distinct()
    except AnalysisException:
        return -1
    if upto is not None:
        snaps = snaps.where(F.col("upto") <= upto)
    last = snaps.agg(F.max("upto")).first()[0]
    return -1 if last is None else int(last)


def latest_changes(spark: SparkSession, out_dir: str, key: list[str], upto: int | None = None) -> DataFrame:
    """Current value of every group: its row from the latest batch that
    changed it. Reads the newest snapshot (if any) and only the batches
    written after it."""
    out_dir = out_dir.rstrip("/")
    snap = _latest_snapshot(spark, out_dir, upto)
    log = spark.read.parquet(out_dir).where(F.col("batch_id") > snap)
    if upto is not None:
        log = log.where(F.col("batch_id") <= upto)
    cols = [c for c in log.columns if c != "batch_id"]
    if snap >= 0:
        base = spark.read.parquet(f"{out_dir}/{_SNAPSHOTS}/upto={snap:012d}").select(
            *cols, F.lit(snap).cast(log.schema["batch_id"].dataType).alias("batch_id")
        )
        log = base.unionByName(log.select(*cols, "batch_id"))
    best = F.max_by(F.struct(*cols), F.col("batch_id"))
    return log.groupBy(*key).agg(best.alias("_row")).select("_row.*")


def _changes_sink(out_dir: str, key: list[str], snapshot_every: int | None):
    """foreachBatch writer: each batch's changed groups go to a folder named
    by batch id (replaced if the batch is replayed). Every
    ``snapshot_every`` batches the current state is also written as a
    snapshot, built from the previous snapshot and the batches since, so
    readers never scan the whole history."""
    out_dir = out_dir.rstrip("/")

    def write_batch(changes: DataFrame, batch_id: int) -> None:
        changes.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id:012d}")
        if snapshot_every and batch_id > 0 and batch_id % snapshot_every == 0:
            current = latest_changes(changes.sparkSession, out_dir, key, upto=batch_id)
            current.write.mode("overwrite").parquet(f"{out_dir}/{_SNAPSHOTS}/upto={batch_id:012d}")

    return write_batch


def stream_carrier_counts(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    trigger_every: str | None = None,
    snapshot_every: int | None = 100,
) -> StreamingQuery:
    """Running count of cleaned flights per carrier."""
    counts = (
        clean_flights(read_flight_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger))
        .groupBy(F.col("Reporting_Airline").alias("aerolinea"))
        .agg(F.count(F.lit(1)).alias("total_vuelos"))
    )
    w = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_changes_sink(out_dir, ["aerolinea"], snapshot_every))
    )
    return _run(w, available_now, trigger_every)


def read_carrier_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_changes(spark, out_dir, ["aerolinea"]).select("aerolinea", "total_vuelos")


AIRPORT_DAY_COLUMNS = [
    "ID_Aeropuerto",
    "ID_Tiempo",
    "Vuelos_Atendidos",
    "Vuelos_Cancelados",
    "Retrasos_Promedio_Salida",
    "Retrasos_Promedio_Llegada",
    "Total_TaxiOut",
    "Total_TaxiIn",
    "Retrasos_Aerolinea",
    "Retrasos_Clima",
    "Retrasos_Trafico_Aereo",
    "Retrasos_Seguridad",
    "Retrasos_Llegada_Tardia_Avion",
    "Retrasos_Severos",
    "Retrasos_Promedio_Total",
]


def stream_airport_day_ops(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    lateness: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    trigger_every: str | None = None,
    snapshot_every: int | None = 100,
) -> StreamingQuery:
    """Airport-day operations measures kept up to date as records arrive.

    Every record updates its (airport, flight day) group however late it
    arrives: re-sent delivery files can carry flights from years back, and
    the final state must equal the batch fact. The state holds one row per
    airport-day, so it grows with airports x days, not with flights. When
    ``lateness`` is given (for example "120 days"), the flight day becomes
    the event time with that watermark: groups older than it leave the
    state and records older than it are ignored.
    """
    rows = clean_flights(read_flight_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger))
    rows = rows.where(F.col("FlightDate").isNotNull()).withColumn("_day", F.col("FlightDate").cast("timestamp"))
    if lateness:
        rows = rows.withWatermark("_day", lateness)
    agg = (
        rows.groupBy(F.col("OriginAirportID").alias("ID_Aeropuerto"), "_day")
        .agg(*airport_day_aggregates())
        .withColumn("ID_Tiempo", F.to_date("_day"))
        .withColumn("Retrasos_Promedio_Total", mean_of_mean_delays())
        .select(*AIRPORT_DAY_COLUMNS)
    )
    w = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        _changes_sink(out_dir, ["ID_Aeropuerto", "ID_Tiempo"], snapshot_every)
    )
    return _run(w, available_now, trigger_every)


def read_airport_day_ops(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_changes(spark, out_dir, ["ID_Aeropuerto", "ID_Tiempo"]).select(*AIRPORT_DAY_COLUMNS)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# What the streaming aggregates hold once the whole table has arrived.

RUNNING_CARRIER_COUNTS_SQL = f"""SELECT Reporting_Airline AS aerolinea, count(*) AS total_vuelos
FROM ({CLEANED_ROWS_SQL}) GROUP BY 1"""

AIRPORT_DAY_STATE_SQL = f"""SELECT * EXCLUDE (ID_Operacion) FROM ({FACT_OPERACIONES_AEROPUERTOS_SQL})"""
