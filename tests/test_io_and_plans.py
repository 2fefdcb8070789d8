"""CSV, stage, JDBC and written-table round trips; incremental loads,
current-state merges and streaming jobs against their batch equivalents."""

import os
import random
import uuid

import pytest
from pyspark.sql import functions as F

from skyfact.operators.cleaning import clean_flights, quarantine_rejected_flights
from skyfact.operators.quality import drop_exact_repeats
from skyfact.operators.reports import top_airlines
from skyfact.plans import incremental, warehouse
from skyfact.schema import CLEAN_FLIGHT_NAMES, RAW_FLIGHT_NAMES
from skyfact.sources.tables import flight_records
from skyfact.streaming import flights as streams
from tests.compare import assert_same_rows
from tests.conftest import data_root

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


@pytest.fixture(scope="module")
def raw(spark):
    return flight_records(spark, f"{data_root()}/odd")


def _rows(df, cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def _same(a, b, cols):
    assert_same_rows(_rows(a, cols), _rows(b, cols))


def test_quarantine_and_cleaned_partition_the_input(raw):
    kept = {r[0] for r in clean_flights(raw).select("row_idx").collect()}
    rejected = {r[0] for r in quarantine_rejected_flights(raw).select("row_idx").collect()}
    assert not kept & rejected
    assert kept | rejected == {r[0] for r in raw.select("row_idx").collect()}


def test_drop_exact_repeats_keeps_first_of_each_group(raw):
    out = drop_exact_repeats(raw)
    others = [c for c in RAW_FLIGHT_NAMES if c != "row_idx"]
    assert out.count() == raw.select(*others).distinct().count()
    assert out.select(*others).distinct().count() == out.count()
    smallest = raw.groupBy(*others).agg(F.min("row_idx").alias("row_idx")).select("row_idx")
    assert {r[0] for r in out.select("row_idx").collect()} == {r[0] for r in smallest.collect()}


def test_clean_stage_round_trip_twice(spark, raw, scratch_dir):
    clean = clean_flights(raw)
    path = os.path.join(scratch_dir, "stage")
    warehouse.stage_round_trip(clean, path)
    back = warehouse.stage_round_trip(clean, path)
    assert any(f.endswith(".csv.gz") for f in os.listdir(path))
    assert back.columns == CLEAN_FLIGHT_NAMES
    _same(back, clean, CLEAN_FLIGHT_NAMES)


def test_export_writes_every_non_empty_table(spark, raw, scratch_dir):
    clean = clean_flights(raw).where(F.col("Diverted") == 0)
    out = os.path.join(scratch_dir, "wh")
    summary = {r.table_name: (r.row_count, r.written) for r in warehouse.export_warehouse(clean, out).collect()}
    assert len(summary) == 8
    assert summary["dim_desviaciones"] == (0, False)
    assert not os.path.exists(os.path.join(out, "dim_desviaciones"))
    assert summary["fact_vuelos"] == (clean.count(), True)
    again = {r.table_name: r.row_count for r in warehouse.export_warehouse(clean, out).collect()}
    assert again["fact_vuelos"] == clean.count()
    header = spark.read.option("header", "true").csv(os.path.join(out, "dim_tiempo")).columns
    assert header == ["ID_Tiempo", "Año", "Mes", "Día", "DíaDeLaSemana", "Trimestre", "Estación"]


def test_incremental_load_survives_stops(spark, raw, scratch_dir):
    target = os.path.join(scratch_dir, "inc")
    files = sorted(r[0] for r in raw.select("src_file").distinct().collect())
    first = incremental.incremental_clean_load(raw, target, files_per_pass=4, max_files=6)
    assert first == files[:6]
    # An interrupted run: the next file's rows are written but never committed.
    nxt = clean_flights(raw.where(F.col("src_file") == files[6]))
    nxt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("src_file").parquet(
        os.path.join(target, "data")
    )
    assert incremental.read_committed(spark, target).where(F.col("src_file") == files[6]).count() == 0
    rest = incremental.incremental_clean_load(raw, target, files_per_pass=50)
    assert rest == files[6:]
    assert incremental.incremental_clean_load(raw, target) == []
    got = incremental.read_committed(spark, target)
    assert got.columns == CLEAN_FLIGHT_NAMES
    _same(got, clean_flights(raw), CLEAN_FLIGHT_NAMES)


def test_files_read_whole_are_loaded_as_they_are(spark, raw, scratch_dir):
    """Every delivery file is with one task, so it gives one file."""
    incremental.incremental_clean_load(raw.repartition("src_file"), scratch_dir, together=True)
    _same(incremental.read_committed(spark, scratch_dir), clean_flights(raw), CLEAN_FLIGHT_NAMES)
    files = clean_flights(raw).select("src_file").distinct().count()
    assert len(spark.read.parquet(f"{scratch_dir}/data").inputFiles()) == files


def test_merges_file_by_file_equal_one_merge(spark, raw, scratch_dir):
    clean = clean_flights(raw)
    files = sorted(r[0] for r in raw.select("src_file").distinct().collect())[:12]
    part = clean.where(F.col("src_file").isin(files))
    table = os.path.join(scratch_dir, "cur")
    for f in files:
        current = incremental.merge_into(spark, table, part.where(F.col("src_file") == f))
    at_once = incremental.latest_by_key(part)
    _same(current, at_once, CLEAN_FLIGHT_NAMES)
    key = ["FlightDate", "Reporting_Airline", "Flight_Number_Reporting_Airline", "Origin", "Dest", "CRSDepTime"]
    assert current.count() == part.select(*key).distinct().count()


def _land(raw, landing, lo, hi):
    raw.where((F.col("row_idx") >= lo) & (F.col("row_idx") < hi)).write.mode("append").parquet(landing)


def test_views_answer_spark_sql(spark, raw):
    clean = clean_flights(raw)
    names = warehouse.register_views(clean, "t_")
    assert names[0] == "t_vuelos" and len(names) == 9
    by_sql = spark.sql(
        "SELECT Reporting_Airline AS aerolinea, count(*) AS total_vuelos FROM t_vuelos "
        "GROUP BY Reporting_Airline ORDER BY total_vuelos DESC, aerolinea LIMIT 5"
    )
    _same(by_sql, top_airlines(clean), ["aerolinea", "total_vuelos"])
    seasons = spark.sql(
        "SELECT `Estación`, count(*) AS n FROM t_fact_vuelos f JOIN t_dim_tiempo t ON f.ID_Tiempo = t.ID_Tiempo "
        "GROUP BY `Estación`"
    ).collect()
    assert sum(r.n for r in seasons) == clean.where(F.col("FlightDate").isNotNull()).count()


def test_stream_keeps_running_until_stopped(spark, raw, scratch_dir):
    landing = os.path.join(scratch_dir, "landing_live")
    _land(raw, landing, 0, 200)
    out = os.path.join(scratch_dir, "live")
    q = streams.stream_carrier_counts(
        spark, landing, out, out + "_ck", available_now=False, trigger_every="1 second"
    )
    try:
        q.processAllAvailable()
        assert q.isActive
        _land(raw, landing, 200, 400)
        q.processAllAvailable()
    finally:
        q.stop()
    clean = clean_flights(raw.where(F.col("row_idx") < 400))
    want = clean.groupBy(F.col("Reporting_Airline").alias("aerolinea")).agg(F.count(F.lit(1)).alias("total_vuelos"))
    _same(streams.read_carrier_counts(spark, out), want, ["aerolinea", "total_vuelos"])
