"""The incrementally kept warehouse against full builds."""

import os

import pytest
from pyspark.sql import functions as F

from skyfact.operators.cleaning import clean_flights
from skyfact.plans import refresh
from skyfact.plans.incremental import latest_by_key
from skyfact.sources.tables import flight_records
from tests.compare import assert_same_rows, duck
from tests.conftest import data_root


@pytest.fixture
def warehouse(scratch_dir):
    return os.path.join(scratch_dir, "warehouse")


def _operations(spark, target):
    return [tuple(r) for r in refresh.read_operations(spark, target).collect()]


def _flight(row_idx, src_file, airport, day, delay, **more):
    """A made-up flight record."""
    values = {"row_idx": row_idx, "src_file": src_file, "FlightDate": day, "Reporting_Airline": "XX", "Origin": "AAA", "Dest": "BBB"}
    values |= {"Flight_Number_Reporting_Airline": 1, "CRSDepTime": 900, "OriginAirportID": airport, "Cancelled": 0, "DepTime": 905.0}
    values |= dict.fromkeys(["TaxiOut", "TaxiIn", "CRSElapsedTime", "ActualElapsedTime", "DepDelayMinutes"], 5.0)
    values |= dict.fromkeys(["CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"], 0.0)
    return values | {"ArrTime": 1000.0, "ArrDelayMinutes": delay} | more


def test_a_correction_moves_a_flight_to_another_airport(spark, warehouse):
    schema = ", ".join(f"{k} {'string' if isinstance(v, str) else 'double' if isinstance(v, float) else 'int'}" for k, v in _flight(1, "a", 1, "d", 1.0, Lote="x").items())

    def deliver(*flights):
        return refresh.apply_deliveries(spark.createDataFrame([{"Lote": None} | f for f in flights], schema), warehouse)

    def days():
        return sorted((r.ID_Aeropuerto, str(r.ID_Tiempo), r.Vuelos_Atendidos, r.Retrasos_Promedio_Llegada) for r in refresh.read_operations(spark, warehouse).collect())

    first = _flight(1, "f1", 10, "2021-05-01", 7.0)
    deliver(first, _flight(2, "f1", 10, "2021-06-01", 8.0), _flight(3, "f1", 10, "no date", 8.0))
    assert days() == [(10, "2021-05-01", 1, 7.0), (10, "2021-06-01", 1, 8.0)]
    deliver(_flight(4, "f2", 11, "2021-05-01", 9.0, Lote="L2"))
    assert days() == [(10, "2021-06-01", 1, 8.0), (11, "2021-05-01", 1, 9.0)]
    deliver(_flight(5, "f0", 12, "2021-05-01", 1.0))
    assert days()[1] == (11, "2021-05-01", 1, 9.0)
    current = {r.row_idx: r.Lote for r in refresh.read_current_flights(spark, warehouse).collect()}
    assert current == {2: None, 3: None, 4: "L2"}
    refresh.withdraw_deliveries(spark, warehouse, ["f2", "f0"])
    assert days() == [(10, "2021-05-01", 1, 7.0), (10, "2021-06-01", 1, 8.0)]
    refresh.withdraw_deliveries(spark, warehouse, ["f1"])
    assert refresh.read_operations(spark, warehouse) is None


@pytest.mark.parametrize(("least", "moved"), [(500, 40), (5000, 4000)])
def test_only_sparse_months_are_brought_together(spark, warehouse, monkeypatch, least, moved):
    """Four made-up files of 1,000 flights, of which every hundredth is late."""
    file = (F.col("id") / 1000).cast("int")
    month = F.when(F.col("id") % 100 == 0, "2021-04").otherwise(F.concat(F.lit("2021-0"), file + 5))
    rows = spark.range(0, 4000, 1, 4).select("id", F.concat(F.lit("f"), file).alias("src_file"), month.alias(refresh.MONTH))
    shuffled, together = [], refresh._together
    monkeypatch.setattr(refresh, "_together", lambda part: shuffled.append(part.count()) or together(part))
    written = refresh._write_deliveries(rows, warehouse, least)
    assert shuffled == [moved]
    assert_same_rows([tuple(r) for r in written.collect()], [tuple(r) for r in rows.collect()])


def test_matches_reference_sql(spark, warehouse):
    refresh.apply_deliveries(flight_records(spark, f"{data_root()}/sf0.01"), warehouse)
    want = duck(f"{data_root()}/sf0.01").sql(refresh.REFRESHED_OPERATIONS_SQL)
    assert refresh.read_operations(spark, warehouse).columns == want.columns
    assert_same_rows(_operations(spark, warehouse), want.fetchall())
