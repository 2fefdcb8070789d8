"""Reports over a few made-up records with results worked out by hand."""

import datetime
import os

from skyfact.operators import model, network, quality, reports, star
from skyfact.operators.cleaning import clean_flights
from skyfact.schema import RAW_FLIGHT_SCHEMA
from skyfact.streaming import flights as streams

D = datetime.date


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_carrier_code_history(spark):
    """Code XX passes from carrier 1 to carrier 2 on 1 July; one flight still
    reports the old carrier, and YY is in no lookup."""
    flights = [("XX", D(2020, 6, 30), 1), ("XX", D(2020, 7, 1), 2), ("XX", D(2020, 7, 1), 1), ("XX", D(2021, 1, 1), 2), ("YY", D(2021, 1, 1), 3), ("XX", None, 2)]
    clean = spark.createDataFrame(flights, "Reporting_Airline string, FlightDate date, DOT_ID_Reporting_Airline int")
    carriers = [(1, "XX", D(2019, 1, 1), D(2020, 6, 30)), (2, "XX", D(2020, 7, 1), None), (9, "ZZ", D(2019, 1, 1), None)]
    lookup = spark.createDataFrame(carriers, "DOT_ID long, Code string, valid_from date, valid_to date")
    assert rows(star.carrier_code_history(clean, lookup)) == [(1, "XX", 1, 0), (2, "XX", 3, 1)]


def test_duplicate_flight_keys(spark):
    """A flight delivered three times in two files with one correction, an
    exact repeat without a carrier, and a flight delivered once."""
    nan = float("nan")
    records = [
        (1, "f1", "2021-05-01", "XX", 7, "A", "B", 900, 5.0), (2, "f1", "2021-05-01", "XX", 7, "A", "B", 900, 5.0),
        (3, "f2", "2021-05-01", "XX", 7, "A", "B", 900, 6.0), (4, "f1", "2021-05-01", None, 7, "A", "B", 900, nan),
        (5, "f1", "2021-05-01", None, 7, "A", "B", 900, nan), (6, "f1", "2021-05-01 ", "XX", 7, "A", "B", 900, 5.0),
    ]
    raw = spark.createDataFrame(
        records, "row_idx long, src_file string, FlightDate string, Reporting_Airline string, "
        "Flight_Number_Reporting_Airline int, Origin string, Dest string, CRSDepTime int, ArrDelayMinutes double"
    )
    assert [r[1:2] + r[6:] for r in rows(quality.duplicate_flight_keys(raw))] == [("XX", 3, 2, 2), (None, 2, 1, 1)]


def test_flights_by_state(spark):
    """Airport 1 is spelt in two ways within one state; airport 3 has none."""
    flights = [(1, "A", "Springfield", "IL", 20.0), (1, "A", "Springfeld", "IL", 0.0), (2, "B", "Boston", "MA", 16.0), (3, "C", "Nowhere", None, 15.0)]
    clean = spark.createDataFrame([(*f, 1) for f in flights], "OriginAirportID int, Origin string, OriginCityName string, OriginState string, DepDelayMinutes double, OriginWac int")
    assert rows(star.flights_by_state_star(clean)) == [("IL", 2, 1), ("MA", 1, 1), (None, 1, 0)]


def test_delivery_file_report(spark):
    """Records without a destination or with a negative taxi time are rejected;
    a date in another layout is malformed; one record comes a month late."""
    records = [
        ("ontime_2021_05.csv", "2021-05-01", 2021, 5, "B", 1.0), ("ontime_2021_05.csv", "2021-04-30", 2021, 4, "B", 1.0),
        ("ontime_2021_05.csv", "05/02/2021", 2021, 5, None, 1.0), ("ontime_2021_06.csv", "2021-06-01", 2021, 6, "B", -1.0),
    ]
    raw = spark.createDataFrame(records, "src_file string, FlightDate string, Year int, Month int, Dest string, TaxiOut double")
    assert rows(quality.delivery_file_report(raw)) == [("ontime_2021_05.csv", 3, 1, 1, 1), ("ontime_2021_06.csv", 1, 1, 0, 0)]


def test_operations_cube(spark):
    """Three flights, one from an airport without a state."""
    flights = [(D(2020, 1, 1), "XX", "TX", 0, 16.0, 10.0), (D(2020, 2, 1), "XX", None, 1, 0.0, 20.0), (D(2021, 1, 1), "YY", "TX", 0, 5.0, 0.0), (None, "YY", "TX", 0, 99.0, 99.0)]
    clean = spark.createDataFrame(flights, "FlightDate date, Reporting_Airline string, OriginState string, Cancelled int, DepDelayMinutes double, ArrDelayMinutes double")
    got = {r[:4]: r[4:] for r in rows(reports.operations_cube(clean))}
    assert len(got) == 1 + 2 + 2 + 2 + 2 + 3 + 3 + 3
    assert got["total", None, None, None] == (3, 1, 1, 7.0, 10.0)
    assert got["estado", None, None, None] == (1, 1, 0, 0.0, 20.0)
    assert got["anio,aerolinea", 2020, "XX", None] == (2, 1, 1, 8.0, 15.0)
    assert got["aerolinea,estado", None, "XX", "TX"] == (1, 0, 1, 16.0, 10.0)


def test_carrier_delay_like_for_like(spark):
    """YY flies only at the late hour, where both carriers are equally late."""
    flights = [("XX", 1, 905, 0.0), ("XX", 1, 1700, 30.0), ("YY", 1, 1759, 30.0), ("YY", 2, 900, 0.0), ("YY", 1, None, 99.0)]
    clean = spark.createDataFrame(flights, "Reporting_Airline string, OriginAirportID int, CRSDepTime int, DepDelayMinutes double")
    assert rows(reports.carrier_delay_like_for_like(clean)) == [("XX", 2, 15.0, 15.0, 1.0), ("YY", 2, 15.0, 15.0, 1.0)]


def test_rebook_cancelled_flights(spark):
    """The next flight that really flew, over midnight, of two at one time the
    first record; none at the same minute, on another route or without a date."""
    flights = [
        (1, "2021-01-31", 2300, 1, 0, 9, "XX"), (2, "2021-01-31", 2300, 0, 0, 9, "XX"), (3, "2021-01-31", 2330, 0, 1, 9, "XX"),
        (5, "2021-02-01", 15, 0, 0, 9, "YY"), (4, "2021-02-01", 15, 0, 0, 9, None), (6, "2021-01-31", 2310, 0, 0, 8, "XX"),
        (7, "2021-02-02", 15, 1, 0, 9, "XX"), (8, "someday", 15, 1, 0, 9, "XX"), (9, "2021-01-31", None, 1, 0, 9, "XX"),
    ]
    names = "row_idx long, FlightDate string, CRSDepTime int, Cancelled int, Diverted int, DestAirportID int, Reporting_Airline string"
    raw = spark.createDataFrame(flights, names).selectExpr("*", "1 AS OriginAirportID")
    nothing = (None, None, None)
    assert rows(reports.rebook_cancelled_flights(raw)) == [(1, 4, None, 75), (7, *nothing), (8, *nothing), (9, *nothing)]


def test_no_flights(spark):
    none = clean_flights(spark.createDataFrame([], RAW_FLIGHT_SCHEMA))
    assert network.airport_hub_scores(none).count() == model.delay_flag_model(none).count() == 0
    assert network.airport_hub_scores(none).columns == ["aeropuerto", "puntaje"]


def test_a_stream_keeps_columns_that_are_added_later(spark, scratch_dir):
    raw = spark.createDataFrame([{"row_idx": 1, "Lote": "L1"}], "row_idx long, Lote string")
    source, target = f"{scratch_dir}/in", f"{scratch_dir}/out"
    needed = {"FlightDate": "2021-01-01", "Origin": "A", "Dest": "B", "Reporting_Airline": "XX"}
    measures = ["DepTime", "ArrTime", "DepDelayMinutes", "ArrDelayMinutes", "TaxiOut", "TaxiIn", "CRSElapsedTime", "ActualElapsedTime"]
    schema = RAW_FLIGHT_SCHEMA
    for i, lote in enumerate([None, "L2"]):
        if lote:
            schema = type(schema)([*schema.fields, raw.schema["Lote"]])
        flight = dict.fromkeys(schema.names) | needed | dict.fromkeys(measures, 1.0) | {"row_idx": i} | ({"Lote": lote} if lote else {})
        spark.createDataFrame([flight], schema).write.mode("append").parquet(source)
        streams.stream_clean_flights(spark, source, target, f"{scratch_dir}/checkpoint", schema=schema)
    assert rows(streams.read_stream_output(spark, target).select("row_idx", "Lote")) == [(0, None), (1, "L2")]
