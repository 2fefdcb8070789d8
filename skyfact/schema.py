"""Column names and types of the raw and cleaned flight tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw on-time record as delivered: (column, Spark type), in delivery order.
RAW_FLIGHT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("row_idx", T.LongType()),
    ("src_file", T.StringType()),
    ("Year", T.IntegerType()),
    ("Quarter", T.IntegerType()),
    ("Month", T.IntegerType()),
    ("DayofMonth", T.IntegerType()),
    ("DayOfWeek", T.IntegerType()),
    ("FlightDate", T.StringType()),
    ("Reporting_Airline", T.StringType()),
    ("DOT_ID_Reporting_Airline", T.IntegerType()),
    ("Tail_Number", T.StringType()),
    ("Flight_Number_Reporting_Airline", T.IntegerType()),
    ("OriginAirportID", T.IntegerType()),
    ("Origin", T.StringType()),
    ("OriginCityName", T.StringType()),
    ("OriginState", T.StringType()),
    ("OriginWac", T.IntegerType()),
    ("DestAirportID", T.IntegerType()),
    ("Dest", T.StringType()),
    ("DestCityName", T.StringType()),
    ("DestState", T.StringType()),
    ("DestWac", T.IntegerType()),
    ("CRSDepTime", T.IntegerType()),
    ("DepTime", T.DoubleType()),
    ("DepDelayMinutes", T.DoubleType()),
    ("TaxiOut", T.DoubleType()),
    ("TaxiIn", T.DoubleType()),
    ("CRSArrTime", T.IntegerType()),
    ("ArrTime", T.DoubleType()),
    ("ArrDelayMinutes", T.DoubleType()),
    ("Cancelled", T.IntegerType()),
    ("CancellationCode", T.StringType()),
    ("Diverted", T.IntegerType()),
    ("CRSElapsedTime", T.DoubleType()),
    ("ActualElapsedTime", T.DoubleType()),
    ("Distance", T.DoubleType()),
    ("CarrierDelay", T.DoubleType()),
    ("WeatherDelay", T.DoubleType()),
    ("NASDelay", T.DoubleType()),
    ("SecurityDelay", T.DoubleType()),
    ("LateAircraftDelay", T.DoubleType()),
    ("Div1AirportID", T.IntegerType()),
    ("Div1Airport", T.StringType()),
]

RAW_FLIGHT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FLIGHT_COLUMNS])
RAW_FLIGHT_NAMES = [n for n, _ in RAW_FLIGHT_COLUMNS]

# A record missing any of these is dropped by cleaning.
REQUIRED_COLUMNS = ["FlightDate", "DepTime", "ArrTime", "Origin", "Dest", "Reporting_Airline"]

# A record whose value here is missing or negative is dropped by cleaning.
NON_NEGATIVE_COLUMNS = [
    "DepDelayMinutes",
    "ArrDelayMinutes",
    "TaxiOut",
    "TaxiIn",
    "CRSElapsedTime",
    "ActualElapsedTime",
]

# The five delay causes, in warehouse order.
CAUSE_COLUMNS = ["CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"]

# Columns cleaning adds.
DERIVED_COLUMNS: list[tuple[str, T.DataType]] = [
    ("DuracionVuelo", T.DoubleType()),
    ("RetrasoImportante", T.IntegerType()),
]

CLEAN_FLIGHT_COLUMNS: list[tuple[str, T.DataType]] = [
    (n, T.DateType() if n == "FlightDate" else t) for n, t in RAW_FLIGHT_COLUMNS
] + DERIVED_COLUMNS

CLEAN_FLIGHT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CLEAN_FLIGHT_COLUMNS])
CLEAN_FLIGHT_NAMES = [n for n, _ in CLEAN_FLIGHT_COLUMNS]

# Natural key of a scheduled flight; not guaranteed unique in deliveries.
NATURAL_FLIGHT_KEY = [
    "FlightDate",
    "Reporting_Airline",
    "Flight_Number_Reporting_Airline",
    "Origin",
    "Dest",
    "CRSDepTime",
]


def known_first(flights: DataFrame, names: list[str] = CLEAN_FLIGHT_NAMES) -> DataFrame:
    """``flights`` with the columns of ``names`` that it has first, in that
    order, followed by any others."""
    present = [c for c in names if c in flights.columns]
    return flights.select(*[F.col(f"`{c}`") for c in [*present, *[c for c in flights.columns if c not in present]]])
