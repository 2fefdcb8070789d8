"""Repairs of raw flight records before cleaning.

A record often says the same thing twice: the day in its date text and in the
calendar columns, carriers and airports by code and by numeric id. Where one of
the two is missing or malformed, the other one restores it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfact.functions.expressions import parse_flight_date
from skyfact.operators.cleaning import CLEANED_ROWS_SQL


def repair_flight_records(raw: DataFrame, airports: DataFrame, carriers: DataFrame) -> DataFrame:
    """``raw`` with repaired values, and the names of the repaired columns in
    ``reparadas`` (NULL if none).

    A date that is missing or not a real day as yyyy-MM-dd becomes the day of
    the calendar columns. A carrier code that is missing or in no lookup becomes
    that of the carrier id, and a missing airport code that of the airport id.
    A value without a replacement stays as delivered.

    Lookups are reduced to one row per id and per code, so a repeated row there
    doubles no record.
    """
    by_id = carriers.groupBy(F.col("DOT_ID").alias("_dot")).agg(F.min("Code").alias("_carrier"))
    known = carriers.where(F.col("Code").isNotNull()).select(F.col("Code").alias("_known")).distinct()
    codes = airports.groupBy("AirportID").agg(F.min("Code").alias("code"))
    found = raw.join(by_id, F.col("DOT_ID_Reporting_Airline") == F.col("_dot"), "left").join(known, F.col("Reporting_Airline") == F.col("_known"), "left")
    for side in ("Origin", "Dest"):
        named = codes.select(F.col("AirportID").alias(f"_{side}ID"), F.col("code").alias(f"_{side}"))
        found = found.join(named, F.col(f"{side}AirportID") == F.col(f"_{side}ID"), "left")
    day = F.format_string("%04d-%02d-%02d", "Year", "Month", "DayofMonth")
    repairs = {
        "FlightDate": F.when(parse_flight_date("FlightDate").isNull() & parse_flight_date(day).isNotNull(), day),
        "Reporting_Airline": F.when(F.col("_known").isNull(), F.col("_carrier")),
        "Origin": F.when(F.col("Origin").isNull(), F.col("_Origin")),
        "Dest": F.when(F.col("Dest").isNull(), F.col("_Dest")),
    }
    names = F.concat_ws(",", *[F.when(value.isNotNull(), F.lit(name)) for name, value in repairs.items()])
    columns = [F.coalesce(repairs[c], F.col(c)).alias(c) if c in repairs else F.col(f"`{c}`") for c in raw.columns]
    return found.select(*columns, F.when(names != "", names).alias("reparadas"))


_REAL_DAY = "CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({0}, '%Y-%m-%d') END"
_GIVEN_DAY = "printf('%04d-%02d-%02d', Year, Month, DayofMonth)"

# Reference SQL (DuckDB): repaired and cleaned records.
REPAIRED_FLIGHTS_SQL = CLEANED_ROWS_SQL.replace("FROM flight_records", f"""FROM (
  WITH r AS (SELECT *,
      CASE WHEN {_REAL_DAY.format("FlightDate")} IS NULL AND {_REAL_DAY.format(_GIVEN_DAY)} IS NOT NULL THEN {_GIVEN_DAY} END AS n1,
      CASE WHEN NOT coalesce(Reporting_Airline IN (SELECT Code FROM carrier_lookup WHERE Code IS NOT NULL), false)
           THEN (SELECT min(Code) FROM carrier_lookup WHERE DOT_ID = DOT_ID_Reporting_Airline) END AS n2,
      CASE WHEN Origin IS NULL THEN (SELECT min(Code) FROM airport_lookup WHERE AirportID = OriginAirportID) END AS n3,
      CASE WHEN Dest IS NULL THEN (SELECT min(Code) FROM airport_lookup WHERE AirportID = DestAirportID) END AS n4
    FROM flight_records)
  SELECT * EXCLUDE (n1, n2, n3, n4) REPLACE (coalesce(n1, FlightDate) AS FlightDate, coalesce(n2, Reporting_Airline) AS Reporting_Airline,
           coalesce(n3, Origin) AS Origin, coalesce(n4, Dest) AS Dest),
         nullif(concat_ws(',', CASE WHEN n1 IS NOT NULL THEN 'FlightDate' END, CASE WHEN n2 IS NOT NULL THEN 'Reporting_Airline' END,
           CASE WHEN n3 IS NOT NULL THEN 'Origin' END, CASE WHEN n4 IS NOT NULL THEN 'Dest' END), '') AS reparadas
  FROM r)""").replace("SELECT * REPLACE (\n", "SELECT * EXCLUDE (reparadas) REPLACE (\n", 1).replace("AS RetrasoImportante\n", "AS RetrasoImportante, reparadas\n", 1)
