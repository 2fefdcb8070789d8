"""Validation and cleaning of raw flight records.

A record is kept when its key columns are present and its duration and
delay measures are present and non-negative. NULL and NaN both count as
missing. The date is parsed afterwards, so a malformed but present date
keeps its row with a NULL date. Rules whose column is absent from the input
are skipped, so partial extracts clean too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfact.functions.expressions import FLIGHT_DATE_FORMAT, is_missing, parse_flight_date
from skyfact.schema import NON_NEGATIVE_COLUMNS, REQUIRED_COLUMNS

# Names a CSV reader gives to a blank leading index header.
INDEX_COLUMNS = ["Unnamed: 0", "_c0", ""]

MISSING_KEY = "missing_key"
BAD_MEASURE = "bad_measure"


def _all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def keys_present(df: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> Column:
    """True when every required column present in ``df`` has a value."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return _all([~is_missing(F.col(c), types[c]) for c in required if c in types])


def measures_valid(df: DataFrame, non_negative: list[str] = NON_NEGATIVE_COLUMNS) -> Column:
    """True when every listed measure present in ``df`` is present and >= 0."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return _all(
        [(~is_missing(F.col(c), types[c])) & (F.col(c) >= 0) for c in non_negative if c in types]
    )


def drop_index_columns(df: DataFrame) -> DataFrame:
    """Drop an unnamed leading index column, under any name readers give it."""
    return df.drop(*[c for c in INDEX_COLUMNS if c in df.columns])


def clean_flights(
    raw: DataFrame,
    required: list[str] = REQUIRED_COLUMNS,
    non_negative: list[str] = NON_NEGATIVE_COLUMNS,
    date_format: str = FLIGHT_DATE_FORMAT,
    delay_threshold: float = 15,
) -> DataFrame:
    """Cleaned flights: valid rows, parsed date, duration and delay flag.

    ``DuracionVuelo`` is ``ArrTime - DepTime`` on the raw HHMM numbers (not
    minutes; negative overnight). ``RetrasoImportante`` is 1 when the
    departure delay exceeds ``delay_threshold`` minutes. All other columns
    pass through unchanged, text neither trimmed nor case-folded. One narrow
    stage: scan, filter, project; no shuffle.
    """
    df = drop_index_columns(raw)
    df = df.where(keys_present(df, required) & measures_valid(df, non_negative))
    cols = set(df.columns)
    if "FlightDate" in cols and isinstance(df.schema["FlightDate"].dataType, T.StringType):
        df = df.withColumn("FlightDate", parse_flight_date("FlightDate", date_format))
    derived = {}
    if {"DepTime", "ArrTime"} <= cols:
        derived["DuracionVuelo"] = (F.col("ArrTime") - F.col("DepTime")).cast("double")
    if "DepDelayMinutes" in cols:
        derived["RetrasoImportante"] = F.when(F.col("DepDelayMinutes") > delay_threshold, 1).otherwise(0)
    return df.withColumns(derived) if derived else df


def reject_reason(
    df: DataFrame,
    required: list[str] = REQUIRED_COLUMNS,
    non_negative: list[str] = NON_NEGATIVE_COLUMNS,
) -> Column:
    """Rule a raw record fails, or NULL when cleaning keeps it."""
    return F.when(~keys_present(df, required), F.lit(MISSING_KEY)).when(
        ~measures_valid(df, non_negative), F.lit(BAD_MEASURE)
    )


def quarantine_rejected_flights(raw: DataFrame) -> DataFrame:
    """Every raw record cleaning drops, with the first rule it fails.

    Rejected rows plus cleaned rows are exactly the input rows.
    """
    df = drop_index_columns(raw)
    src = F.col("src_file") if "src_file" in df.columns else F.lit(None).cast("string")
    return (
        df.select("row_idx", src.alias("src_file"), reject_reason(df).alias("reject_reason"))
        .where(F.col("reject_reason").isNotNull())
    )


def _sql_valid_rows() -> str:
    keys = " AND ".join(
        f'"{c}" IS NOT NULL' + (f' AND NOT isnan("{c}")' if c in ("DepTime", "ArrTime") else "")
        for c in REQUIRED_COLUMNS
    )
    measures = " AND ".join(f'"{c}" >= 0 AND NOT isnan("{c}")' for c in NON_NEGATIVE_COLUMNS)
    return f"({keys}) AND ({measures})"


# Reference SQL (DuckDB): the cleaned rows of ``flight_records``.
CLEANED_ROWS_SQL = f"""
SELECT * REPLACE (
         CASE WHEN regexp_full_match(FlightDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                   AND strftime(try_strptime(FlightDate, '%Y-%m-%d'), '%Y-%m-%d') = FlightDate
              THEN CAST(try_strptime(FlightDate, '%Y-%m-%d') AS DATE) END AS FlightDate),
       ArrTime - DepTime AS DuracionVuelo,
       CAST(CASE WHEN DepDelayMinutes > 15 THEN 1 ELSE 0 END AS INTEGER) AS RetrasoImportante
FROM flight_records
WHERE {_sql_valid_rows()}
"""

# Reference SQL (DuckDB): raw records cleaning drops, with the failed rule.
QUARANTINE_SQL = f"""
SELECT row_idx, src_file,
       CASE WHEN NOT ({" AND ".join(
           f'"{c}" IS NOT NULL' + (f' AND NOT isnan("{c}")' if c in ("DepTime", "ArrTime") else "")
           for c in REQUIRED_COLUMNS)}) THEN 'missing_key' ELSE 'bad_measure' END AS reject_reason
FROM flight_records
WHERE NOT coalesce({_sql_valid_rows()}, false)
"""
