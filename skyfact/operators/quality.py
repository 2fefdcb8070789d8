"""Data-quality checks on raw flight records as delivered.

Each check is one scan plus, where it groups, one aggregation with a
map-side combine, so a hot key (a hub route, a repeated record) is reduced
before it is shuffled. Checks read the raw table, not the cleaned one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfact.functions.expressions import (
    is_missing,
    iso_weekday,
    month_index_from_file,
    parse_flight_date,
    valid_hhmm,
)
from skyfact.operators.cleaning import CLEANED_ROWS_SQL as _CLEAN
from skyfact.operators.cleaning import reject_reason
from skyfact.operators.keys import ROWS_PER_TASK, number_within_groups, split_repeated
from skyfact.schema import CAUSE_COLUMNS, NATURAL_FLIGHT_KEY, RAW_FLIGHT_COLUMNS, RAW_FLIGHT_NAMES


def _rows():
    """Row count of a group."""
    return F.count(F.lit(1))


def drop_exact_repeats(raw: DataFrame, order_col: str = "row_idx") -> DataFrame:
    """Keep one record per group of records equal in every column but
    ``order_col`` (NULL equals NULL, NaN equals NaN): the one with the
    smallest ``order_col``. Only records that may have repeats are grouped.
    Their group key is every other column and the only aggregate is ``min``,
    so a group of a million copies is reduced map-side to one row per task
    before the shuffle."""
    others = [c for c in raw.columns if c != order_col]
    single, repeated = split_repeated(raw, others)
    return single.union(repeated.groupBy(*others).agg(F.min(order_col).alias(order_col)).select(*raw.columns))


def unknown_reference_codes(raw: DataFrame, airports: DataFrame, carriers: DataFrame) -> DataFrame:
    """Airport and carrier ids in raw records that the lookups lack, with
    record counts. Ids are counted first (one row per distinct id), then
    anti-joined with the lookups."""
    fields = [
        ("OriginAirportID", "airport"),
        ("DestAirportID", "airport"),
        ("Div1AirportID", "airport"),
        ("DOT_ID_Reporting_Airline", "carrier"),
    ]
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("campo"), F.lit(kind).alias("kind"), F.col(c).cast("long").alias("valor"))
            for c, kind in fields
        ]
    )
    counts = (
        raw.select(F.inline(pairs))
        .where(F.col("valor").isNotNull())
        .groupBy("campo", "kind", "valor")
        .agg(_rows().alias("registros"))
    )
    known = airports.select(F.lit("airport").alias("kind"), F.col("AirportID").cast("long").alias("valor")).union(
        carriers.select(F.lit("carrier").alias("kind"), F.col("DOT_ID").cast("long").alias("valor"))
    )
    return counts.join(known, ["kind", "valor"], "left_anti").select("campo", "valor", "registros")


def route_distance_conflicts(raw: DataFrame) -> DataFrame:
    """Directed routes whose raw records disagree on the route distance."""
    per_distance = (
        raw.where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull() & F.col("Distance").isNotNull())
        .groupBy("Origin", "Dest", "Distance")
        .agg(_rows().alias("_n"))
    )
    return (
        per_distance.groupBy(F.col("Origin").alias("origen"), F.col("Dest").alias("destino"))
        .agg(
            _rows().alias("distancias"),
            F.min("Distance").alias("distancia_min"),
            F.max("Distance").alias("distancia_max"),
            F.sum("_n").alias("registros"),
        )
        .where(F.col("distancias") > 1)
    )


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def duplicate_flight_keys(raw: DataFrame) -> DataFrame:
    """Natural flight keys (date text as delivered) held by two or more
    records, with the number of records, delivery files and distinct
    versions (contents other than row index and file; NULL equals NULL,
    NaN equals NaN).

    Versions and files are each counted in two steps (by key and value, then
    per key), which combine map-side, so even one key holding a third of all
    records never gathers its records, files or versions in one place. Keys
    with a single record are left out before any record is shuffled.
    """
    key = NATURAL_FLIGHT_KEY
    _, repeated = split_repeated(raw, key)

    def per_key(values: list[str], name: str) -> DataFrame:
        distinct = repeated.groupBy(*key, *[c for c in values if c not in key]).agg(_rows().alias("_n"))
        return distinct.groupBy(*key).agg(F.sum("_n").alias("registros"), _rows().alias(name)).where("registros > 1")

    versions = per_key([c for c in raw.columns if c not in ("row_idx", "src_file")], "versiones")
    files = per_key(["src_file"], "archivos")
    return versions.join(files, _null_safe_on(versions, files, key)).select(
        *[versions[c] for c in key], versions["registros"], "archivos", "versiones"
    )


def flight_correction_log(raw: DataFrame, hot_rows: int = ROWS_PER_TASK) -> DataFrame:
    """What each later delivery changed in a flight delivered before: one row
    per column, with its old and new value as number or text.

    The records of a natural key (date text as delivered) are its versions, in
    the order of file name and row index; each is compared with the one before
    it. NULL equals NULL and NaN equals NaN, so exact repeats give no rows.
    Applied in order to the first version, the changes give the last one.

    One shuffle brings the versions of a key together. Those of a key with more
    than ``hot_rows`` records are numbered in slices and joined to the version
    before, so no task holds them all.
    """
    key, kept = NATURAL_FLIGHT_KEY, ["row_idx", "src_file"]
    ordinary, big = number_within_groups(raw, "_version", key, ["src_file", "row_idx"], hot_rows)
    record = F.struct(*[F.col(f"`{c}`") for c in raw.columns if c not in ("src_file", *key)])
    in_order = Window.partitionBy(*key).orderBy("_version")
    ordinary = ordinary.select(*kept, record.alias("_now"), F.lag(record).over(in_order).alias("_before")).where("_before IS NOT NULL")
    before = big.select(*[F.col(c).alias(f"_{c}") for c in key], (F.col("_version") + 1).alias("_next"), record.alias("_before"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key], F.col("_version") == F.col("_next"))
    pairs = ordinary.union(big.join(before, same).select(*kept, record.alias("_now"), "_before"))
    changes = []
    for f in raw.schema.fields:
        if f.name in (*kept, *key):
            continue
        old, new = (F.col(side).getField(f.name) for side in ("_before", "_now"))
        numbers, texts = (old, new), (F.lit(None), F.lit(None))
        if isinstance(f.dataType, T.StringType):
            numbers, texts = texts, numbers
        values = [*[v.cast("double") for v in numbers], *[v.cast("string") for v in texts]]
        names = ["numero_anterior", "numero_nuevo", "texto_anterior", "texto_nuevo"]
        change = F.struct(F.lit(f.name).alias("columna"), *[v.alias(n) for v, n in zip(values, names)])
        changes.append(F.when(~old.eqNullSafe(new), change))
    return pairs.select(*kept, F.col("_before.row_idx").alias("row_idx_anterior"), F.inline(F.array_compact(F.array(*changes)))).select(
        "row_idx", "columna", "src_file", "row_idx_anterior", "numero_anterior", "numero_nuevo", "texto_anterior", "texto_nuevo"
    )


def malformed_date(text: Column | str) -> Column:
    """True for a present date text that is not exactly yyyy-MM-dd naming a real day."""
    t = F.col(text) if isinstance(text, str) else text
    return t.isNotNull() & parse_flight_date(t).isNull()


def delivery_file_report(raw: DataFrame) -> DataFrame:
    """Per delivery file: records, records cleaning rejects, malformed dates
    and records delivered after their flight month."""
    file_month = month_index_from_file("src_file")
    return raw.groupBy("src_file").agg(
        _rows().alias("registros"),
        F.count_if(reject_reason(raw).isNotNull()).alias("rechazados"),
        F.count_if(malformed_date("FlightDate")).alias("fechas_invalidas"),
        F.count_if(F.col("Year") * 12 + F.col("Month") < file_month).alias("tardios"),
    )


def null_profile_by_column(raw: DataFrame) -> DataFrame:
    """NULL and NaN counts of every column in one scan, one output row per
    column (NaN is 0 for non-floating columns)."""
    aggs = [_rows().alias("__rows")]
    for f in raw.schema.fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n__{f.name}"))
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(f.name)).alias(f"x__{f.name}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"x__{f.name}"))
    one = raw.agg(*aggs)
    per_column = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("columna"),
                F.col(f"n__{f.name}").alias("nulos"),
                F.col(f"x__{f.name}").alias("nan"),
                F.col("__rows").alias("registros"),
            )
            for f in raw.schema.fields
        ]
    )
    return one.select(F.inline(per_column))


def bad_date_values(raw: DataFrame) -> DataFrame:
    """Distinct FlightDate texts that do not parse as a calendar date."""
    return (
        raw.where(malformed_date("FlightDate"))
        .groupBy(F.col("FlightDate").alias("valor"))
        .agg(_rows().alias("registros"))
    )


CLOCK_COLUMNS = [("CRSDepTime", False), ("CRSArrTime", False), ("DepTime", True), ("ArrTime", True)]


def clock_value_anomalies(raw: DataFrame) -> DataFrame:
    """Clock fields that are not valid HHMM times (2400 allowed only for
    actual times; NaN invalid), counted per column and value."""
    checks = F.array(
        *[
            F.struct(
                F.lit(c).alias("columna"),
                F.col(c).cast("double").alias("valor"),
                valid_hhmm(c, allow_2400).alias("ok"),
            )
            for c, allow_2400 in CLOCK_COLUMNS
        ]
    )
    return (
        raw.select(F.inline(checks))
        .where(F.col("valor").isNotNull() & ~F.col("ok"))
        .groupBy("columna", "valor")
        .agg(_rows().alias("registros"))
    )


def calendar_column_consistency(raw: DataFrame) -> DataFrame:
    """Records whose calendar columns disagree with (or are missing next
    to) their parsed FlightDate, naming the columns that differ."""
    d = parse_flight_date("FlightDate")
    parts = [
        ("Year", F.year(d)),
        ("Quarter", F.quarter(d)),
        ("Month", F.month(d)),
        ("DayofMonth", F.dayofmonth(d)),
        ("DayOfWeek", iso_weekday(d)),
    ]
    differs = [F.when(~F.col(c).eqNullSafe(p), F.lit(c)) for c, p in parts]
    return (
        raw.where(d.isNotNull())
        .select("row_idx", "FlightDate", F.concat_ws(",", *differs).alias("campos"))
        .where(F.col("campos") != "")
    )


def cause_sum_check(raw: DataFrame) -> DataFrame:
    """Records with all five cause minutes whose arrival delay is missing or
    differs from their sum."""
    present = reduce(lambda a, b: a & b, [~is_missing(c) for c in CAUSE_COLUMNS])
    total = reduce(lambda a, b: a + b, [F.col(c) for c in CAUSE_COLUMNS])
    arr = F.col("ArrDelayMinutes")
    return raw.where(present).select(
        "row_idx", "src_file", total.alias("suma_causas"), arr.alias("ArrDelayMinutes")
    ).where(is_missing("ArrDelayMinutes") | (F.col("ArrDelayMinutes") != F.col("suma_causas")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DATE_OK = (
    "(regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND strftime(try_strptime(FlightDate, '%Y-%m-%d'), '%Y-%m-%d') = FlightDate)"
)

DROP_EXACT_REPEATS_SQL = f"""
SELECT * FROM flight_records
QUALIFY row_number() OVER (
  PARTITION BY {", ".join(f'"{c}"' for c in RAW_FLIGHT_NAMES if c != "row_idx")} ORDER BY row_idx) = 1"""

UNKNOWN_REFERENCE_CODES_SQL = """
WITH v AS (
  SELECT 'OriginAirportID' AS campo, CAST(OriginAirportID AS BIGINT) AS valor FROM flight_records
  UNION ALL SELECT 'DestAirportID', CAST(DestAirportID AS BIGINT) FROM flight_records
  UNION ALL SELECT 'Div1AirportID', CAST(Div1AirportID AS BIGINT) FROM flight_records
  UNION ALL SELECT 'DOT_ID_Reporting_Airline', CAST(DOT_ID_Reporting_Airline AS BIGINT) FROM flight_records)
SELECT campo, valor, count(*) AS registros FROM v
WHERE valor IS NOT NULL AND CASE WHEN campo = 'DOT_ID_Reporting_Airline'
      THEN valor NOT IN (SELECT DOT_ID FROM carrier_lookup) ELSE valor NOT IN (SELECT AirportID FROM airport_lookup) END
GROUP BY 1, 2"""

ROUTE_DISTANCE_CONFLICTS_SQL = """
SELECT Origin AS origen, Dest AS destino, count(DISTINCT Distance) AS distancias, min(Distance) AS distancia_min,
       max(Distance) AS distancia_max, count(*) AS registros
FROM flight_records WHERE Origin IS NOT NULL AND Dest IS NOT NULL AND Distance IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT Distance) > 1"""

DUPLICATE_FLIGHT_KEYS_SQL = """
WITH r AS (
  SELECT *, count(*) OVER (PARTITION BY FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, Origin, Dest,
                                        CRSDepTime) AS k
  FROM flight_records),
v AS (SELECT DISTINCT COLUMNS(* EXCLUDE (row_idx, src_file, k)) FROM r WHERE k >= 2)
SELECT r.FlightDate, r.Reporting_Airline, r.Flight_Number_Reporting_Airline, r.Origin, r.Dest, r.CRSDepTime,
       count(*) AS registros, count(DISTINCT src_file) AS archivos,
       (SELECT count(*) FROM v WHERE v.FlightDate IS NOT DISTINCT FROM r.FlightDate
          AND v.Reporting_Airline IS NOT DISTINCT FROM r.Reporting_Airline
          AND v.Flight_Number_Reporting_Airline IS NOT DISTINCT FROM r.Flight_Number_Reporting_Airline
          AND v.Origin IS NOT DISTINCT FROM r.Origin AND v.Dest IS NOT DISTINCT FROM r.Dest
          AND v.CRSDepTime IS NOT DISTINCT FROM r.CRSDepTime) AS versiones
FROM r WHERE k >= 2 GROUP BY 1, 2, 3, 4, 5, 6"""

DELIVERY_FILE_REPORT_SQL = f"""
WITH c AS (SELECT row_idx FROM ({_CLEAN}))
SELECT src_file, count(*) AS registros,
       CAST(count_if(row_idx NOT IN (SELECT row_idx FROM c)) AS BIGINT) AS rechazados,
       CAST(count_if(FlightDate IS NOT NULL AND NOT coalesce({_DATE_OK}, false)) AS BIGINT) AS fechas_invalidas,
       CAST(count_if(Year * 12 + Month < CAST(regexp_extract(src_file, 'ontime_([0-9]{{4}})_([0-9]{{2}})', 1) AS INT) * 12
                     + CAST(regexp_extract(src_file, 'ontime_([0-9]{{4}})_([0-9]{{2}})', 2) AS INT)) AS BIGINT) AS tardios
FROM flight_records GROUP BY 1"""

BAD_DATE_VALUES_SQL = f"""
SELECT FlightDate AS valor, count(*) AS registros FROM flight_records
WHERE FlightDate IS NOT NULL AND NOT coalesce({_DATE_OK}, false) GROUP BY 1"""

NULL_PROFILE_BY_COLUMN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS columna, count(*) FILTER (WHERE \"{n}\" IS NULL) AS nulos, "
    + (f"count(*) FILTER (WHERE isnan(\"{n}\"))" if isinstance(t, (T.DoubleType, T.FloatType)) else "CAST(0 AS BIGINT)")
    + " AS nan, count(*) AS registros FROM flight_records"
    for n, t in RAW_FLIGHT_COLUMNS
)

CLOCK_VALUE_ANOMALIES_SQL = """
WITH v AS (
  SELECT 'CRSDepTime' AS columna, CAST(CRSDepTime AS DOUBLE) AS valor, false AS a FROM flight_records
  UNION ALL SELECT 'CRSArrTime', CAST(CRSArrTime AS DOUBLE), false FROM flight_records
  UNION ALL SELECT 'DepTime', DepTime, true FROM flight_records
  UNION ALL SELECT 'ArrTime', ArrTime, true FROM flight_records)
SELECT columna, valor, count(*) AS registros FROM v
WHERE valor IS NOT NULL AND NOT (
  (NOT isnan(valor) AND floor(valor) = valor AND valor >= 0 AND valor <= 2359 AND (valor % 100) < 60)
  OR (a AND valor = 2400))
GROUP BY 1, 2"""

CALENDAR_COLUMN_CONSISTENCY_SQL = f"""
WITH d AS (SELECT *, CAST(try_strptime(FlightDate, '%Y-%m-%d') AS DATE) AS pd FROM flight_records
           WHERE coalesce({_DATE_OK}, false)),
c AS (SELECT row_idx, FlightDate, concat_ws(',',
        CASE WHEN Year IS DISTINCT FROM year(pd) THEN 'Year' END,
        CASE WHEN Quarter IS DISTINCT FROM quarter(pd) THEN 'Quarter' END,
        CASE WHEN Month IS DISTINCT FROM month(pd) THEN 'Month' END,
        CASE WHEN DayofMonth IS DISTINCT FROM day(pd) THEN 'DayofMonth' END,
        CASE WHEN DayOfWeek IS DISTINCT FROM isodow(pd) THEN 'DayOfWeek' END) AS campos FROM d)
SELECT * FROM c WHERE campos <> ''"""

CAUSE_SUM_CHECK_SQL = """
WITH c AS (
  SELECT row_idx, src_file, CarrierDelay + WeatherDelay + NASDelay + SecurityDelay + LateAircraftDelay AS suma_causas,
         ArrDelayMinutes
  FROM flight_records
  WHERE CarrierDelay IS NOT NULL AND NOT isnan(CarrierDelay) AND WeatherDelay IS NOT NULL AND NOT isnan(WeatherDelay)
    AND NASDelay IS NOT NULL AND NOT isnan(NASDelay) AND SecurityDelay IS NOT NULL AND NOT isnan(SecurityDelay)
    AND LateAircraftDelay IS NOT NULL AND NOT isnan(LateAircraftDelay))
SELECT * FROM c WHERE ArrDelayMinutes IS NULL OR isnan(ArrDelayMinutes) OR ArrDelayMinutes <> suma_causas"""

_CHANGE_SQL = """SELECT row_idx, '{0}' AS columna, src_file, before.row_idx AS row_idx_anterior,
       {1} AS numero_anterior, {2} AS numero_nuevo, {3} AS texto_anterior, {4} AS texto_nuevo
FROM v WHERE before IS NOT NULL AND before."{0}" IS DISTINCT FROM now."{0}\""""


def _change_sql(name: str, text: bool) -> str:
    values, missing = (f'before."{name}"', f'now."{name}"'), ("NULL", "NULL")
    numbers, texts = (missing, values) if text else (values, missing)
    return _CHANGE_SQL.format(name, *[f"CAST({v} AS DOUBLE)" for v in numbers], *[f"CAST({v} AS VARCHAR)" for v in texts])


FLIGHT_CORRECTION_LOG_SQL = f"""WITH v AS (
  SELECT row_idx, src_file, t AS now, lag(t) OVER (PARTITION BY {", ".join(NATURAL_FLIGHT_KEY)} ORDER BY src_file, row_idx) AS before
  FROM flight_records AS t)
""" + "\nUNION ALL\n".join(
    _change_sql(n, isinstance(t, T.StringType)) for n, t in RAW_FLIGHT_COLUMNS if n not in ("row_idx", "src_file", *NATURAL_FLIGHT_KEY)
)
