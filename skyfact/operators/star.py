"""Reports over the star schema: facts joined to dimensions on the keys
that really match (dates, natural airport ids, DOT ids).

Facts are pre-aggregated to the join key before joining, so the join moves
one row per key instead of one row per flight, and the dimension side is a
small table that Spark broadcasts when its measured size allows.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfact.functions.expressions import round_ratio
from skyfact.functions.expressions import sql_round_ratio as _r
from skyfact.operators.cleaning import CLEANED_ROWS_SQL as _CLEAN
from skyfact.operators.dimensions import (
    AIRPORT_MEMBER_RENAMES,
    airport_members,
    carrier_pairs,
    delay_rows,
    dim_tiempo,
    diversion_rows,
)
from skyfact.operators.facts import airport_day_measures
from skyfact.operators.keys import number_members, number_rows
from skyfact.operators.reports import with_share_of_total


def _rows():
    """Row count of a group."""
    return F.count(F.lit(1))


def season_delays(clean: DataFrame, delay_threshold: float = 15) -> DataFrame:
    """Flights and significant departure delays per season: flight facts
    joined to the calendar dimension on the date. Facts without a date
    match nothing."""
    per_day = (
        clean.where(F.col("FlightDate").isNotNull())
        .groupBy(F.col("FlightDate").alias("ID_Tiempo"))
        .agg(_rows().alias("_n"), F.count_if(F.col("DepDelayMinutes") > delay_threshold).alias("_late"))
    )
    cal = dim_tiempo(clean).where(F.col("ID_Tiempo").isNotNull())
    return (
        per_day.join(cal, "ID_Tiempo")
        .groupBy(F.col("Estación").alias("estacion"))
        .agg(F.sum("_n").alias("vuelos"), F.sum("_late").alias("vuelos_retrasados"))
        .withColumn(
            "porcentaje_retrasados", round_ratio(F.col("vuelos_retrasados") * 100, F.col("vuelos"))
        )
    )


def flights_by_state_star(clean: DataFrame, delay_threshold: float = 15) -> DataFrame:
    """Flights per origin state: flight facts joined to the airport
    dimension on the natural origin id.

    An id with several dimension rows may put a flight under several
    states; within one state a flight counts once. Each flight has one
    origin id, so distinct flights of a state are the flights of its
    distinct ids: facts are summed per id, joined to distinct (id, state)
    pairs and summed per state, with no per-flight distinct count.
    """
    per_airport = clean.groupBy(F.col("OriginAirportID").alias("Codigo_Aeropuerto")).agg(
        _rows().alias("_n"), F.count_if(F.col("DepDelayMinutes") > delay_threshold).alias("_late")
    )
    states = airport_members(clean).select("Codigo_Aeropuerto", "Estado").distinct()
    return (
        per_airport.join(states, "Codigo_Aeropuerto")
        .groupBy(F.col("Estado").alias("estado"))
        .agg(F.sum("_n").alias("vuelos"), F.sum("_late").alias("vuelos_retrasados"))
    )


def severe_delay_rate_by_airport(clean: DataFrame) -> DataFrame:
    """Each origin airport's share of departures delayed more than an hour,
    rolled up from the airport-day fact."""
    return (
        airport_day_measures(clean)
        .groupBy(F.col("ID_Aeropuerto").alias("aeropuerto"))
        .agg(F.sum("Vuelos_Atendidos").alias("vuelos"), F.sum("Retrasos_Severos").alias("severos"))
        .withColumn("porcentaje_severos", round_ratio(F.col("severos") * 100, F.col("vuelos")))
    )


def busiest_airport_days(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` airport-days with the most flights handled."""
    return (
        airport_day_measures(clean)
        .select("ID_Aeropuerto", "ID_Tiempo", "Vuelos_Atendidos", "Retrasos_Promedio_Salida")
        .orderBy(F.col("Vuelos_Atendidos").desc(), F.col("ID_Aeropuerto").asc(), F.col("ID_Tiempo").asc())
        .limit(k)
    )


def delay_causes_by_airport_month(clean: DataFrame) -> DataFrame:
    """Monthly delay-cause totals per origin airport, rolled up from the
    airport-day fact."""
    d = F.col("ID_Tiempo")
    return (
        airport_day_measures(clean)
        .groupBy(
            F.col("ID_Aeropuerto").alias("aeropuerto"),
            F.year(d).cast("int").alias("anio"),
            F.month(d).cast("int").alias("mes"),
        )
        .agg(
            F.sum("Vuelos_Atendidos").alias("vuelos"),
            F.sum("Retrasos_Aerolinea").alias("min_aerolinea"),
            F.sum("Retrasos_Clima").alias("min_clima"),
            F.sum("Retrasos_Trafico_Aereo").alias("min_trafico"),
            F.sum("Retrasos_Seguridad").alias("min_seguridad"),
            F.sum("Retrasos_Llegada_Tardia_Avion").alias("min_avion_tardio"),
        )
    )


def diversion_airports(clean: DataFrame, airports: DataFrame) -> DataFrame:
    """Diversions per diversion airport with the mean raw arrival shift and
    the airport code from the lookup (NULL when the id is unknown)."""
    per_airport = (
        diversion_rows(clean)
        .groupBy(F.col("ID_Aeropuerto_Desviado").alias("aeropuerto_desviado"))
        .agg(_rows().alias("desviaciones"), F.avg("Retraso_Desviacion").alias("retraso_medio"))
    )
    codes = airports.select(F.col("AirportID").alias("_id"), F.col("Code").alias("codigo"))
    return per_airport.join(codes, per_airport["aeropuerto_desviado"] == codes["_id"], "left").select(
        "aeropuerto_desviado", "codigo", "desviaciones", "retraso_medio"
    )


def delay_category_counts(clean: DataFrame) -> DataFrame:
    """Rows of the delay dimension per delay category, with their share."""
    counts = delay_rows(clean).groupBy(F.col("Retraso_Categoria").alias("categoria")).agg(_rows().alias("vuelos"))
    return with_share_of_total(counts, "vuelos", "porcentaje")


def carrier_code_history(clean: DataFrame, carriers: DataFrame) -> DataFrame:
    """Resolve each flight's carrier code to the carrier id holding it on the
    flight date ([valid_from, valid_to], open-ended when valid_to is NULL)
    and count flights whose reported id differs.

    Flights are first counted per (code, date, reported id), so the range
    join touches one row per carrier-day rather than one per flight.
    """
    per_day = (
        clean.where(F.col("FlightDate").isNotNull())
        .groupBy("Reporting_Airline", "FlightDate", "DOT_ID_Reporting_Airline")
        .agg(_rows().alias("_n"))
    )
    lk = carriers.select("DOT_ID", "Code", "valid_from", "valid_to")
    on = (
        (per_day["Reporting_Airline"] == lk["Code"])
        & (per_day["FlightDate"] >= lk["valid_from"])
        & (lk["valid_to"].isNull() | (per_day["FlightDate"] <= lk["valid_to"]))
    )
    differs = F.col("DOT_ID_Reporting_Airline").cast("long") != F.col("DOT_ID").cast("long")
    return (
        per_day.join(lk, on)
        .groupBy(F.col("DOT_ID").cast("long").alias("dot_id"), F.col("Code").alias("codigo"))
        .agg(
            F.sum("_n").alias("vuelos"),
            F.coalesce(F.sum(F.when(differs, F.col("_n"))), F.lit(0)).cast("long").alias("vuelos_dot_distinto"),
        )
    )


def airline_dimension_lookup_check(clean: DataFrame, carriers: DataFrame) -> DataFrame:
    """Each carrier-dimension pair checked against the carrier lookup: the
    lookup's description for the DOT id and whether its code matches."""
    pairs = carrier_pairs(clean)
    lk = carriers.select(
        F.col("DOT_ID").alias("_dot"), F.col("Code").alias("_code"), F.col("Description").alias("descripcion")
    )
    j = pairs.join(lk, pairs["DOT_ID"].cast("long") == lk["_dot"].cast("long"), "left")
    return j.select(
        "Codigo_IATA",
        "DOT_ID",
        "descripcion",
        F.coalesce(F.col("_code") == F.col("Codigo_IATA"), F.lit(False)).alias("codigo_coincide"),
    )


def flight_dimension_keys(clean: DataFrame) -> DataFrame:
    """For every flight of ``fact_vuelos`` the keys of its rows in the
    dimensions: its date, carrier, origin and destination airport, cancellation
    reason, and the diversion and delay rows made from this very flight.

    The fact's own key columns repeat ``ID_Vuelo`` or natural ids, so they
    don't join to the dimensions. Members are numbered as the dimensions number
    them, and found by all of their attributes, NULLs equal; a destination
    takes the first row of its airport id. Keys of diversions and delays come
    back to their flight by its row index.
    """
    carrier, origin = ["Reporting_Airline", "DOT_ID_Reporting_Airline"], [c for c, _ in AIRPORT_MEMBER_RENAMES]
    flights = clean.select("row_idx", "FlightDate", *carrier, *origin, "DestAirportID", "CancellationCode")
    airports = number_members(clean, origin, "clave_origen").drop("first_seen")
    codes = number_members(clean.where(F.col("CancellationCode").isNotNull()), ["CancellationCode"], "clave_cancelacion")
    found = number_rows(flights, "ID_Vuelo", ["row_idx"])
    for members, columns in (
        (number_members(clean, carrier, "clave_aerolinea").drop("first_seen"), carrier),
        (airports, origin),
        (airports.groupBy(F.col("OriginAirportID").alias("DestAirportID")).agg(F.min("clave_origen").alias("clave_destino")), ["DestAirportID"]),
        (codes.drop("first_seen"), ["CancellationCode"]),
        (number_rows(diversion_rows(clean).select("row_idx"), "clave_desviacion", ["row_idx"]), ["row_idx"]),
        (number_rows(delay_rows(clean).select("row_idx"), "clave_retraso", ["row_idx"]), ["row_idx"]),
    ):
        named = members.withColumnsRenamed({c: f"_{c}" for c in columns})
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])
        found = found.join(named, same, "left").drop(*[f"_{c}" for c in columns])
    keys = ["clave_aerolinea", "clave_origen", "clave_destino", "clave_cancelacion", "clave_desviacion", "clave_retraso"]
    return found.select("ID_Vuelo", F.col("FlightDate").alias("ID_Tiempo"), *keys)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_W = f"WITH clean AS ({_CLEAN})"

SEASON_DELAYS_SQL = f"""{_W},
f AS (SELECT FlightDate AS ID_Tiempo, CASE WHEN DepDelayMinutes > 15 THEN 1 ELSE 0 END AS RetrasoFlag FROM clean),
t AS (SELECT DISTINCT FlightDate AS ID_Tiempo,
        CASE WHEN month(FlightDate) IN (12, 1, 2) THEN 'Invierno' WHEN month(FlightDate) IN (3, 4, 5) THEN 'Primavera'
             WHEN month(FlightDate) IN (6, 7, 8) THEN 'Verano' ELSE 'Otoño' END AS estacion FROM clean)
SELECT estacion, count(*) AS vuelos, CAST(sum(RetrasoFlag) AS BIGINT) AS vuelos_retrasados,
       {_r("sum(RetrasoFlag) * 100", "count(*)")} AS porcentaje_retrasados
FROM f JOIN t ON f.ID_Tiempo = t.ID_Tiempo GROUP BY 1"""

FLIGHTS_BY_STATE_STAR_SQL = f"""{_W},
f AS (SELECT row_number() OVER (ORDER BY row_idx) AS ID_Vuelo, OriginAirportID,
             CASE WHEN DepDelayMinutes > 15 THEN 1 ELSE 0 END AS RetrasoFlag FROM clean),
d AS (SELECT DISTINCT OriginAirportID AS Codigo_Aeropuerto, Origin, OriginCityName, OriginState AS Estado, OriginWac
      FROM clean)
SELECT Estado AS estado, count(DISTINCT ID_Vuelo) AS vuelos,
       count(DISTINCT CASE WHEN RetrasoFlag = 1 THEN ID_Vuelo END) AS vuelos_retrasados
FROM f JOIN d ON f.OriginAirportID = d.Codigo_Aeropuerto GROUP BY 1"""

_OPS = """ops AS (
  SELECT OriginAirportID AS ID_Aeropuerto, FlightDate AS ID_Tiempo, count(*) AS Vuelos_Atendidos,
         sum(Cancelled) AS Vuelos_Cancelados,
         avg(DepDelayMinutes) AS Retrasos_Promedio_Salida, avg(ArrDelayMinutes) AS Retrasos_Promedio_Llegada,
         coalesce(sum(TaxiOut), 0) AS Total_TaxiOut, coalesce(sum(TaxiIn), 0) AS Total_TaxiIn,
         coalesce(sum(CarrierDelay), 0) AS Retrasos_Aerolinea, coalesce(sum(WeatherDelay), 0) AS Retrasos_Clima,
         coalesce(sum(NASDelay), 0) AS Retrasos_Trafico_Aereo, coalesce(sum(SecurityDelay), 0) AS Retrasos_Seguridad,
         coalesce(sum(LateAircraftDelay), 0) AS Retrasos_Llegada_Tardia_Avion,
         count_if(DepDelayMinutes > 60) AS Retrasos_Severos
  FROM clean WHERE FlightDate IS NOT NULL GROUP BY 1, 2)"""

SEVERE_DELAY_RATE_BY_AIRPORT_SQL = f"""{_W}, {_OPS}
SELECT ID_Aeropuerto AS aeropuerto, CAST(sum(Vuelos_Atendidos) AS BIGINT) AS vuelos,
       CAST(sum(Retrasos_Severos) AS BIGINT) AS severos,
       {_r("sum(Retrasos_Severos) * 100", "sum(Vuelos_Atendidos)")} AS porcentaje_severos
FROM ops GROUP BY 1"""

BUSIEST_AIRPORT_DAYS_SQL = f"""{_W}, {_OPS}
SELECT ID_Aeropuerto, ID_Tiempo, Vuelos_Atendidos, Retrasos_Promedio_Salida FROM ops
ORDER BY Vuelos_Atendidos DESC, ID_Aeropuerto, ID_Tiempo LIMIT 10"""

DELAY_CAUSES_BY_AIRPORT_MONTH_SQL = f"""{_W}, {_OPS}
SELECT ID_Aeropuerto AS aeropuerto, CAST(year(ID_Tiempo) AS INTEGER) AS anio, CAST(month(ID_Tiempo) AS INTEGER) AS mes,
       CAST(sum(Vuelos_Atendidos) AS BIGINT) AS vuelos, sum(Retrasos_Aerolinea) AS min_aerolinea,
       sum(Retrasos_Clima) AS min_clima, sum(Retrasos_Trafico_Aereo) AS min_trafico,
       sum(Retrasos_Seguridad) AS min_seguridad, sum(Retrasos_Llegada_Tardia_Avion) AS min_avion_tardio
FROM ops GROUP BY 1, 2, 3"""

DIVERSION_AIRPORTS_SQL = f"""{_W}
SELECT Div1AirportID AS aeropuerto_desviado, any_value(l.Code) AS codigo, count(*) AS desviaciones,
       avg(ArrTime - CRSArrTime) AS retraso_medio
FROM clean LEFT JOIN airport_lookup l ON l.AirportID = clean.Div1AirportID
WHERE Diverted = 1 AND Div1AirportID IS NOT NULL AND ArrTime IS NOT NULL AND CRSArrTime IS NOT NULL
GROUP BY 1"""

_DELAY_ROWS = """d AS (
  SELECT DepDelayMinutes + ArrDelayMinutes + CarrierDelay + WeatherDelay + NASDelay + SecurityDelay AS total
  FROM clean
  WHERE CarrierDelay IS NOT NULL AND NOT isnan(CarrierDelay) AND WeatherDelay IS NOT NULL AND NOT isnan(WeatherDelay)
    AND NASDelay IS NOT NULL AND NOT isnan(NASDelay) AND SecurityDelay IS NOT NULL AND NOT isnan(SecurityDelay)
    AND LateAircraftDelay IS NOT NULL AND NOT isnan(LateAircraftDelay))"""

DELAY_CATEGORY_COUNTS_SQL = f"""{_W}, {_DELAY_ROWS},
c AS (SELECT CASE WHEN total = 0 THEN 'Sin Retraso' WHEN total <= 15 THEN 'Retraso Leve'
                  WHEN total <= 60 THEN 'Retraso Moderado' ELSE 'Retraso Severo' END AS categoria, count(*) AS vuelos
      FROM d GROUP BY 1)
SELECT categoria, vuelos, {_r("vuelos * 100", "(SELECT sum(vuelos) FROM c)")} AS porcentaje FROM c"""

CARRIER_CODE_HISTORY_SQL = f"""{_W}
SELECT CAST(l.DOT_ID AS BIGINT) AS dot_id, l.Code AS codigo, count(*) AS vuelos,
       CAST(count_if(clean.DOT_ID_Reporting_Airline <> l.DOT_ID) AS BIGINT) AS vuelos_dot_distinto
FROM clean JOIN carrier_lookup l ON clean.Reporting_Airline = l.Code AND clean.FlightDate >= l.valid_from
     AND (l.valid_to IS NULL OR clean.FlightDate <= l.valid_to)
WHERE clean.FlightDate IS NOT NULL GROUP BY 1, 2"""

AIRLINE_DIMENSION_LOOKUP_CHECK_SQL = f"""{_W},
p AS (SELECT DISTINCT Reporting_Airline AS Codigo_IATA, DOT_ID_Reporting_Airline AS DOT_ID FROM clean)
SELECT p.Codigo_IATA, p.DOT_ID, l.Description AS descripcion, coalesce(l.Code = p.Codigo_IATA, false) AS codigo_coincide
FROM p LEFT JOIN carrier_lookup l ON l.DOT_ID = p.DOT_ID"""

FLIGHT_DIMENSION_KEYS_SQL = f"""WITH clean AS ({_CLEAN}),
carriers AS (SELECT Reporting_Airline AS a, DOT_ID_Reporting_Airline AS b, row_number() OVER (ORDER BY min(row_idx)) AS k
             FROM clean GROUP BY 1, 2),
airports AS (SELECT OriginAirportID AS a, Origin AS b, OriginCityName AS c, OriginState AS d, OriginWac AS e,
                    row_number() OVER (ORDER BY min(row_idx)) AS k FROM clean GROUP BY 1, 2, 3, 4, 5),
reasons AS (SELECT CancellationCode AS a, row_number() OVER (ORDER BY min(row_idx)) AS k
            FROM clean WHERE CancellationCode IS NOT NULL GROUP BY 1),
flags AS (SELECT *, row_number() OVER (ORDER BY row_idx) AS ID_Vuelo,
                 Diverted = 1 AND Div1AirportID IS NOT NULL AND CRSArrTime IS NOT NULL AS diverted_row,
                 isfinite(CarrierDelay + WeatherDelay + NASDelay + SecurityDelay + LateAircraftDelay) AS delay_row
          FROM clean)
SELECT ID_Vuelo, FlightDate AS ID_Tiempo,
       (SELECT k FROM carriers WHERE a IS NOT DISTINCT FROM Reporting_Airline AND b IS NOT DISTINCT FROM DOT_ID_Reporting_Airline) AS clave_aerolinea,
       (SELECT k FROM airports WHERE a IS NOT DISTINCT FROM OriginAirportID AND b IS NOT DISTINCT FROM Origin
          AND c IS NOT DISTINCT FROM OriginCityName AND d IS NOT DISTINCT FROM OriginState AND e IS NOT DISTINCT FROM OriginWac) AS clave_origen,
       (SELECT min(k) FROM airports WHERE a = DestAirportID) AS clave_destino,
       (SELECT k FROM reasons WHERE a = CancellationCode) AS clave_cancelacion,
       CASE WHEN diverted_row THEN count_if(diverted_row) OVER (ORDER BY row_idx) END AS clave_desviacion,
       CASE WHEN delay_row THEN count_if(delay_row) OVER (ORDER BY row_idx) END AS clave_retraso
FROM flags"""
