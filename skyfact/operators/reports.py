"""Reports over cleaned flights and the warehouse tables.

Each report is one aggregation: Spark plans a partial (map-side) aggregate,
one shuffle on the group key and a final aggregate, so hot keys (the hub
airport, the largest carrier) are combined before they move. Top-k reports
end in ``orderBy().limit()``, planned as a single ``TakeOrderedAndProject``.
Rounded measures use exact decimal rounding (``round_ratio``); ties in a
top-k are broken by the group keys, ascending.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfact.functions.expressions import (
    cancellation_reason,
    clock_hour,
    iso_weekday,
    parse_flight_date,
    round_ratio,
    sum_or_zero,
)
from skyfact.functions.expressions import sql_round_ratio as _r
from skyfact.operators.keys import number_within_groups
from skyfact.operators.cleaning import CLEANED_ROWS_SQL as _CLEAN


def _rows():
    """Row count of a group."""
    return F.count(F.lit(1))


def _top(df: DataFrame, by: list[Column], keys: list[str], k: int) -> DataFrame:
    return df.orderBy(*by, *[F.col(c).asc_nulls_last() for c in keys]).limit(k)


def with_share_of_total(counts: DataFrame, count_col: str, name: str) -> DataFrame:
    """Add ``name`` = count * 100 / total of all groups, rounded. The total
    is one scalar subquery over the already-grouped counts (not a second
    pass over the rows), bound to a column once so it is planned once."""
    total = counts.select(F.sum(count_col)).scalar()
    return (
        counts.withColumn("_total", total)
        .withColumn(name, round_ratio(F.col(count_col) * 100, F.col("_total")))
        .drop("_total")
    )


# ---------------------------------------------------------------- five fixed reports


def top_airlines(clean: DataFrame, k: int = 5) -> DataFrame:
    """Carriers with the most flights, with their share of all flights."""
    counts = clean.groupBy(F.col("Reporting_Airline").alias("aerolinea")).agg(_rows().alias("total_vuelos"))
    out = with_share_of_total(counts, "total_vuelos", "porcentaje")
    return _top(out, [F.col("total_vuelos").desc()], ["aerolinea"], k)


def airport_delays(clean: DataFrame, k: int = 10) -> DataFrame:
    """Origin airports with the highest mean arrival delay (credited to the origin)."""
    g = (
        clean.where(F.col("ArrDelayMinutes").isNotNull())
        .groupBy(F.col("OriginAirportID").alias("aeropuerto"))
        .agg(F.sum("ArrDelayMinutes").alias("_s"), _rows().alias("_n"))
        .select("aeropuerto", round_ratio("_s", "_n").alias("retraso_promedio"))
    )
    return _top(g, [F.col("retraso_promedio").desc()], ["aeropuerto"], k)


def cancellation_rates(clean: DataFrame, k: int = 5) -> DataFrame:
    """Carriers with the highest percentage of cancelled flights."""
    g = (
        clean.groupBy(F.col("Reporting_Airline").alias("aerolinea"))
        .agg(_rows().alias("total_vuelos"), F.count_if(F.col("Cancelled") == 1).alias("vuelos_cancelados"))
        .withColumn("porcentaje_cancelado", round_ratio(F.col("vuelos_cancelados") * 100, F.col("total_vuelos")))
    )
    return _top(g, [F.col("porcentaje_cancelado").desc()], ["aerolinea"], k)


def _departure_hour_rows(clean: DataFrame) -> DataFrame:
    return clean.where(
        F.col("DepDelayMinutes").isNotNull()
        & F.col("DepTime").isNotNull()
        & F.col("DepTime").between(0, 2359)
    ).withColumn("hora", clock_hour("DepTime"))


def delays_by_hour(clean: DataFrame) -> DataFrame:
    """Mean departure delay and flights by hour of actual departure (2400 excluded)."""
    return (
        _departure_hour_rows(clean)
        .groupBy("hora")
        .agg(F.sum("DepDelayMinutes").alias("_s"), _rows().alias("cantidad_vuelos"))
        .select("hora", round_ratio("_s", "cantidad_vuelos").alias("retraso_promedio"), "cantidad_vuelos")
        .orderBy("hora")
    )


def route_overruns(clean: DataFrame, k: int = 10) -> DataFrame:
    """Directed routes whose mean actual gate-to-gate time most exceeds the
    mean scheduled time."""
    g = (
        clean.where(F.col("CRSElapsedTime").isNotNull() & F.col("ActualElapsedTime").isNotNull())
        .groupBy(F.col("Origin").alias("origen"), F.col("Dest").alias("destino"))
        .agg(F.sum("ActualElapsedTime").alias("_a"), F.sum("CRSElapsedTime").alias("_p"), _rows().alias("_n"))
        .select(
            "origen",
            "destino",
            round_ratio("_a", "_n").alias("tiempo_real"),
            round_ratio("_p", "_n").alias("tiempo_planificado"),
            round_ratio(F.col("_a") - F.col("_p"), "_n").alias("diferencia"),
        )
    )
    return _top(g, [F.col("diferencia").desc()], ["origen", "destino"], k)


# ---------------------------------------------------------------- carrier reports


def cancellation_reasons_by_carrier(raw: DataFrame) -> DataFrame:
    """Cancelled raw records per carrier and cancellation code, with the reason."""
    return (
        raw.where(F.col("Cancelled") == 1)
        .groupBy(F.col("Reporting_Airline").alias("aerolinea"), F.col("CancellationCode").alias("codigo"))
        .agg(_rows().alias("cancelados"))
        .select("aerolinea", "codigo", cancellation_reason("codigo").alias("razon"), "cancelados")
    )


def overnight_flights_by_carrier(clean: DataFrame) -> DataFrame:
    """Per carrier, flights whose raw HHMM duration is negative (overnight or
    time-zone effects) and their share."""
    return (
        clean.groupBy(F.col("Reporting_Airline").alias("aerolinea"))
        .agg(_rows().alias("vuelos"), F.count_if(F.col("DuracionVuelo") < 0).alias("vuelos_duracion_negativa"))
        .withColumn("porcentaje", round_ratio(F.col("vuelos_duracion_negativa") * 100, F.col("vuelos")))
    )


def hour_carrier_delays(clean: DataFrame) -> DataFrame:
    """Mean departure delay and flights per hour of actual departure and carrier."""
    return (
        _departure_hour_rows(clean)
        .groupBy("hora", F.col("Reporting_Airline").alias("aerolinea"))
        .agg(F.sum("DepDelayMinutes").alias("_s"), _rows().alias("cantidad_vuelos"))
        .select(
            "hora", "aerolinea", round_ratio("_s", "cantidad_vuelos").alias("retraso_promedio"), "cantidad_vuelos"
        )
    )


def _dated(clean: DataFrame) -> DataFrame:
    d = F.col("FlightDate")
    return clean.where(d.isNotNull()).withColumns(
        {"anio": F.year(d).cast("int"), "mes": F.month(d).cast("int")}
    )


def carrier_rank_by_month(clean: DataFrame, places: int = 3) -> DataFrame:
    """Carriers ranked by flights within each month; equal counts share a
    place. The ranking window is partitioned by month over the grouped
    counts, so each window holds one month's carriers."""
    counts = (
        _dated(clean)
        .groupBy("anio", "mes", F.col("Reporting_Airline").alias("aerolinea"))
        .agg(_rows().alias("total_vuelos"))
    )
    w = Window.partitionBy("anio", "mes").orderBy(F.col("total_vuelos").desc())
    return counts.withColumn("puesto", F.rank().over(w).cast("int")).where(F.col("puesto") <= places)


def carrier_monthly_ontime(clean: DataFrame, delay_threshold: float = 15) -> DataFrame:
    """Per carrier and month of the flight date: volume, significant
    departure delays (and their share) and cancellations."""
    return (
        _dated(clean)
        .groupBy("anio", "mes", F.col("Reporting_Airline").alias("aerolinea"))
        .agg(
            _rows().alias("total_vuelos"),
            F.count_if(F.col("DepDelayMinutes") > delay_threshold).alias("vuelos_retrasados"),
            F.count_if(F.col("Cancelled") == 1).alias("vuelos_cancelados"),
        )
        .select(
            "anio",
            "mes",
            "aerolinea",
            "total_vuelos",
            "vuelos_retrasados",
            round_ratio(F.col("vuelos_retrasados") * 100, F.col("total_vuelos")).alias("porcentaje_retrasados"),
            "vuelos_cancelados",
        )
    )


def carrier_ontime_arrivals(clean: DataFrame, on_time_minutes: float = 15) -> DataFrame:
    """Per carrier and month of the flight date: flights with an arrival
    delay, those arriving on time (at most ``on_time_minutes`` late) and
    their share, rounded like the other percentages."""
    return (
        _dated(clean)
        .where(F.col("ArrDelayMinutes").isNotNull())
        .groupBy("anio", "mes", F.col("Reporting_Airline").alias("aerolinea"))
        .agg(
            _rows().alias("vuelos"),
            F.count_if(F.col("ArrDelayMinutes") <= on_time_minutes).alias("a_tiempo"),
        )
        .withColumn("porcentaje_a_tiempo", round_ratio(F.col("a_tiempo") * 100, F.col("vuelos")))
    )


def carrier_delay_causes(clean: DataFrame) -> DataFrame:
    """Per carrier, total delay minutes by cause and the share of late
    aircraft among the five causes."""
    g = clean.groupBy(F.col("Reporting_Airline").alias("aerolinea")).agg(
        sum_or_zero("CarrierDelay").alias("min_aerolinea"),
        sum_or_zero("WeatherDelay").alias("min_clima"),
        sum_or_zero("NASDelay").alias("min_trafico"),
        sum_or_zero("SecurityDelay").alias("min_seguridad"),
        sum_or_zero("LateAircraftDelay").alias("min_avion_tardio"),
        F.count("CarrierDelay").alias("vuelos_con_causa"),
    )
    total = (
        F.col("min_aerolinea")
        + F.col("min_clima")
        + F.col("min_trafico")
        + F.col("min_seguridad")
        + F.col("min_avion_tardio")
    )
    return g.withColumn(
        "pct_avion_tardio", F.when(total != 0, round_ratio(F.col("min_avion_tardio") * 100, total))
    )


# ---------------------------------------------------------------- airport and route reports


def airport_departure_shares(clean: DataFrame) -> DataFrame:
    """Every origin airport's departures and share of all flights."""
    counts = clean.groupBy(F.col("OriginAirportID").alias("aeropuerto")).agg(_rows().alias("total_vuelos"))
    return with_share_of_total(counts, "total_vuelos", "porcentaje")


def dest_airport_arrivals(clean: DataFrame) -> DataFrame:
    """Arrivals per destination airport (the origin-based warehouse tables
    leave destinations out)."""
    return clean.groupBy(F.col("DestAirportID").alias("aeropuerto_destino")).agg(
        _rows().alias("total_llegadas"),
        F.avg("ArrDelayMinutes").alias("retraso_llegada_promedio"),
        F.sum("TaxiIn").alias("total_taxi_in"),
        F.count_if(F.col("Diverted") == 1).alias("llegadas_desviadas"),
    )


def _both_ends(clean: DataFrame) -> DataFrame:
    """One row per flight end: (airport, is_origin, taxi minutes). One scan
    feeds both the departure and the arrival side of an airport."""
    ends = F.array(
        F.struct(
            F.col("OriginAirportID").cast("long").alias("airport"),
            F.lit(True).alias("is_origin"),
            F.col("TaxiOut").alias("taxi"),
        ),
        F.struct(
            F.col("DestAirportID").cast("long").alias("airport"),
            F.lit(False).alias("is_origin"),
            F.col("TaxiIn").alias("taxi"),
        ),
    )
    return clean.select(F.inline(ends))


def taxi_times_by_airport(clean: DataFrame) -> DataFrame:
    """Mean taxi-out as origin and mean taxi-in as destination per airport."""
    o = F.col("is_origin")
    return (
        _both_ends(clean)
        .groupBy(F.col("airport").cast("int").alias("aeropuerto"))
        .agg(
            F.count_if(o).alias("salidas"),
            F.avg(F.when(o, F.col("taxi"))).alias("taxi_out_medio"),
            F.count_if(~o).alias("llegadas"),
            F.avg(F.when(~o, F.col("taxi"))).alias("taxi_in_medio"),
        )
    )


def airport_traffic(clean: DataFrame) -> DataFrame:
    """Departures and arrivals per airport id (long)."""
    o = F.col("is_origin")
    return (
        _both_ends(clean)
        .groupBy("airport")
        .agg(F.count_if(o).alias("salidas"), F.count_if(~o).alias("llegadas"))
    )


def airport_dimension_full(airports: DataFrame, clean: DataFrame) -> DataFrame:
    """Every airport in the lookup or in cleaned flights, with lookup
    attributes, lookup membership, departures and arrivals."""
    traffic = airport_traffic(clean)
    lk = airports.select(
        F.col("AirportID").cast("long").alias("airport"),
        F.col("Code").alias("codigo"),
        F.col("AirportName").alias("nombre"),
        F.col("CityName").alias("ciudad"),
        F.col("State").alias("estado"),
        F.lit(True).alias("_in"),
    )
    j = lk.join(traffic, "airport", "full_outer")
    return j.select(
        F.col("airport").alias("aeropuerto"),
        "codigo",
        "nombre",
        "ciudad",
        "estado",
        F.coalesce(F.col("_in"), F.lit(False)).alias("en_lookup"),
        F.coalesce(F.col("salidas"), F.lit(0)).cast("long").alias("salidas"),
        F.coalesce(F.col("llegadas"), F.lit(0)).cast("long").alias("llegadas"),
    )


def arrival_delay_by_route(clean: DataFrame, delay_threshold: float = 15) -> DataFrame:
    """Per directed route, the share of flights arriving more than 15 minutes late."""
    return (
        clean.groupBy(F.col("Origin").alias("origen"), F.col("Dest").alias("destino"))
        .agg(_rows().alias("vuelos"), F.count_if(F.col("ArrDelayMinutes") > delay_threshold).alias("llegadas_retrasadas"))
        .withColumn("porcentaje", round_ratio(F.col("llegadas_retrasadas") * 100, F.col("vuelos")))
    )


def route_volume(clean: DataFrame) -> DataFrame:
    """Flights, mean distance and mean arrival delay per directed route."""
    return clean.groupBy(F.col("Origin").alias("origen"), F.col("Dest").alias("destino")).agg(
        _rows().alias("total_vuelos"),
        F.avg("Distance").alias("distancia_media"),
        F.avg("ArrDelayMinutes").alias("retraso_llegada_medio"),
    )


def distance_band_delays(clean: DataFrame, band: int = 500) -> DataFrame:
    """Flights and mean arrival delay per distance band of ``band`` miles."""
    b = (F.floor(F.col("Distance") / band) * band).cast("long")
    return clean.groupBy(b.alias("banda_inicio")).agg(
        _rows().alias("vuelos"), F.avg("ArrDelayMinutes").alias("retraso_llegada_promedio")
    )


def weekday_delays(clean: DataFrame) -> DataFrame:
    """Mean departure and arrival delay by ISO weekday of the flight date."""
    return (
        clean.where(F.col("FlightDate").isNotNull())
        .groupBy(iso_weekday("FlightDate").alias("dia_semana"))
        .agg(
            _rows().alias("vuelos"),
            F.avg("DepDelayMinutes").alias("retraso_salida_promedio"),
            F.avg("ArrDelayMinutes").alias("retraso_llegada_promedio"),
        )
    )


def tail_daily_legs(clean: DataFrame) -> DataFrame:
    """Per aircraft and flight day: legs, first scheduled departure and total
    gate-to-gate minutes."""
    return (
        clean.where(F.col("Tail_Number").isNotNull() & F.col("FlightDate").isNotNull())
        .groupBy(F.col("Tail_Number").alias("matricula"), F.col("FlightDate").alias("fecha"))
        .agg(
            _rows().alias("tramos"),
            F.min("CRSDepTime").alias("primera_salida_programada"),
            F.sum("ActualElapsedTime").alias("minutos_totales"),
        )
    )


# One leg of an aircraft, delivered once or more.
LEG_KEY = ["Tail_Number", "FlightDate", "Reporting_Airline", "Flight_Number_Reporting_Airline", "Origin", "Dest", "CRSDepTime"]


def tail_delay_propagation(legs: DataFrame, threshold: float = 15, hot_rows: int = 1 << 20) -> DataFrame:
    """Each aircraft's legs of a day in scheduled order, and how late arrivals
    carry on to later legs.

    A leg is carried (``arrastrado``) if it leaves late from where the leg
    before arrived late. Carried legs that follow each other form a chain;
    ``tramo_inicial`` is the leg where it began. ``legs`` holds one record per
    leg: a re-sent copy would count as a leg of its own. Records without an
    aircraft or a parsed date are left out.

    Ordinary aircraft-days look back with a window. One with more than
    ``hot_rows`` legs (a placeholder registration, say) is cut into slices by
    leg number: the leg before comes by an equi-join, and the last start of a
    chain is handed on from slice to slice. So no task holds it whole.
    """
    day = ["matricula", "fecha"]
    named = legs.where(F.col("Tail_Number").isNotNull() & F.col("FlightDate").isNotNull()).select(
        F.col("Tail_Number").alias("matricula"), F.col("FlightDate").alias("fecha"), "row_idx", "CRSDepTime", "Origin", "Dest",
        F.col("DepDelayMinutes").alias("retraso_salida"), F.col("ArrDelayMinutes").alias("retraso_llegada"),
    )
    ordinary, big = number_within_groups(named, "tramo", day, ["CRSDepTime", "row_idx"], hot_rows)
    in_order = Window.partitionBy(*day).orderBy("tramo")
    ordinary = ordinary.withColumns({"retraso_previo": F.lag("retraso_llegada").over(in_order), "llegada": F.lag("Dest").over(in_order)})
    before = big.select(*day, (F.col("tramo") + 1).alias("tramo"), F.col("retraso_llegada").alias("retraso_previo"), F.col("Dest").alias("llegada"))
    big = big.join(before, [*day, "tramo"], "left")

    late = (F.col("llegada") == F.col("Origin")) & (F.col("retraso_previo") > threshold) & (F.col("retraso_salida") > threshold)
    carried = F.coalesce(late.cast("int"), F.lit(0))
    ordinary, big = ordinary.withColumn("arrastrado", carried), big.withColumn("arrastrado", carried)
    start = F.when(F.col("arrastrado") == 0, F.col("tramo"))
    ordinary = ordinary.withColumn("inicio", F.max(start).over(in_order))
    sliced = big.withColumn("slice", F.floor(F.col("tramo") / hot_rows))
    earlier = Window.partitionBy(*day).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    handed = sliced.groupBy(*day, "slice").agg(F.max(start).alias("last")).select(*day, "slice", F.max("last").over(earlier).alias("handed"))
    in_slice = Window.partitionBy(*day, "slice").orderBy("tramo")
    big = sliced.withColumn("own", F.max(start).over(in_slice)).join(handed, [*day, "slice"]).withColumn("inicio", F.coalesce("own", "handed"))
    return ordinary.unionByName(big.select(ordinary.columns)).select(
        *day, F.col("tramo").cast("int").alias("tramo"), "row_idx", "retraso_previo", "retraso_salida", "arrastrado",
        F.when(F.col("arrastrado") == 1, F.col("inicio")).cast("int").alias("tramo_inicial"),
    )


def operations_cube(clean: DataFrame) -> DataFrame:
    """Flights, cancellations and delays by year, carrier and origin state,
    and by every smaller selection of these down to the grand total, in one
    aggregation. ``nivel`` names the columns grouped by, which tells flights
    without a state from a subtotal over all states."""
    levels = ["anio", "aerolinea", "estado"]
    rows = clean.where(F.col("FlightDate").isNotNull()).select(
        F.year("FlightDate").alias("anio"), F.col("Reporting_Airline").alias("aerolinea"), F.col("OriginState").alias("estado"),
        "Cancelled", "DepDelayMinutes", "ArrDelayMinutes",
    )
    named = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in levels])
    cube = rows.cube(*levels).agg(
        named.alias("nivel"),
        _rows().alias("vuelos"),
        F.count_if(F.col("Cancelled") == 1).alias("cancelados"),
        F.count_if(F.col("DepDelayMinutes") > 15).alias("retrasados"),
        F.avg("DepDelayMinutes").alias("retraso_salida_promedio"),
        F.avg("ArrDelayMinutes").alias("retraso_llegada_promedio"),
    )
    total = F.when(F.col("nivel") == "", "total").otherwise(F.col("nivel"))
    return cube.select(total.alias("nivel"), *[c for c in cube.columns if c != "nivel"])


def carrier_delay_like_for_like(clean: DataFrame) -> DataFrame:
    """Each carrier's mean departure delay beside the mean that all carriers
    have at its airports and scheduled hours, and the ratio of the two. Above
    1, the carrier is later than where and when it flies explains.

    Flights are summed once per carrier, airport and hour; what all carriers
    have there is a window over these few rows.
    """
    hour = F.floor(F.col("CRSDepTime") / 100)
    groups = clean.where(F.col("CRSDepTime").isNotNull()).groupBy(F.col("Reporting_Airline").alias("aerolinea"), "OriginAirportID", hour.alias("hour"))
    cells = groups.agg(_rows().alias("n"), F.sum("DepDelayMinutes").alias("late"))
    everyone = Window.partitionBy("OriginAirportID", "hour")
    cells = cells.withColumn("expected", F.col("n") * F.sum("late").over(everyone) / F.sum("n").over(everyone))
    sums = cells.groupBy("aerolinea").agg(F.sum("n").alias("vuelos"), F.sum("late").alias("late"), F.sum("expected").alias("expected"))
    return sums.select(
        "aerolinea", "vuelos", (F.col("late") / F.col("vuelos")).alias("retraso_observado"), (F.col("expected") / F.col("vuelos")).alias("retraso_esperado"),
        F.when(F.col("expected") != 0, F.col("late") / F.col("expected")).alias("indice"),
    )


def rebook_cancelled_flights(raw: DataFrame) -> DataFrame:
    """For every cancelled flight the next one on its route, by any carrier,
    that was neither cancelled nor diverted, and the minutes until it leaves.

    The records of a route are first reduced to one row per scheduled minute.
    So the window that looks ahead sorts at most the minutes of the calendar,
    however busy the route, and the cancelled flights find theirs by a join.
    """
    route = ["OriginAirportID", "DestAirportID"]
    day = F.unix_date(parse_flight_date("FlightDate")).cast("long")
    departure = day * 1440 + F.floor(F.col("CRSDepTime") / 100) * 60 + F.col("CRSDepTime") % 100
    flights = raw.select("row_idx", *route, "Reporting_Airline", "Cancelled", "Diverted", departure.alias("departure"))
    record = F.struct("row_idx", "Reporting_Airline", "departure")
    flown = F.when((F.col("Cancelled") == 0) & (F.col("Diverted") == 0), record)
    minutes = flights.where("departure IS NOT NULL").groupBy(*route, "departure").agg(F.min(flown).alias("flown"))
    later = Window.partitionBy(*route).orderBy(F.desc("departure")).rowsBetween(Window.unboundedPreceding, -1)
    following = minutes.select(*route, "departure", F.last("flown", ignorenulls=True).over(later).alias("next"))
    return flights.where(F.col("Cancelled") == 1).join(following, [*route, "departure"], "left").select(
        "row_idx", F.col("next.row_idx").alias("row_idx_siguiente"), F.col("next.Reporting_Airline").alias("aerolinea_siguiente"),
        (F.col("next.departure") - F.col("departure")).alias("espera_minutos"),
    )


def monthly_cancellation_trend(raw: DataFrame) -> DataFrame:
    """Per calendar month of the raw records (Year, Month columns): records,
    cancellations and their share, diversions; before any cleaning."""
    return (
        raw.groupBy(F.col("Year").alias("anio"), F.col("Month").alias("mes"))
        .agg(
            _rows().alias("registros"),
            F.count_if(F.col("Cancelled") == 1).alias("cancelados"),
            F.count_if(F.col("Diverted") == 1).alias("desviados"),
        )
        .select(
            "anio",
            "mes",
            "registros",
            "cancelados",
            round_ratio(F.col("cancelados") * 100, F.col("registros")).alias("porcentaje_cancelados"),
            "desviados",
        )
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states in SQL what the report above returns, over the
# tables registered as views under their own names; tests compare the two.

_W = f"WITH clean AS ({_CLEAN})"
_HOUR_ROWS = (
    "SELECT *, CAST(floor(DepTime / 100) AS INTEGER) AS hora FROM clean "
    "WHERE DepDelayMinutes IS NOT NULL AND DepTime IS NOT NULL AND DepTime BETWEEN 0 AND 2359"
)

TOP_AIRLINES_SQL = f"""{_W}, g AS (
  SELECT Reporting_Airline AS aerolinea, count(*) AS total_vuelos FROM clean GROUP BY 1)
SELECT aerolinea, total_vuelos, {_r("total_vuelos * 100", "(SELECT sum(total_vuelos) FROM g)")} AS porcentaje
FROM g ORDER BY total_vuelos DESC, aerolinea ASC NULLS LAST LIMIT 5"""

AIRPORT_DELAYS_SQL = f"""{_W}
SELECT OriginAirportID AS aeropuerto, {_r("sum(ArrDelayMinutes)", "count(*)")} AS retraso_promedio
FROM clean WHERE ArrDelayMinutes IS NOT NULL GROUP BY 1
ORDER BY retraso_promedio DESC, aeropuerto ASC LIMIT 10"""

CANCELLATION_RATES_SQL = f"""{_W}
SELECT Reporting_Airline AS aerolinea, count(*) AS total_vuelos,
       CAST(count_if(Cancelled = 1) AS BIGINT) AS vuelos_cancelados,
       {_r("count_if(Cancelled = 1) * 100", "count(*)")} AS porcentaje_cancelado
FROM clean GROUP BY 1 ORDER BY porcentaje_cancelado DESC, aerolinea ASC NULLS LAST LIMIT 5"""

DELAYS_BY_HOUR_SQL = f"""{_W}, h AS ({_HOUR_ROWS})
SELECT hora, {_r("sum(DepDelayMinutes)", "count(*)")} AS retraso_promedio, count(*) AS cantidad_vuelos
FROM h GROUP BY hora ORDER BY hora"""

ROUTE_OVERRUNS_SQL = f"""{_W}
SELECT Origin AS origen, Dest AS destino,
       {_r("sum(ActualElapsedTime)", "count(*)")} AS tiempo_real,
       {_r("sum(CRSElapsedTime)", "count(*)")} AS tiempo_planificado,
       {_r("sum(ActualElapsedTime) - sum(CRSElapsedTime)", "count(*)")} AS diferencia
FROM clean WHERE CRSElapsedTime IS NOT NULL AND ActualElapsedTime IS NOT NULL
GROUP BY 1, 2 ORDER BY diferencia DESC, origen ASC NULLS LAST, destino ASC NULLS LAST LIMIT 10"""

CANCELLATION_REASONS_BY_CARRIER_SQL = """
SELECT Reporting_Airline AS aerolinea, CancellationCode AS codigo,
       CASE CancellationCode WHEN 'A' THEN 'Problemas con la aerolínea'
            WHEN 'B' THEN 'Condiciones climáticas'
            WHEN 'C' THEN 'Problemas del sistema nacional de aviación'
            WHEN 'D' THEN 'Otros' WHEN 'Un' THEN 'Desconocido' ELSE 'Indefinido' END AS razon,
       count(*) AS cancelados
FROM flight_records WHERE Cancelled = 1 GROUP BY 1, 2"""

OVERNIGHT_FLIGHTS_BY_CARRIER_SQL = f"""{_W}
SELECT Reporting_Airline AS aerolinea, count(*) AS vuelos,
       CAST(count_if(DuracionVuelo < 0) AS BIGINT) AS vuelos_duracion_negativa,
       {_r("count_if(DuracionVuelo < 0) * 100", "count(*)")} AS porcentaje
FROM clean GROUP BY 1"""

HOUR_CARRIER_DELAYS_SQL = f"""{_W}, h AS ({_HOUR_ROWS})
SELECT hora, Reporting_Airline AS aerolinea, {_r("sum(DepDelayMinutes)", "count(*)")} AS retraso_promedio,
       count(*) AS cantidad_vuelos
FROM h GROUP BY 1, 2"""

CARRIER_RANK_BY_MONTH_SQL = f"""{_W}, g AS (
  SELECT CAST(year(FlightDate) AS INTEGER) AS anio, CAST(month(FlightDate) AS INTEGER) AS mes,
         Reporting_Airline AS aerolinea, count(*) AS total_vuelos
  FROM clean WHERE FlightDate IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY anio, mes ORDER BY total_vuelos DESC) AS INTEGER) AS puesto FROM g)
SELECT * FROM r WHERE puesto <= 3"""

CARRIER_MONTHLY_ONTIME_SQL = f"""{_W}
SELECT CAST(year(FlightDate) AS INTEGER) AS anio, CAST(month(FlightDate) AS INTEGER) AS mes,
       Reporting_Airline AS aerolinea, count(*) AS total_vuelos,
       CAST(count_if(DepDelayMinutes > 15) AS BIGINT) AS vuelos_retrasados,
       {_r("count_if(DepDelayMinutes > 15) * 100", "count(*)")} AS porcentaje_retrasados,
       CAST(count_if(Cancelled = 1) AS BIGINT) AS vuelos_cancelados
FROM clean WHERE FlightDate IS NOT NULL GROUP BY 1, 2, 3"""

CARRIER_DELAY_CAUSES_SQL = f"""{_W}, g AS (
  SELECT Reporting_Airline AS aerolinea,
         coalesce(sum(CarrierDelay), 0) AS min_aerolinea, coalesce(sum(WeatherDelay), 0) AS min_clima,
         coalesce(sum(NASDelay), 0) AS min_trafico, coalesce(sum(SecurityDelay), 0) AS min_seguridad,
         coalesce(sum(LateAircraftDelay), 0) AS min_avion_tardio, count(CarrierDelay) AS vuelos_con_causa
  FROM clean GROUP BY 1)
SELECT *, CASE WHEN min_aerolinea + min_clima + min_trafico + min_seguridad + min_avion_tardio <> 0 THEN
       {_r("min_avion_tardio * 100", "min_aerolinea + min_clima + min_trafico + min_seguridad + min_avion_tardio")}
       END AS pct_avion_tardio
FROM g"""

AIRPORT_DEPARTURE_SHARES_SQL = f"""{_W}, g AS (
  SELECT OriginAirportID AS aeropuerto, count(*) AS total_vuelos FROM clean GROUP BY 1)
SELECT aeropuerto, total_vuelos, {_r("total_vuelos * 100", "(SELECT sum(total_vuelos) FROM g)")} AS porcentaje
FROM g"""

DEST_AIRPORT_ARRIVALS_SQL = f"""{_W}
SELECT DestAirportID AS aeropuerto_destino, count(*) AS total_llegadas,
       avg(ArrDelayMinutes) AS retraso_llegada_promedio, sum(TaxiIn) AS total_taxi_in,
       CAST(count_if(Diverted = 1) AS BIGINT) AS llegadas_desviadas
FROM clean GROUP BY 1"""

TAXI_TIMES_BY_AIRPORT_SQL = f"""{_W},
o AS (SELECT OriginAirportID AS a, count(*) AS salidas, avg(TaxiOut) AS taxi_out_medio FROM clean GROUP BY 1),
d AS (SELECT DestAirportID AS a, count(*) AS llegadas, avg(TaxiIn) AS taxi_in_medio FROM clean GROUP BY 1)
SELECT coalesce(o.a, d.a) AS aeropuerto, coalesce(salidas, 0) AS salidas, taxi_out_medio,
       coalesce(llegadas, 0) AS llegadas, taxi_in_medio
FROM o FULL OUTER JOIN d ON o.a = d.a"""

AIRPORT_DIMENSION_FULL_SQL = f"""{_W},
o AS (SELECT CAST(OriginAirportID AS BIGINT) AS a, count(*) AS n FROM clean GROUP BY 1),
d AS (SELECT CAST(DestAirportID AS BIGINT) AS a, count(*) AS n FROM clean GROUP BY 1),
ids AS (SELECT AirportID AS a FROM airport_lookup UNION SELECT a FROM o UNION SELECT a FROM d)
SELECT ids.a AS aeropuerto, l.Code AS codigo, l.AirportName AS nombre, l.CityName AS ciudad, l.State AS estado,
       l.AirportID IS NOT NULL AS en_lookup, coalesce(o.n, 0) AS salidas, coalesce(d.n, 0) AS llegadas
FROM ids LEFT JOIN airport_lookup l ON l.AirportID = ids.a LEFT JOIN o ON o.a = ids.a LEFT JOIN d ON d.a = ids.a"""

ARRIVAL_DELAY_BY_ROUTE_SQL = f"""{_W}
SELECT Origin AS origen, Dest AS destino, count(*) AS vuelos,
       CAST(count_if(ArrDelayMinutes > 15) AS BIGINT) AS llegadas_retrasadas,
       {_r("count_if(ArrDelayMinutes > 15) * 100", "count(*)")} AS porcentaje
FROM clean GROUP BY 1, 2"""

ROUTE_VOLUME_SQL = f"""{_W}
SELECT Origin AS origen, Dest AS destino, count(*) AS total_vuelos, avg(Distance) AS distancia_media,
       avg(ArrDelayMinutes) AS retraso_llegada_medio
FROM clean GROUP BY 1, 2"""

DISTANCE_BAND_DELAYS_SQL = f"""{_W}
SELECT CAST(floor(Distance / 500) * 500 AS BIGINT) AS banda_inicio, count(*) AS vuelos,
       avg(ArrDelayMinutes) AS retraso_llegada_promedio
FROM clean GROUP BY 1"""

WEEKDAY_DELAYS_SQL = f"""{_W}
SELECT CAST(isodow(FlightDate) AS INTEGER) AS dia_semana, count(*) AS vuelos,
       avg(DepDelayMinutes) AS retraso_salida_promedio, avg(ArrDelayMinutes) AS retraso_llegada_promedio
FROM clean WHERE FlightDate IS NOT NULL GROUP BY 1"""

TAIL_DAILY_LEGS_SQL = f"""{_W}
SELECT Tail_Number AS matricula, FlightDate AS fecha, count(*) AS tramos,
       min(CRSDepTime) AS primera_salida_programada, sum(ActualElapsedTime) AS minutos_totales
FROM clean WHERE Tail_Number IS NOT NULL AND FlightDate IS NOT NULL GROUP BY 1, 2"""

MONTHLY_CANCELLATION_TREND_SQL = f"""
SELECT Year AS anio, Month AS mes, count(*) AS registros,
       CAST(count_if(Cancelled = 1) AS BIGINT) AS cancelados,
       {_r("count_if(Cancelled = 1) * 100", "count(*)")} AS porcentaje_cancelados,
       CAST(count_if(Diverted = 1) AS BIGINT) AS desviados
FROM flight_records GROUP BY 1, 2"""

TAIL_DELAY_PROPAGATION_SQL = f"""{_W.replace("flight_records", "rotation_records")}, latest AS (
  SELECT * FROM clean WHERE Tail_Number IS NOT NULL AND FlightDate IS NOT NULL QUALIFY row_number() OVER (
    PARTITION BY {", ".join(LEG_KEY)} ORDER BY src_file DESC, row_idx DESC) = 1), l AS (
  SELECT *, row_number() OVER w AS n, lag(ArrDelayMinutes) OVER w AS previo, lag(Dest) OVER w AS llegada FROM latest
  WINDOW w AS (PARTITION BY Tail_Number, FlightDate ORDER BY CRSDepTime NULLS FIRST, row_idx)), c AS (
  SELECT *, CAST(coalesce(llegada = Origin AND previo > 15 AND DepDelayMinutes > 15, false) AS INTEGER) AS arrastrado FROM l)
SELECT Tail_Number AS matricula, FlightDate AS fecha, CAST(n AS INTEGER) AS tramo, row_idx, previo AS retraso_previo,
       DepDelayMinutes AS retraso_salida, arrastrado,
       CASE WHEN arrastrado = 1 THEN CAST(max(CASE WHEN arrastrado = 0 THEN n END) OVER (
         PARTITION BY Tail_Number, FlightDate ORDER BY n) AS INTEGER) END AS tramo_inicial
FROM c"""

CARRIER_DELAY_LIKE_FOR_LIKE_SQL = f"""{_W}, e AS (
  SELECT Reporting_Airline AS aerolinea, DepDelayMinutes AS d,
         avg(DepDelayMinutes) OVER (PARTITION BY OriginAirportID, floor(CRSDepTime / 100)) AS x
  FROM clean WHERE CRSDepTime IS NOT NULL)
SELECT aerolinea, count(*) AS vuelos, avg(d) AS retraso_observado, avg(x) AS retraso_esperado, avg(d) / nullif(avg(x), 0) AS indice
FROM e GROUP BY 1"""

REBOOK_CANCELLED_FLIGHTS_SQL = """WITH f AS (
  SELECT *, datediff('day', DATE '1970-01-01', CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(FlightDate, '%Y-%m-%d') AS DATE) END) * 1440 + CRSDepTime // 100 * 60 + CRSDepTime % 100 AS t
  FROM flight_records), g AS (
  SELECT OriginAirportID AS o, DestAirportID AS d, t, min(row_idx) AS r, arg_min(coalesce(Reporting_Airline, '?'), row_idx) AS a
  FROM f WHERE Cancelled = 0 AND Diverted = 0 AND t IS NOT NULL GROUP BY 1, 2, 3)
SELECT row_idx, r AS row_idx_siguiente, nullif(a, '?') AS aerolinea_siguiente, CAST(g.t - f.t AS BIGINT) AS espera_minutos
FROM f ASOF LEFT JOIN g ON f.OriginAirportID = g.o AND f.DestAirportID = g.d AND f.t < g.t
WHERE Cancelled = 1"""

_CUBE_LEVEL = "CASE WHEN grouping({0}) = 0 THEN '{0}' END"
OPERATIONS_CUBE_SQL = f"""{_W}, r AS (
  SELECT CAST(year(FlightDate) AS INTEGER) AS anio, Reporting_Airline AS aerolinea, OriginState AS estado, *
  FROM clean WHERE FlightDate IS NOT NULL)
SELECT coalesce(nullif(concat_ws(',', {", ".join(_CUBE_LEVEL.format(c) for c in ("anio", "aerolinea", "estado"))}), ''), 'total') AS nivel,
       anio, aerolinea, estado, count(*) AS vuelos, CAST(count_if(Cancelled = 1) AS BIGINT) AS cancelados,
       CAST(count_if(DepDelayMinutes > 15) AS BIGINT) AS retrasados, avg(DepDelayMinutes) AS retraso_salida_promedio,
       avg(ArrDelayMinutes) AS retraso_llegada_promedio
FROM r GROUP BY CUBE (anio, aerolinea, estado)"""

CARRIER_ONTIME_ARRIVALS_SQL = f"""{_W}
SELECT CAST(year(FlightDate) AS INTEGER) AS anio, CAST(month(FlightDate) AS INTEGER) AS mes,
       Reporting_Airline AS aerolinea, count(*) AS vuelos,
       CAST(count_if(ArrDelayMinutes <= 15) AS BIGINT) AS a_tiempo,
       {_r("count_if(ArrDelayMinutes <= 15) * 100", "count(*)")} AS porcentaje_a_tiempo
FROM clean WHERE FlightDate IS NOT NULL AND ArrDelayMinutes IS NOT NULL GROUP BY 1, 2, 3"""
