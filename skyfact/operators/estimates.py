"""Estimates with bounded error and sampling over cleaned flights.

Quantiles use Spark's mergeable Greenwald-Khanna summaries
(``percentile_approx``) and distinct counts use HyperLogLog++
(``approx_count_distinct``); both combine partial sketches map-side, so
memory per group is fixed however large the group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfact.operators.cleaning import CLEANED_ROWS_SQL as _CLEAN


def _rows():
    """Row count of a group."""
    return F.count(F.lit(1))


def approx_delay_percentiles_by_carrier(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile departure delay per carrier; the
    rank error is at most ``vuelos / accuracy``."""
    p = F.percentile_approx("DepDelayMinutes", [0.5, 0.9, 0.99], accuracy)
    return (
        clean.where(F.col("DepDelayMinutes").isNotNull())
        .groupBy(F.col("Reporting_Airline").alias("aerolinea"))
        .agg(_rows().alias("vuelos"), p.alias("_p"))
        .select("aerolinea", "vuelos", *[F.col("_p")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def approx_distinct_tails_by_carrier(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct aircraft per carrier (relative standard
    deviation ``rsd``)."""
    return (
        clean.where(F.col("Tail_Number").isNotNull())
        .groupBy(F.col("Reporting_Airline").alias("aerolinea"))
        .agg(_rows().alias("vuelos"), F.approx_count_distinct("Tail_Number", rsd).alias("matriculas_aprox"))
    )


def approx_distinct_routes_by_month(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct directed routes flown per month."""
    d = F.col("FlightDate")
    return (
        clean.where(d.isNotNull())
        .groupBy(F.year(d).cast("int").alias("anio"), F.month(d).cast("int").alias("mes"))
        .agg(
            _rows().alias("vuelos"),
            F.approx_count_distinct(F.struct("Origin", "Dest"), rsd).alias("rutas_aprox"),
        )
    )


def approx_route_heavy_hitters(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Directed routes carrying at least ``share`` of all flights.

    Routes are bounded by airport pairs, so an exact per-route count (with a
    map-side combine) is as cheap as a sketch and has no error; the total
    is a scalar over the grouped counts.
    """
    counts = clean.groupBy(F.col("Origin").alias("origen"), F.col("Dest").alias("destino")).agg(
        _rows().alias("vuelos_aprox")
    )
    total = counts.select(F.sum("vuelos_aprox")).scalar()
    return counts.withColumn("_total", total).where(F.col("vuelos_aprox") >= F.col("_total") * F.lit(share)).drop(
        "_total"
    )


def stratified_sample_by_carrier(clean: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample keeping each flight with probability ``fraction``,
    independently within every carrier.

    The draw is a hash of the row index and the seed, so the same seed gives
    the same sample whatever the partitioning or a task retry.
    """
    scale = 1 << 30
    u = F.pmod(F.xxhash64(F.col("row_idx"), F.lit(seed)), F.lit(scale))
    return clean.where(u < F.lit(int(fraction * scale))).select(
        "row_idx", F.col("Reporting_Airline").alias("aerolinea")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Exact counterparts used by tests to bound the estimates.

EXACT_ROUTE_COUNTS_SQL = f"""WITH clean AS ({_CLEAN})
SELECT Origin AS origen, Dest AS destino, count(*) AS vuelos, (SELECT count(*) FROM clean) AS total
FROM clean GROUP BY 1, 2"""
