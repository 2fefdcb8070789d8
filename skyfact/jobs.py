"""Runnable jobs: each takes a session and a data folder holding the
Parquet tables (``flight_records``, ``airport_lookup``, ``carrier_lookup``)
and returns its result as a DataFrame.

These are thin: they read the tables, apply the cleaning the job needs and
call the operator that does the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfact.operators import cleaning, dimensions, estimates, facts, model, network, quality, repairs, reports, star
from skyfact.plans import incremental, refresh, warehouse
from skyfact.schema import known_first
from skyfact.session import fresh_work_path
from skyfact.sources.parquet import first_rows, read_written_table, write_table
from skyfact.sources.tables import airport_lookup, carrier_lookup, flight_records, rotation_records


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned flight rows of ``data_dir`` (lazy; not written)."""
    return cleaning.clean_flights(flight_records(spark, data_dir))


# ------------------------------------------------------------- warehouse tables


def fact_vuelos(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.fact_vuelos(cleaned(spark, data_dir))


def fact_operaciones_aeropuertos(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.fact_operaciones_aeropuertos(cleaned(spark, data_dir))


def dim_aerolinea(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_aerolinea(cleaned(spark, data_dir))


def dim_aeropuerto(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_aeropuerto(cleaned(spark, data_dir))


def dim_tiempo(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_tiempo(cleaned(spark, data_dir))


def dim_cancelacion(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_cancelacion(cleaned(spark, data_dir))


def dim_desviaciones(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_desviaciones(cleaned(spark, data_dir))


def dim_retraso(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_retraso(cleaned(spark, data_dir))


# ------------------------------------------------------------- reports


def top_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_airlines(cleaned(spark, data_dir))


def airport_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.airport_delays(cleaned(spark, data_dir))


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cancellation_rates(cleaned(spark, data_dir))


def delays_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delays_by_hour(cleaned(spark, data_dir))


def route_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.route_overruns(cleaned(spark, data_dir))


def cancellation_reasons_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cancellation_reasons_by_carrier(flight_records(spark, data_dir))


def overnight_flights_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.overnight_flights_by_carrier(cleaned(spark, data_dir))


def hour_carrier_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hour_carrier_delays(cleaned(spark, data_dir))


def carrier_rank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.carrier_rank_by_month(cleaned(spark, data_dir))


def carrier_monthly_ontime(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.carrier_monthly_ontime(cleaned(spark, data_dir))


def carrier_ontime_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time arrival rate per carrier and month."""
    return reports.carrier_ontime_arrivals(cleaned(spark, data_dir))


def carrier_delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.carrier_delay_causes(cleaned(spark, data_dir))


def airport_departure_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.airport_departure_shares(cleaned(spark, data_dir))


def dest_airport_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dest_airport_arrivals(cleaned(spark, data_dir))


def taxi_times_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.taxi_times_by_airport(cleaned(spark, data_dir))


def airport_dimension_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.airport_dimension_full(airport_lookup(spark, data_dir), cleaned(spark, data_dir))


def arrival_delay_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.arrival_delay_by_route(cleaned(spark, data_dir))


def route_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.route_volume(cleaned(spark, data_dir))


def distance_band_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distance_band_delays(cleaned(spark, data_dir))


def weekday_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekday_delays(cleaned(spark, data_dir))


def tail_daily_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tail_daily_legs(cleaned(spark, data_dir))


def tail_delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delays carried over between an aircraft's legs, from the latest version
    of each leg in the rotation records."""
    clean = cleaning.clean_flights(rotation_records(spark, data_dir))
    return reports.tail_delay_propagation(incremental.latest_by_key(clean, reports.LEG_KEY))


def carrier_delay_like_for_like(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.carrier_delay_like_for_like(cleaned(spark, data_dir))


def rebook_cancelled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rebook_cancelled_flights(flight_records(spark, data_dir))


def operations_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.operations_cube(cleaned(spark, data_dir))


def monthly_cancellation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_cancellation_trend(flight_records(spark, data_dir))


# ------------------------------------------------------------- star-schema reports


def season_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.season_delays(cleaned(spark, data_dir))


def flights_by_state_star(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.flights_by_state_star(cleaned(spark, data_dir))


def severe_delay_rate_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.severe_delay_rate_by_airport(cleaned(spark, data_dir))


def busiest_airport_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.busiest_airport_days(cleaned(spark, data_dir))


def delay_causes_by_airport_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.delay_causes_by_airport_month(cleaned(spark, data_dir))


def diversion_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.diversion_airports(cleaned(spark, data_dir), airport_lookup(spark, data_dir))


def delay_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.delay_category_counts(cleaned(spark, data_dir))


def carrier_code_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.carrier_code_history(cleaned(spark, data_dir), carrier_lookup(spark, data_dir))


def flight_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.flight_dimension_keys(cleaned(spark, data_dir))


def airline_dimension_lookup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.airline_dimension_lookup_check(cleaned(spark, data_dir), carrier_lookup(spark, data_dir))


# ------------------------------------------------------------- cleaning outcome


def quarantine_rejected_flights(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the quarantine table and return it read back."""
    path = target or fresh_work_path(spark, "quarantine")
    write_table(cleaning.quarantine_rejected_flights(flight_records(spark, data_dir)), path)
    return spark.read.parquet(path)


# ------------------------------------------------------------- data checks on raw records


def drop_exact_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.drop_exact_repeats(flight_records(spark, data_dir))


def unknown_reference_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unknown_reference_codes(
        flight_records(spark, data_dir), airport_lookup(spark, data_dir), carrier_lookup(spark, data_dir)
    )


def route_distance_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.route_distance_conflicts(flight_records(spark, data_dir))


def duplicate_flight_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_flight_keys(flight_records(spark, data_dir))


def flight_correction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.flight_correction_log(flight_records(spark, data_dir))


def delivery_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.delivery_file_report(flight_records(spark, data_dir))


def null_profile_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile_by_column(flight_records(spark, data_dir))


def bad_date_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.bad_date_values(flight_records(spark, data_dir))


def clock_value_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clock_value_anomalies(flight_records(spark, data_dir))


def calendar_column_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.calendar_column_consistency(flight_records(spark, data_dir))


def cause_sum_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.cause_sum_check(flight_records(spark, data_dir))


# ------------------------------------------------------------- estimates, network, model


def approx_delay_percentiles_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_delay_percentiles_by_carrier(cleaned(spark, data_dir))


def approx_distinct_tails_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_distinct_tails_by_carrier(cleaned(spark, data_dir))


def approx_distinct_routes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_distinct_routes_by_month(cleaned(spark, data_dir))


def approx_route_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_route_heavy_hitters(cleaned(spark, data_dir))


def stratified_sample_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.stratified_sample_by_carrier(cleaned(spark, data_dir))


def airport_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.airport_reachability(cleaned(spark, data_dir))


def min_hops_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.min_hops_from_hub(cleaned(spark, data_dir))


def airport_hub_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.airport_hub_scores(cleaned(spark, data_dir))


def delay_flag_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.delay_flag_model(cleaned(spark, data_dir))


# ------------------------------------------------------------- jobs that write
# Output goes to the folder ``target``. Without one it goes to a new folder
# under the session's shared checkpoint folder (``spark.checkpoint.dir``).


def clean_flights(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Clean, write the cleaned table, and return it read back and checked."""
    return warehouse.clean_and_write(flight_records(spark, data_dir), target or fresh_work_path(spark, "clean_flights"))


def repair_flight_records(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Repair raw records from the lookups, clean them, write the table, and
    return it read back."""
    repaired = repairs.repair_flight_records(flight_records(spark, data_dir), airport_lookup(spark, data_dir), carrier_lookup(spark, data_dir))
    clean = warehouse.clean_and_write(repaired, target or fresh_work_path(spark, "repaired_flights"))
    return known_first(clean, [c for c in clean.columns if c != "reparadas"])


def clean_stage_round_trip(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stage cleaned flights as gzip CSV part files and read the stage back."""
    return warehouse.stage_round_trip(cleaned(spark, data_dir), target or fresh_work_path(spark, "clean_stage"))


def preview_clean_rows(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the cleaned table, then read back its first 1,000 rows in
    source order with the declared types."""
    path = target or fresh_work_path(spark, "clean_flights")
    write_table(cleaning.clean_flights(flight_records(spark, data_dir)), path)
    return first_rows(read_written_table(spark, path), 1000)


def export_warehouse(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Clean once, then build the warehouse from the written cleaned table
    and export each non-empty table as a header CSV folder."""
    base = target or fresh_work_path(spark, "warehouse_export")
    clean = warehouse.clean_and_write(flight_records(spark, data_dir), f"{base}/clean_flights")
    return warehouse.export_warehouse(clean, f"{base}/tables")


def incremental_clean_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Clean the delivery files that ``target`` doesn't hold yet, one commit
    per file, and return all committed rows."""
    path = target or fresh_work_path(spark, "incremental_clean")
    incremental.incremental_clean_load(flight_records(spark, data_dir), path)
    return incremental.read_committed(spark, path)


def upsert_latest_flights(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge all cleaned flights into the current-state table by natural key."""
    return incremental.merge_into(spark, target or fresh_work_path(spark, "current_flights"), cleaned(spark, data_dir))


def refresh_warehouse(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Bring the warehouse at ``target`` up to date with the delivery files
    that it hasn't applied, and return its airport-day operations."""
    path = target or fresh_work_path(spark, "warehouse")
    refresh.apply_deliveries(flight_records(spark, data_dir), path)
    return refresh.read_operations(spark, path)
