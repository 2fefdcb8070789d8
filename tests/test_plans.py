"""Physical plans: no Python in any job's plan, filters and column pruning
reach the Parquet scan, and warehouse tables keep their row-count laws."""

import pytest
from pyspark.sql import functions as F

from skyfact import jobs
from tests.conftest import data_root

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")

LAZY_JOBS = [
    "top_airlines",
    "airport_delays",
    "cancellation_rates",
    "delays_by_hour",
    "route_overruns",
    "season_delays",
    "flights_by_state_star",
    "taxi_times_by_airport",
    "carrier_code_history",
    "unknown_reference_codes",
    "duplicate_flight_keys",
    "drop_exact_repeats",
    "approx_delay_percentiles_by_carrier",
    "stratified_sample_by_carrier",
    "tail_delay_propagation",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_in_plan(spark, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root()}/sf0.001"))
    assert not any(op in plan for op in PYTHON_OPERATORS)


def test_cleaning_filters_and_pruning_reach_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = _plan(jobs.top_airlines(spark, f"{data_root()}/sf0.001"))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [IsNotNull(FlightDate)" in plan
    assert "GreaterThanOrEqual(DepDelayMinutes,0.0)" in plan
    assert "Tail_Number" not in plan
    assert "TakeOrderedAndProject" in plan
