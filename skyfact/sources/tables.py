"""Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLIGHT_RECORDS = "flight_records"
AIRPORT_LOOKUP = "airport_lookup"
CARRIER_LOOKUP = "carrier_lookup"
ROTATION_RECORDS = "rotation_records"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw flight records as delivered."""
    return read_table(spark, data_dir, FLIGHT_RECORDS)


def airport_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, AIRPORT_LOOKUP)


def carrier_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CARRIER_LOOKUP)


def rotation_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records of aircraft whose legs of a day follow each other."""
    return read_table(spark, data_dir, ROTATION_RECORDS)
