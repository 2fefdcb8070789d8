"""A model of the significant-delay flag from a flight's schedule.

Spark ML logistic regression over one-hot encoded carrier, origin,
destination, scheduled departure hour, month and weekday plus scheduled
duration and distance. Training and scoring are distributed; no actual
times, delays or causes are used as features.
"""

from __future__ import annotations

import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfact.functions.expressions import clock_hour, iso_weekday

CATEGORICAL = ["carrier", "origin", "dest", "hour", "month", "weekday"]
NUMERIC = ["sched_minutes", "distance"]


def schedule_features(clean: DataFrame) -> DataFrame:
    """Schedule-only features of dated cleaned flights, with the label."""
    d = F.col("FlightDate")
    return clean.where(d.isNotNull()).select(
        "row_idx",
        d.alias("flight_date"),
        F.col("RetrasoImportante").cast("double").alias("label"),
        F.coalesce(F.col("Reporting_Airline"), F.lit("")).alias("carrier"),
        F.col("OriginAirportID").cast("string").alias("origin"),
        F.col("DestAirportID").cast("string").alias("dest"),
        F.coalesce(clock_hour("CRSDepTime"), F.lit(-1)).cast("string").alias("hour"),
        F.month(d).cast("string").alias("month"),
        iso_weekday(d).cast("string").alias("weekday"),
        F.coalesce(F.col("CRSElapsedTime"), F.lit(0.0)).alias("sched_minutes"),
        F.coalesce(F.col("Distance"), F.lit(0.0)).alias("distance"),
    )


def delay_model_pipeline(reg: float = 0.001, max_iter: int = 50) -> Pipeline:
    idx = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_i" for c in CATEGORICAL], handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=max_iter)
    return Pipeline(stages=[idx, ohe, vec, lr])


def delay_flag_model(clean: DataFrame, score_year: int = 2022) -> DataFrame:
    """Train on flights dated before ``score_year`` and return the predicted
    probability of a significant departure delay for every flight dated in
    ``score_year``: (row_idx, prob). Without flights to learn from or to score
    the result is empty."""
    feats = schedule_features(clean)
    start = datetime.date(score_year, 1, 1)
    end = datetime.date(score_year + 1, 1, 1)
    train = feats.where(F.col("flight_date") < F.lit(start))
    score = feats.where((F.col("flight_date") >= F.lit(start)) & (F.col("flight_date") < F.lit(end)))
    if train.isEmpty() or score.isEmpty():
        return score.limit(0).select("row_idx", F.lit(0.0).alias("prob"))
    model = delay_model_pipeline().fit(train)
    return model.transform(score).select("row_idx", vector_to_array("probability")[1].alias("prob"))
