"""One-day forecasts of the mean afternoon temperature."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.pipeline import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbus.operators.climate import valid_kelvin
from nimbus.operators.seasonal import EXACT_KELVIN, HOURS, exact_mean

# Means over this many days before the forecast date tell how warm it has been lately.
DAYS_BACK = (2, 3, 7, 15, 30)
FEATURES = [f"last_{n}" for n in DAYS_BACK]


def afternoon_means(localized: DataFrame) -> DataFrame:
    """``station, local_date, kelvin``: the mean of each local afternoon."""
    kept = valid_kelvin(localized).filter(F.col("hour").between(*HOURS))
    days = kept.groupBy("station", F.to_date("ts_local").alias("local_date")).agg(F.sum(F.col("kelvin").cast(EXACT_KELVIN)).alias("total"), F.count("*").alias("n"))
    return days.select("station", "local_date", exact_mean("total", "n").alias("kelvin"))


def with_history(afternoons: DataFrame) -> DataFrame:
    """Dates that follow one with a mean, and what the days before them tell.

    Adds ``previous_kelvin`` and the difference of several recent means from
    it (``FEATURES``).  Only earlier dates are read.
    """
    day = F.date_diff("local_date", F.lit("1970-01-01").cast("date"))
    back = lambda n: Window.partitionBy("station").orderBy("day").rangeBetween(-n, -1)
    previous = F.max("kelvin").over(back(1))
    rows = afternoons.withColumn("day", day).withColumn("previous_kelvin", previous)
    for name, n in zip(FEATURES, DAYS_BACK):
        total = F.sum(F.col("kelvin").cast(EXACT_KELVIN)).over(back(n)).cast("double")
        rows = rows.withColumn(name, total / F.count("kelvin").over(back(n)) - F.col("previous_kelvin"))
    return rows.filter("previous_kelvin is not null").drop("day")


def learn(history: DataFrame, path: str) -> None:
    """Learn how the next afternoon departs from the previous one, and store the model under ``path``."""
    rows = history.withColumn("departure", F.col("kelvin") - F.col("previous_kelvin"))
    if rows.isEmpty():
        # without any history tomorrow is taken to be like today
        zeros = history.sparkSession.range(2).select(*[F.lit(0.0).alias(c) for c in FEATURES], F.lit(0.0).alias("departure"))
        rows = zeros
    regression = LinearRegression(featuresCol="features", labelCol="departure", predictionCol="predicted", solver="normal", regParam=1e-6)
    Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]).fit(rows).write().save(path)


def forecast(history: DataFrame, path: str) -> DataFrame:
    """``station, local_date, previous_kelvin, actual_kelvin, forecast_kelvin`` by the model stored under ``path``."""
    return PipelineModel.load(path).transform(history).select(
        "station", "local_date", "previous_kelvin", F.col("kelvin").alias("actual_kelvin"), (F.col("previous_kelvin") + F.col("predicted")).alias("forecast_kelvin")
    )


def mean_errors(forecasts: DataFrame) -> DataFrame:
    """``days, forecast_error, previous_error``: mean absolute errors of the forecast and of repeating the previous day."""
    off = lambda c: F.avg(F.abs(F.col(c) - F.col("actual_kelvin")))
    return forecasts.agg(F.count("*").alias("days"), off("forecast_kelvin").alias("forecast_error"), off("previous_kelvin").alias("previous_error"))
