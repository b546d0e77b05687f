"""Repair of station names that match no known station exactly."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Unicode form NFC, lower case, single spaces inside and none around.

    Spark has no function for Unicode forms; names are few.
    """
    return names.str.normalize("NFC").str.lower().str.strip(" ").str.replace(" +", " ", regex=True)


def name_repairs(unplaced: DataFrame, stations: DataFrame, readings: DataFrame) -> DataFrame:
    """``header_name, station, candidates, readings`` for every likely repair.

    ``unplaced`` and ``stations`` have a ``station`` column; a name may have
    several candidates.  ``readings`` counts the rows of the given readings
    under exactly the header name.
    """
    names = unplaced.select(F.col("station").alias("header_name")).distinct().withColumn("plain", plain_name("header_name"))
    known = stations.select("station").distinct().withColumn("plain", plain_name("station"))
    pairs = names.join(known, "plain").select("header_name", "station")
    candidates = pairs.groupBy("header_name").agg(F.count(F.lit(1)).alias("candidates"))
    counted = readings.groupBy(F.col("station").alias("header_name")).agg(F.count(F.lit(1)).alias("readings"))
    return (
        pairs.join(candidates, "header_name")
        .join(counted, "header_name", "left")
        .select("header_name", "station", "candidates", F.coalesce("readings", F.lit(0)).alias("readings"))
    )
