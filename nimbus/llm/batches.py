"""Arrow batches for tables with long texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

BATCH_BYTES = 4 << 20
_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(df: DataFrame, function: Callable, schema) -> DataFrame:
    """``df.mapInArrow`` with batches of about ``BATCH_BYTES``.

    Spark's own limit is 64 MB, of which an executor holds several copies per
    task.  It is read when a job starts, so it is lowered for the session.
    """
    conf = df.sparkSession.conf
    if int(str(conf.get(_LIMIT)).rstrip("b")) > BATCH_BYTES:
        conf.set(_LIMIT, str(BATCH_BYTES))
    return df.mapInArrow(function, schema)
