"""Arrow batches in Python workers."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

#: Both sides of the exchange hold several batches, so long texts must not fill them by the ten thousand.
BATCH_BYTES = "8m"


def map_batches(df: DataFrame, run: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` in batches of bounded size, whose Python workers find this package at the driver's path if it isn't installed there."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    df.sparkSession.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    return df.mapInArrow(run, schema)
