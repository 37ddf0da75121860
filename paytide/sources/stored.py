"""Tables that jobs have written: read with a declared schema, empty while absent."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The rows stored at `path`; none if nothing is there yet. Any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
