"""Tables between the stages of one job, and Arrow batches of bounded size."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from paytide.session import ensure_checkpoint_dir

SLICE_BYTES = 4 << 20


class Stages:
    """Writes intermediate tables into a folder of its own under ``spark.checkpoint.dir``.

    A written table cuts the lineage, survives lost executors and lets the next
    join shuffle both of its sides, so that Spark can split a hot key.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/stages-{uuid.uuid4().hex}"

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        return self.measured(df, name)[0]

    def measured(self, df: DataFrame, name: str, **figures: Column) -> tuple[DataFrame, dict]:
        """The table as stored, with aggregates over its rows taken while they were written."""
        path = f"{self.folder}/{name}"
        seen = Observation() if figures else None
        out = df.observe(seen, *[c.alias(k) for k, c in figures.items()]) if figures else df
        out.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path), seen.get if figures else {}


def sliced(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose `column` holds about `size` bytes, or one longer value alone."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for i, n in enumerate(lengths):
            if i > start and held + n > size:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n
        if start < len(lengths):
            yield batch.slice(start)
