"""Skew-safe joins of large fact rows to per-key dimensions.

One badge (employee document) may carry a large share of all clock rows. A
plain shuffle join sends every row of that key to one task. ``salted_join``
spreads each key of the large side over ``salts`` partitions and replicates
the (one-row-per-key) dimension ``salts`` times, so no task receives more
than about 1/salts of a hot key.

Where the other side has many rows for each key, copying all of them would
cost more than the shuffle. ``split_join`` splits and copies the busy keys alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_SALTS = 16


def salted_join(big: DataFrame, dim: DataFrame, key: str, how: str = "left",
                salts: int | None = None, spread: Column | None = None) -> DataFrame:
    """Join `big` to `dim` on `key`, splitting every key over `salts` partitions.

    `spread` is any column expression that varies between rows of one key
    (by default a hash of all columns of `big`); `dim` should hold few rows per
    key, since it is copied `salts` times: by default an eighth of the shuffle
    partitions, so that a key with an eighth of all rows fills each as others do.
    """
    salts = salts or max(LEAST_SALTS, int(big.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 8)
    spread = spread if spread is not None else F.hash(*[F.col(c) for c in big.columns])
    b = big.withColumn("_salt", F.pmod(spread, F.lit(salts)))
    d = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return b.join(d, [key, "_salt"], how).drop("_salt")


def busy_keys(rows: DataFrame, key: str) -> DataFrame:
    """(key, pieces) for each value of `key` that holds more rows than an even shuffle partition.

    There are fewer such values than shuffle partitions, whatever the data, and
    their pieces add up to less than twice that number, so the result is broadcast.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    even = rows.agg(F.count("*") / partitions).scalar()
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n"))
    return F.broadcast(counts.where(F.col("_n") > even).select(key, F.ceil(F.col("_n") / even).cast("int").alias("pieces")))


def split_join(big: DataFrame, other: DataFrame, keys: list[str], busy: DataFrame, spread: Column, how: str = "inner") -> DataFrame:
    """Join on `keys`, with the rows of each busy value of the first key split over its pieces.

    `busy` comes from `busy_keys`; `spread` varies between the rows of one key.
    """
    pieces = F.coalesce("pieces", F.lit(1))
    b = big.join(busy, keys[0], "left").withColumn("_piece", F.pmod(spread, pieces)).drop("pieces")
    o = other.join(busy, keys[0], "left").withColumn("_piece", F.explode(F.sequence(F.lit(0), pieces - 1))).drop("pieces")
    return b.join(o, [*keys, "_piece"], how).drop("_piece")
