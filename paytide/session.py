"""Session helpers: a configured local session and lineage cutting.

Iterative jobs (hire admission rounds, the committed-day fixed point) cut
their lineage by writing a Parquet table under the folder the session names
in ``spark.checkpoint.dir``; on a cluster that folder must be shared storage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"
READ_CONF = "spark.sql.files.maxPartitionBytes"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "paytide") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, ANSI, AQE)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Operation timestamps are wall-clock times stored as UTC; calendar dates of
    entries and HH:mm renderings are only right when the session reads them in
    UTC, so the jobs set it rather than depend on the caller's default.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def bound_tasks(spark: SparkSession) -> None:
    """Keep what a task holds in memory small, so that it neither spills nor sorts all its rows.

    Clock marks take a few bytes each in a file and many times that in sums by
    employee and week, so files are read in small pieces unless the session says
    otherwise. A task writes the rows of up to 64 days or months each to its folder as they come.
    """
    if spark.conf.get(READ_CONF, None) is None:
        spark.conf.set(READ_CONF, "16m")
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "64")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one only in local mode.

    The folder comes from ``spark.checkpoint.dir`` (or one already given to the
    SparkContext). Only when neither is set and the master is local is a fresh
    temporary folder created and registered; on a cluster an unset folder is an
    error, because a machine-local folder would not survive executor loss.
    """
    conf_dir = spark.conf.get(CHECKPOINT_CONF, None)
    sc_dir = spark.sparkContext.getCheckpointDir()
    if conf_dir:
        if not sc_dir:
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir
    if sc_dir:
        return sc_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running paytide jobs")
    path = tempfile.mkdtemp(prefix="paytide-ckpt-")
    spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own for a job's output under the checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/paytide-{name}-{uuid.uuid4().hex}"


class Materializer:
    """Writes intermediate DataFrames as Parquet under the checkpoint folder.

    Reading the written table back cuts the lineage (each loop round starts
    from files, not from a growing plan) and survives executor loss, unlike
    cached blocks. Each instance uses its own sub-folder.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{ensure_checkpoint_dir(spark).rstrip('/')}/paytide-{uuid.uuid4().hex}"
        self._n = 0

    def __call__(self, df: DataFrame, name: str) -> DataFrame:
        return self.counted(df, name)[0]

    def clear(self) -> None:
        """Delete the folder of this instance, once nothing reads its tables any more."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.root)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def counted(self, df: DataFrame, name: str, condition: Column | None = None) -> tuple[DataFrame, int]:
        """Materialize and return how many rows there are, or meet `condition`, observed while writing (no second job)."""
        self._n += 1
        path = f"{self.root}/{self._n:03d}-{name}"
        obs = Observation(f"rows-{self._n}")
        df.observe(obs, F.count_if(F.lit(True) if condition is None else condition).alias("n")).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path), int(obs.get["n"])
