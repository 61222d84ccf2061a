"""Where jobs write intermediate tables.

Everything that must survive a lost executor is written as Parquet in a
folder that all executors share: the one named in ``spark.checkpoint.dir``,
or the warehouse folder where that setting is absent. Folders made here are
removed when the Python process ends, or earlier by :func:`discard`.
"""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_made: dict[str, SparkSession] = {}

#: Has Spark remove a query's shuffle files as soon as the query ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_root(spark: SparkSession) -> str:
    """The folder for intermediate tables that driver and executors share."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir')}/_intermediate").rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables."""
    folder = f"{shared_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"
    _made[folder] = spark
    return folder


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Run what is inside with another value of a session setting."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Compute ``df`` once into a Parquet table of its own and return that
    table, so that several outputs can be derived without recomputing it and
    a lost executor does not replay the whole plan. What was shuffled for it is
    freed at once, so that jobs of many steps don't fill the disks."""
    spark = df.sparkSession
    folder = new_run_folder(spark, name)
    with setting(spark, FREE_SHUFFLES, "true"):
        df.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def discard(*tables: DataFrame) -> None:
    """Remove tables returned by :func:`materialize` that nothing reads any more."""
    for table in tables:
        files = table.inputFiles()
        for folder in [f for f in _made if files and f"{f.split(':', 1)[-1]}/" in files[0]]:
            _remove(folder)


def _remove(folder: str) -> None:
    spark = _made.pop(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


@atexit.register
def _remove_all() -> None:
    for folder in list(_made):
        try:
            _remove(folder)
        except Exception:  # the JVM has ended before Python: nothing can be removed any more
            return
