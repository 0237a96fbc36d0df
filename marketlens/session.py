"""Session helpers: where jobs keep the tables they write.

Jobs that persist tables (typed loads, the master table, exports, stream
state) write under the shared folder the cluster names in
``spark.checkpoint.dir``. The library never invents a local folder: if the
setting is missing the job stops with a clear message.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables this library writes (``spark.checkpoint.dir``)."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running "
                           "jobs that write tables")
    return path.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """Folder for one job's outputs under the shared work folder."""
    return f"{work_dir(spark)}/marketlens/{name}"


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run's table, so no run touches what an earlier one returned."""
    return f"{job_dir(spark, name)}/{uuid.uuid4().hex}"


def dataset_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """The one folder where a job keeps its output for a dataset; each run replaces what is there."""
    return f"{job_dir(spark, name)}/{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:12]}"


@contextmanager
def scratch_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """A new shared folder for one run's intermediate tables, removed when the run ends."""
    path = run_dir(spark, name)
    try:
        yield path
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def recommended_conf() -> dict[str, str]:
    """Settings the jobs are written for: adaptive execution with skew-join splitting."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
