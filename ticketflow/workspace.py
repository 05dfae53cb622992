"""Where jobs keep the tables they write.

Stored outputs, restart state and intermediate tables live under the shared folder the cluster
names in ``spark.checkpoint.dir``. Only a local session without that setting gets a fresh folder
of its own; a cluster session without it is an error, since a machine-local folder would not be
visible to the other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql.utils import AnalysisException

#: How stored tables are compressed. Ids fill most of them, which Spark's default codec hardly makes smaller.
PACKED = "zstd"


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stored jobs")
    root = tempfile.mkdtemp(prefix="ticketflow-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, job: str, fresh: bool = True) -> str:
    """A folder for one job; ``fresh`` gives a new one per call, else a stable one per job."""
    base = f"{shared_root(spark)}/ticketflow/{job}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base


def exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """Whether a table (or marker) has been written at ``path``."""
    try:
        spark.read.format(fmt).load(path).limit(0).collect()
        return True
    except AnalysisException:
        return False
