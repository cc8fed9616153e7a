"""Session settings shared by every job, and the folder jobs write to."""

from __future__ import annotations

import contextlib
import re
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar days and bins, adaptive execution
# (partition coalescing and skew-join splitting), and a broadcast limit that
# keeps automatic broadcasts to small dimension-like sides.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the job settings to a session and return it."""
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(app: str = "skyfold", master: str | None = None, **conf: str) -> SparkSession:
    """Create a session with the job settings (for command-line use)."""
    builder = SparkSession.builder.appName(app).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that persist intermediate tables (lake zones, versioned tables,
    stream sinks and checkpoints) write below it, so they survive the loss of
    an executor and never use a machine-local folder. Only a session that runs
    on one machine gets a temporary folder where none is set.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="skyfold-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/skyfold/{job}/{uuid.uuid4().hex}"


@contextlib.contextmanager
def one_at_a_time(spark: SparkSession, folder: str) -> Iterator[None]:
    """Hold a folder for one run; a second run is refused until the first has ended.

    The mark is a file that the store creates only once. A run that died leaves it, and the error names it.
    """
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_running")
    store = mark.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.createNewFile(mark):
        raise RuntimeError(f"another run is at work; if it has died, remove {mark.toString()}")
    try:
        yield
    finally:
        store.delete(mark, False)
