"""Session construction and the shared working folder.

Jobs that write tables or cut lineage need a folder every executor can
reach.  The cluster names it in ``spark.checkpoint.dir``; we read it from
the session.  Only a local-mode session (tests, a laptop) may fall back to
a fresh folder of its own.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app: str = "candlewick",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings every job here assumes.

    UTC session time (dates are UTC calendar days), adaptive execution with
    partition coalescing and skew-join splitting, and Arrow for pandas UDFs.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               # Window stages are CPU-bound: keep small shuffles spread over
               # the cores instead of coalescing them into one or two tasks.
               .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Uses ``spark.checkpoint.dir`` when the session names one.  A local-mode
    session without it gets a new folder, remembered as the context's
    checkpoint folder.  A cluster session without it is an error: a
    machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not path and sc.getCheckpointDir() is None and not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path or tempfile.mkdtemp(prefix="candlewick-"))
    return path or sc.getCheckpointDir()


def _hadoop(spark: SparkSession, path: str):
    """The Hadoop path object of ``path`` and the filesystem that holds it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its own filesystem (any URI Spark can read)."""
    target, fs = _hadoop(spark, path)
    return fs.exists(target)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job run."""
    path = f"{shared_dir(spark).rstrip('/')}/candlewick/{name}-{uuid.uuid4().hex[:12]}"
    target, fs = _hadoop(spark, path)
    fs.mkdirs(target)
    return path


def materialize(df, name: str = "stage"):
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Used at stage boundaries (feature rows, ledgers) that later steps read
    more than once: the stage runs once, later plans start from its files
    (columnar, so they read only the columns they use), and a lost executor
    recomputes only from those files.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def store_by_key(df, key: str, name: str = "stage"):
    """Like ``materialize``, as a table bucketed by ``key``: joins on it move only the other side.

    The table's name stays in the session's catalog; its files are in the shared folder.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_work_dir(spark, name)
    table = path.rsplit("/", 1)[1].replace("-", "_")
    df.repartition(parts, key).write.bucketBy(parts, key).option("path", path).mode("overwrite").saveAsTable(table)
    return spark.table(table)


_SHIPPED_CONF = "spark.candlewick.shipped"
#: Rows vary from a few bytes to whole books, so their number does not bound what a Python worker holds.
_BATCH_CONF, _BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (like ``--py-files``).

    Needed by the steps that run Python on executors.  Zips the installed
    package once per Spark context and writes the archive to the shared
    folder through Spark's own filesystem layer, so any URI works.  Also
    bounds the bytes of a batch sent to Python, unless the session does.
    """
    if spark.conf.get(_SHIPPED_CONF, "") == spark.sparkContext.applicationId:
        return
    import candlewick
    pkg_dir = os.path.dirname(os.path.abspath(candlewick.__file__))
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    out = f"{new_work_dir(spark, 'pyfiles')}/candlewick.zip"
    target, fs = _hadoop(spark, out)
    stream = fs.create(target)
    stream.write(bytearray(packed.getvalue()))
    stream.close()
    spark.sparkContext.addPyFile(out)
    spark.conf.set(_SHIPPED_CONF, spark.sparkContext.applicationId)
    if spark.sparkContext.getConf().get(_BATCH_CONF) is None:
        spark.conf.set(_BATCH_CONF, _BATCH_BYTES)
