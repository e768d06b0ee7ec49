"""Where jobs keep the tables, checkpoints and stream state they write.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``; the
session's setting is always used when present.  Only a local session without
that setting gets a fresh folder of its own, so nothing written ever lands on
a machine-local disk of a cluster node.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a fresh local folder only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="matchmart-checkpoints-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder for one run's outputs under the checkpoint root."""
    return f"{checkpoint_root(spark)}/matchmart/{purpose}/run-{uuid.uuid4().hex}"


_SHIPPED_ATTR = "_matchmart_shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (like ``--py-files``).

    Needed only by the steps that run Python on executors (the API source and
    the stateful stream); done once per SparkContext.  When the package is
    installed on the workers already this is harmless.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, _SHIPPED_ATTR, False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="matchmart-pyfiles-")
    archive = os.path.join(out_dir, "matchmart.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    setattr(sc, _SHIPPED_ATTR, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if there is no such folder."""
    if not path_exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(folder)]


def stream_table(reader: DataStreamReader, spark: SparkSession, path: str) -> DataFrame:
    """Read the table at ``path`` as a stream, be it one file or a folder that part files are added to.

    Streams watch folders only, so a single file is picked out of its folder by name.
    """
    table = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(table).isFile():
        return reader.option("pathGlobFilter", table.getName()).parquet(table.getParent().toString())
    return reader.parquet(path)
