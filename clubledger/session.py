"""Session helpers: where jobs may write, and a default local session for command-line use."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage; jobs never fall back to a
    machine-local folder there. Only a local-mode session without the setting
    gets a fresh private folder, which is then registered as its checkpoint dir.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs that write"
        )
    root = tempfile.mkdtemp(prefix="clubledger-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-before-used folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/clubledger/{purpose}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``Dataset.checkpoint`` has a reliable folder to write to."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint root and read it back.

    Cuts the plan like ``checkpoint()`` does, but also drops the constraints that
    Spark carries over from a checkpointed plan, whose number explodes in loops.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, work_dir: str) -> None:
    """Delete a folder that ``new_work_dir`` named earlier in this run."""
    p = spark._jvm.org.apache.hadoop.fs.Path(work_dir)
    p.getFileSystem(spark._jsc.hadoopConfiguration()).delete(p, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the store that ``path`` names."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def stored_files(spark: SparkSession, path: str) -> tuple[tuple[str, int, int], ...]:
    """Path, size and modification time of every file under ``path``, which change when the table does."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(p, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))


def local_session(app: str = "clubledger", cores: int = 8) -> SparkSession:
    """A local session tuned for small data; clusters configure their own."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
