"""Session helpers: the shared work folder for checkpoints and written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. Only when that setting is
    absent is a new folder under Hadoop's temporary folder registered, on the
    cluster's default file system, which all executors reach.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        hadoop = spark.sparkContext._jsc.hadoopConfiguration()
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{hadoop.get('hadoop.tmp.dir')}/shoppulse-{uuid.uuid4().hex}")
        root = folder.getFileSystem(hadoop).makeQualified(folder).toString()
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the work root for one run of ``job``."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system Spark writes to."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def remove_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder; callers pass only folders that they made themselves in the same run."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]



def materialize(df):
    """Compute ``df`` once and cut its lineage (reliable checkpoint in the work folder).

    Used at branch points: when one intermediate result feeds several parts
    of a plan, the expensive work below it (parsing raw bodies) runs once, and
    a lost executor recomputes from the checkpoint rather than from the raw
    input.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df, path: str, partition_by: list[str] | None = None, cluster_by: list[str] | None = None):
    """Write ``df`` as Parquet at ``path`` (dynamic partition overwrite) and return the table read back.

    Partitioned tables are range-clustered on (partition columns, cluster
    columns) so each partition gets few files; only the partitions present in
    ``df`` are replaced.
    """
    spark = df.sparkSession
    out = df
    if partition_by:
        out = out.repartitionByRange(*(partition_by + (cluster_by or [])))
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


__all__ = ["work_root", "run_dir", "path_exists", "list_dirs", "remove_dir", "materialize", "written"]
