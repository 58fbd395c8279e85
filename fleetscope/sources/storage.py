"""Where jobs write their tables: a fresh folder per run under the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no folder configured, a temporary folder is made and registered as the checkpoint folder,
    so single-machine runs work out of the box; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_KEY) or spark.conf.get(CHECKPOINT_KEY, None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="fleetscope-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job``."""
    return f"{shared_dir(spark)}/fleetscope/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def remove_at_end(spark: SparkSession, path: str) -> None:
    """Have the folder ``path``, made by this run, removed when the session's JVM ends."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)


def materialize(spark: SparkSession, df: DataFrame, job: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared store and return the table read back (cuts the lineage).

    The folder is removed when the session's JVM ends, so keep results by writing them elsewhere.
    """
    path = run_dir(spark, job)
    remove_at_end(spark, path)
    write_table(df, path, partition_by)
    return spark.read.parquet(path)


def laid_out(spark: SparkSession, df: DataFrame, keys: tuple[str, ...], placed: bool = False) -> DataFrame:
    """Store ``df`` in buckets of ``keys`` and return the table read back, which later steps read without a shuffle.

    Spark knows the layout of a bucketed table under adaptive execution too, unlike that of a checkpoint. Windows, groups
    and joins on a superset of ``keys`` then work on the stored rows in place. The table has as many buckets as a
    shuffle has partitions. Its files go when the session's JVM ends, its name in the catalog at once. With ``placed``
    the rows are already partitioned by ``keys`` and are written where they are.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path, name = run_dir(spark, "laid-out"), f"laid_out_{uuid.uuid4().hex}"
    remove_at_end(spark, path)
    writer = (df if placed else df.repartition(parts, *keys)).write.format("parquet").option("path", path)
    writer.bucketBy(parts, *keys).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def checkpointed(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` in the shared folder; runs the plan once.

    Several window and aggregate branches can read the result without scanning the raw files again, and a lost executor
    never forces a recomputation from them. The partitioning of ``df`` is forgotten; :func:`laid_out` keeps it.
    """
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/fleetscope/checkpoints")
    return df.checkpoint(eager=True)
