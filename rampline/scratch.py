"""Store intermediate results in the cluster's shared folder so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rampline-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage with a reliable checkpoint."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_root(spark))
    return rows.checkpoint()


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return fs_path.getFileSystem(spark._jsc.hadoopConfiguration()), fs_path


def create_unique_folder(spark: SparkSession, parent_dir: str, prefix: str) -> str:
    """Create a uniquely named folder under ``parent_dir`` and return its path."""
    path = f"{parent_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, fs_path = hadoop_path(spark, path)
    fs.mkdirs(fs_path)
    return path


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, else a new shared folder that is deleted on application exit."""
    if out_dir is not None:
        return str(out_dir).rstrip("/")
    path = create_unique_folder(spark, get_shared_root(spark), "rampline")
    fs, fs_path = hadoop_path(spark, path)
    fs.deleteOnExit(fs_path)
    return path


def materialize_to_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in the shared folder, deleted on application exit.

    A checkpoint retains its plan's size estimate, which grows exponentially over repeated joins.
    A table reports its actual size, so use this for iterative joins.
    """
    spark = rows.sparkSession
    path = f"{resolve_output_folder(spark, None)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
