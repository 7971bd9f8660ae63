"""Where jobs read their tables and write their outputs.

Outputs, stream checkpoints and table versions live under the shared folder
the cluster names in ``spark.checkpoint.dir``. Only when that setting is
missing on a local session (tests, a laptop) is a fresh local folder made and
registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for outputs and checkpoints (``spark.checkpoint.dir``)."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="lakelens-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder, unique to this run, for the outputs of ``job``."""
    return f"{shared_dir(spark)}/lakelens/{job}/{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


VERSION_COLUMN = "_version"


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Highest version completely written under ``root``, or None if there is none."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    path = hadoop.Path(root)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    done = files.globStatus(hadoop.Path(f"{root}/{VERSION_COLUMN}=*/_SUCCESS")) if files.exists(path) else []
    return max((int(f.getPath().getParent().getName().split("=")[1]) for f in done), default=None)


def read_version(
    spark: SparkSession, root: str, version: int | None = None, fmt: str = "parquet", schema=None
) -> DataFrame:
    """One version of a versioned table (the latest by default)."""
    if version is None:
        version = latest_version(spark, root)
        if version is None:
            raise FileNotFoundError(f"no version written under {root}")
    reader = spark.read.format(fmt)
    return (reader.schema(schema) if schema is not None else reader).load(f"{root}/{VERSION_COLUMN}={version}")


def write_version(df: DataFrame, root: str, fmt: str = "parquet") -> int:
    """Write ``df`` as the next version of the table at ``root`` and return its number.

    Every version has a folder of its own, so nothing already written is
    replaced or removed, and a table without rows keeps its schema.
    """
    last = latest_version(df.sparkSession, root)
    version = 0 if last is None else last + 1
    df.write.format(fmt).save(f"{root}/{VERSION_COLUMN}={version}")
    return version


def table_files(folder: str, name: str) -> str:
    """A path pattern matching the file (or folder) of table ``name``, for file stream sources.

    Stream sources need a folder or a pattern; the pattern lets a stream read
    one table's files from a folder that holds several tables.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"
