"""Writers of the stored datasets, the shared work folder, and file-system moves.

File-system calls go through the Hadoop FileSystem of the path, so the same
code works on a local folder, HDFS or an object store.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens import schemas

# Rows per written file, as the ingest flushes them.
MAX_ROWS_PER_FILE = 5000


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Taken from `spark.checkpoint.dir`; it must be reachable from every executor.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path (not yet created) for one run of job `name`."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_work_dir(spark)}/chainlens/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


class Workspace:
    """A fresh folder in the cluster's shared work folder for one run's intermediate tables.

    A written table cuts the lineage: what has been computed once survives the
    loss of executors and is never computed again.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self._count = spark, new_run_dir(spark, name), 0

    def write(self, df: DataFrame) -> DataFrame:
        """`df` written as Parquet and read back."""
        self._count += 1
        path = f"{self.folder}/{self._count:03d}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def read_folders(spark: SparkSession, root: str, schema, column: str, values: set[int]) -> DataFrame:
    """Rows under `root/chain=.../<column>=<value>/` for the given values; other folders aren't listed."""
    folders = f"{root}/chain=*/{column}={{{','.join(map(str, sorted(values)))}}}"
    fs, p = _fs(spark, folders)
    if not fs.globStatus(p):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(folders)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if not fs.rename(s, d):
        raise RuntimeError(f"could not move {src} to {dst}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file that shows up under its name only when it is whole."""
    fs, target = _fs(spark, path)
    part = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{target.getParent()}/.{uuid.uuid4().hex}")
    out = fs.create(part, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    if not fs.rename(part, target):
        raise RuntimeError(f"could not write {path}")


def remove(spark: SparkSession, folder: str) -> None:
    """Delete a folder; callers pass only those that they made in the same run."""
    fs, p = _fs(spark, folder)
    fs.delete(p, True)


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in `folder`, but for hidden ones; none if there is no such folder."""
    fs, p = _fs(spark, folder)
    names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
    return [n for n in names if not n.startswith((".", "_"))]


def has_parquet(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists and holds at least one data file."""
    if not path_exists(spark, path):
        return False
    fs, p = _fs(spark, path)
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if name.endswith(".parquet"):
            return True
    return False


def write_block_times(rows: DataFrame, root: str, max_rows: int = MAX_ROWS_PER_FILE,
                      mode: str = "append") -> None:
    """Append block_times rows under `root/chain=<chain>/date=<date>/`.

    One task per (chain, date): a day holds at most one block per slot, so a
    task's size is bounded by the chain's block rate, not by the table. Files
    are sorted by height so their min/max statistics skip data on range reads,
    and hold at most `max_rows` rows. Empty input writes nothing.
    """
    (
        rows.select(*schemas.BLOCK_TIMES_COLUMNS)
        .repartition("chain", "date")
        .sortWithinPartitions("chain", "date", "block_number")
        .write.mode(mode)
        .option("maxRecordsPerFile", max_rows)
        .partitionBy("chain", "date")
        .parquet(root)
    )


def write_offline_operators(rows: DataFrame, root: str, mode: str = "append") -> None:
    """Append offline_operators rows under `root/date=<date>/`, sorted by height."""
    (
        rows.select(*schemas.OFFLINE_OPERATORS_COLUMNS)
        .repartition("date")
        .sortWithinPartitions("date", "block_number", "domain_id", "operator_id")
        .write.mode(mode)
        .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        .partitionBy("date")
        .parquet(root)
    )


def read_written_block_times(spark: SparkSession, root: str, ingestion_ts_ms: int) -> DataFrame:
    """The block_times rows one run wrote, identified by its ingestion time."""
    if not has_parquet(spark, root):
        return spark.createDataFrame([], schemas.BLOCK_TIMES)
    df = spark.read.schema(schemas.BLOCK_TIMES).parquet(root)
    return df.where(F.col("ingestion_ts_ms") == F.lit(ingestion_ts_ms)).select(
        *schemas.BLOCK_TIMES_COLUMNS
    )


def read_written_offline(spark: SparkSession, root: str, ingestion_ts_ms: int) -> DataFrame:
    """The offline_operators rows one run wrote, identified by its ingestion time."""
    if not has_parquet(spark, root):
        return spark.createDataFrame([], schemas.OFFLINE_OPERATORS)
    df = spark.read.schema(schemas.OFFLINE_OPERATORS).parquet(root)
    return df.where(F.col("ingestion_ts_ms") == F.lit(ingestion_ts_ms)).select(
        *schemas.OFFLINE_OPERATORS_COLUMNS
    )


def now_ms() -> int:
    return int(time.time() * 1000)


def read_all_block_times(spark: SparkSession, root: str) -> DataFrame:
    """Everything under a block_times root (empty frame if nothing was written)."""
    if not has_parquet(spark, root):
        return spark.createDataFrame([], schemas.BLOCK_TIMES)
    return spark.read.schema(schemas.BLOCK_TIMES).parquet(root).select(*schemas.BLOCK_TIMES_COLUMNS)

