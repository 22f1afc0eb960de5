"""Readers of the landed and stored datasets, and the shared de-duplication rules.

Every reader passes a declared schema: a chain or a date whose files lack some
columns still yields the full set, and Parquet filters and column pruning reach
the scan because nothing is inferred from the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from chainlens import schemas


def table_path(root: str, name: str) -> str:
    """Path of table `name` in a folder of tables stored as `<name>.parquet`."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Scan Parquet under a declared schema; absent columns read as null."""
    return spark.read.schema(schema).parquet(path)


def read_cast(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Scan Parquet written with other physical types and cast to the declared schema.

    Each top-level partition folder (`chain=...`), or else the whole path, is taken to store a
    column with one type, which one file's footer tells. Columns that this file lacks but
    others have are read too; a column no file holds becomes null. So reading starts at
    once however many files there are: one footer and one scan per folder.
    """
    frames = []
    for name, value, folder in _partition_folders(spark, path) or [(None, None, path)]:
        stored = {f.name: f.dataType for f in spark.read.parquet(folder).schema}
        part = spark.read.schema(StructType([StructField(f.name, stored.get(f.name, f.dataType)) for f in schema if f.name != name])).parquet(folder)
        frames.append(_conform(part if name is None else part.withColumn(name, F.lit(value)), schema))
    return reduce(DataFrame.unionByName, frames)


def _conform(df: DataFrame, schema: StructType) -> DataFrame:
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(
                f.name
            )
            for f in schema.fields
        ]
    )


def _partition_folders(spark: SparkSession, path: str) -> list[tuple[str, str, str]]:
    """(column, value, folder) of the `column=value` folders directly under `path`."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and "=" in name and not name.startswith(("_", ".")):
            k, v = name.split("=", 1)
            out.append((k, v, st.getPath().toString()))
    return out


def read_raw_blocks(spark: SparkSession, path: str, chain: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Landed raw blocks (Parquet or JSON lines dumps), optionally of one chain."""
    reader = spark.read.schema(schemas.RAW_BLOCKS)
    df = reader.json(path) if fmt == "json" else reader.parquet(path)
    return df if chain is None else df.where(F.col("chain") == F.lit(chain))


def read_block_times(spark: SparkSession, path: str, chain: str | None = None) -> DataFrame:
    """Stored block_times rows, optionally of one chain (a partition filter when partitioned)."""
    df = read_declared(spark, path, schemas.BLOCK_TIMES)
    return df if chain is None else df.where(F.col("chain") == F.lit(chain))


def with_chain_names(bt: DataFrame, names: dict[str, str]) -> DataFrame:
    """block_times with stored chain names (keys) read as those that the reports expect (values).

    Filters on the chain still skip the folders of other chains.
    """
    return bt.replace(names, subset=["chain"])


def read_offline_operators(spark: SparkSession, path: str) -> DataFrame:
    """Stored offline_operators rows."""
    return read_declared(spark, path, schemas.OFFLINE_OPERATORS)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table `name` of a folder of tables, under its declared schema."""
    return read_declared(spark, table_path(root, name), schemas.TABLES[name])


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """One row per key: the copy that sorts first by `order`, then by its other columns.

    Runs as one aggregate with a map-side partial phase, so a key with very many
    copies collapses to one row per input partition before the shuffle.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    if not rest and not order:
        return df.select(*keys).distinct()
    packed = F.struct(*[F.col(c) for c in list(order) + rest])
    return (
        df.groupBy(*keys)
        .agg(F.min(packed).alias("_first"))
        .select(*keys, *[F.col("_first")[c].alias(c) for c in list(order) + rest])
        .select(*df.columns)
    )


def stored_blocks(bt: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """block_times once per (chain, hash): the earliest written copy.

    Only `columns` (plus the key) are carried through the shuffle.
    """
    cols = list(columns) if columns is not None else list(bt.columns)
    needed = ["chain", "hash"] + [c for c in cols if c not in ("chain", "hash", "ingestion_ts_ms")]
    narrow = bt.select(*needed, "ingestion_ts_ms")
    out = keep_first(narrow, ["chain", "hash"], ["ingestion_ts_ms"])
    keep = [c for c in bt.columns if c in set(needed) | ({"ingestion_ts_ms"} if "ingestion_ts_ms" in cols else set())]
    return out.select(*keep)


def stored_offline(off: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """offline_operators once per (block_number, domain_id, operator_id): the earliest copy."""
    key = schemas.OFFLINE_KEY
    cols = list(columns) if columns is not None else list(off.columns)
    needed = key + [c for c in cols if c not in key and c != "ingestion_ts_ms"]
    out = keep_first(off.select(*needed, "ingestion_ts_ms"), key, ["ingestion_ts_ms"])
    keep = [c for c in off.columns if c in set(needed) | ({"ingestion_ts_ms"} if "ingestion_ts_ms" in cols else set())]
    return out.select(*keep)
