"""Bulk import of headed CSV batches into block_times or offline_operators.

Batches are staged the way the ingest writes them: a header line, fields
joined by commas, text quoted with doubled quotes, an empty field meaning null,
and timestamps as ISO-8601 text. The import reads every batch under the path in
parallel with the dataset's declared column types (no schema inference), casts
the text timestamps, and appends through the dataset's writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from chainlens import schemas
from chainlens.functions import timeutil
from chainlens.sources import storage
from chainlens.sources.tables import keep_first

DATASETS = {
    "block_times": schemas.BLOCK_TIMES,
    "offline_operators": schemas.OFFLINE_OPERATORS,
}


def _csv_schema(schema: StructType) -> StructType:
    # Timestamps arrive as ISO text and are parsed after reading; dates are
    # re-derived from the row's own time.
    return StructType(
        [
            StructField(f.name, StringType() if isinstance(f.dataType, TimestampType) else f.dataType)
            for f in schema.fields
            if f.name != "date"
        ]
    )


def read_csv_batches(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Rows of every CSV batch under `path`, in the dataset's declared types."""
    schema = DATASETS[dataset]
    df = (
        spark.read.schema(_csv_schema(schema))
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(path)
    )
    cols = []
    for f in schema.fields:
        if f.name == "date":
            cols.append(timeutil.utc_date_of_ms(F.col("timestamp_ms")).alias("date"))
        elif isinstance(f.dataType, TimestampType):
            cols.append(F.to_timestamp(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def import_csv(spark: SparkSession, path: str, dataset: str, root: str) -> DataFrame:
    """Append the CSV batches under `path` to dataset `root`; returns the rows as read."""
    rows = read_csv_batches(spark, path, dataset)
    if dataset == "block_times":
        storage.write_block_times(rows, root)
    else:
        storage.write_offline_operators(rows, root)
    return rows


KEYS = {"block_times": ["chain", "hash"], "offline_operators": schemas.OFFLINE_KEY}


def read_staged_batches(batches: DataFrame, dataset: str) -> DataFrame:
    """Rows of the batches (batch_id, dataset, content) of one dataset, each batch and each row once.

    A batch's header names its columns, in any order; absent ones are null. Lines end in a line feed, with or
    without a carriage return. A last line that was cut off, and so lacks fields or a closing quote, is left
    out; one cut within its last number cannot be told. Values that do not parse are null.
    """
    schema = DATASETS[dataset]
    own = batches.where(F.col("dataset") == F.lit(dataset)).groupBy("batch_id").agg(F.max("content").alias("content"))
    lines = own.select(F.split("content", "\r?\n").alias("lines")).select(
        F.split(F.get("lines", F.lit(0)), ",").alias("names"), F.explode(F.slice("lines", 2, F.size("lines"))).alias("line")
    )
    bare = F.regexp_replace("line", '"[^"]*"', "")  # commas in quoted text separate nothing
    whole = lines.where((F.size(F.split(bare, ",")) == F.size("names")) & ~bare.contains('"') & (F.col("line") != ""))
    width = range(len(schema.fields))
    fields = F.from_csv("line", F.lit(", ".join(f"f{i} string" for i in width)), {"quote": '"', "escape": '"'})
    values = whole.select("names", fields.alias("f")).select("names", F.array(*[F.col(f"f.f{i}") for i in width]).alias("values"))
    value = lambda name: F.get("values", F.array_position("names", F.lit(name)).cast("int") - 1)
    columns = []
    for f in schema.fields:
        if f.name == "date":
            parsed = timeutil.utc_date_of_ms(value("timestamp_ms").try_cast("bigint"))
        elif isinstance(f.dataType, TimestampType):
            parsed = F.try_to_timestamp(value(f.name))
        else:
            parsed = value(f.name).try_cast(f.dataType)
        columns.append(parsed.alias(f.name))
    return keep_first(values.select(*columns), KEYS[dataset], ["ingestion_ts_ms"])


def import_staged_batches(batches: DataFrame, dataset: str, root: str, stored: DataFrame | None = None) -> DataFrame:
    """Append the rows of staged batches that are not stored yet to dataset `root`; returns everything under `root`."""
    spark, schema = batches.sparkSession, DATASETS[dataset]
    rows = read_staged_batches(batches, dataset)
    held = [stored] if stored is not None else []
    held += [spark.read.schema(schema).parquet(root)] if storage.has_parquet(spark, root) else []
    for known in held:
        rows = rows.join(known.select(*KEYS[dataset]).distinct(), KEYS[dataset], "left_anti").select(*schema.fieldNames())
    write = storage.write_block_times if dataset == "block_times" else storage.write_offline_operators
    write(rows, root)
    return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())
