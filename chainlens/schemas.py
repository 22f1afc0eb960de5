"""Declared schemas of the landed and stored datasets.

Readers always pass these schemas so that a chain whose files lack some columns
still yields the superset of columns, and so stored types are cast to the
declared ones instead of being inferred per file.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Chain names as they appear in the `chain` column.
CONSENSUS = "consensus"
EVM = "evm"
CHAINS = (CONSENSUS, EVM)

EXTRINSIC = StructType(
    [
        StructField("section", StringType()),
        StructField("method", StringType()),
        StructField("args", ArrayType(StringType())),
    ]
)
EVENT = StructType(
    [
        StructField("section", StringType()),
        StructField("method", StringType()),
        StructField("data", StringType()),
    ]
)
DIGEST_LOG = StructType(
    [
        StructField("kind", StringType()),
        StructField("engine_id", StringType()),
        StructField("data", StringType()),
    ]
)

RAW_BLOCKS = StructType(
    [
        StructField("chain", StringType()),
        StructField("block_number", LongType()),
        StructField("hash", StringType()),
        StructField("parent_hash", StringType()),
        StructField("state_timestamp_ms", LongType()),
        StructField("extrinsics", ArrayType(EXTRINSIC)),
        StructField("events", ArrayType(EVENT)),
        StructField("digest_logs", ArrayType(DIGEST_LOG)),
    ]
)

BLOCK_TIMES = StructType(
    [
        StructField("chain", StringType()),
        StructField("block_number", LongType()),
        StructField("hash", StringType()),
        StructField("parent_hash", StringType()),
        StructField("timestamp_ms", LongType()),
        StructField("timestamp_utc", TimestampType()),
        StructField("delta_since_parent_ms", LongType()),
        StructField("ingestion_ts_ms", LongType()),
        StructField("contained_store_segment_headers", BooleanType()),
        StructField("bundle_count", LongType()),
        StructField("consensus_block_hash", StringType()),
        StructField("date", DateType()),
    ]
)
BLOCK_TIMES_COLUMNS = [f.name for f in BLOCK_TIMES.fields]

OFFLINE_OPERATORS = StructType(
    [
        StructField("block_number", LongType()),
        StructField("block_hash", StringType()),
        StructField("timestamp_ms", LongType()),
        StructField("timestamp_utc", TimestampType()),
        StructField("domain_id", LongType()),
        StructField("epoch_index", LongType()),
        StructField("operator_id", LongType()),
        StructField("submitted_bundles", LongType()),
        StructField("expected_bundles", LongType()),
        StructField("min_required_bundles", LongType()),
        StructField("shortfall", LongType()),
        StructField("shortfall_pct", DoubleType()),
        StructField("ingestion_ts_ms", LongType()),
        StructField("date", DateType()),
    ]
)
OFFLINE_OPERATORS_COLUMNS = [f.name for f in OFFLINE_OPERATORS.fields]
OFFLINE_KEY = ["block_number", "domain_id", "operator_id"]

BUNDLES = StructType(
    [
        StructField("bundle_hash", StringType()),
        StructField("block_number", LongType()),
        StructField("domain_id", LongType()),
        StructField("epoch_index", LongType()),
        StructField("operator_id", LongType()),
        StructField("slot_number", LongType()),
        StructField("extrinsics_count", IntegerType()),
        StructField("size_bytes", LongType()),
        StructField("observed_at", TimestampType()),
    ]
)

OPERATOR_STAKES = StructType(
    [
        StructField("domain_id", LongType()),
        StructField("epoch_index", LongType()),
        StructField("operator_id", LongType()),
        StructField("stake", StringType()),
        StructField("nominator_count", IntegerType()),
        StructField("status", StringType()),
    ]
)

DOMAIN_EPOCHS = StructType(
    [
        StructField("domain_id", LongType()),
        StructField("epoch_index", LongType()),
        StructField("first_block", LongType()),
        StructField("last_block", LongType()),
        StructField("slots", LongType()),
        StructField("slot_probability_num", LongType()),
        StructField("slot_probability_den", LongType()),
        StructField("completed_at", TimestampType()),
    ]
)

DOMAIN_LINKS = StructType(
    [
        StructField("domain_hash", StringType()),
        StructField("consensus_block_hash", StringType()),
        StructField("source", StringType()),
    ]
)

SLOT_TARGETS = StructType(
    [
        StructField("target_id", LongType()),
        StructField("p_block", DoubleType()),
        StructField("slot_probability", DoubleType()),
    ]
)

HEAD_ARRIVALS = StructType(
    [
        StructField("chain", StringType()),
        StructField("block_number", LongType()),
        StructField("hash", StringType()),
        StructField("parent_hash", StringType()),
        StructField("timestamp_ms", LongType()),
        StructField("landed_at", TimestampType()),
    ]
)

CSV_BATCHES = StructType(
    [StructField("batch_id", LongType()), StructField("dataset", StringType()), StructField("content", StringType())]
)

TABLES = {
    "raw_blocks": RAW_BLOCKS,
    "block_times": BLOCK_TIMES,
    "offline_operators": OFFLINE_OPERATORS,
    "bundles": BUNDLES,
    "operator_stakes": OPERATOR_STAKES,
    "domain_epochs": DOMAIN_EPOCHS,
    "domain_links": DOMAIN_LINKS,
    "slot_targets": SLOT_TARGETS,
    "head_arrivals": HEAD_ARRIVALS,
    "csv_batches": CSV_BATCHES,
}
