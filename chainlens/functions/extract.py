"""Column expressions that read the nested arrays of a raw block.

All of them are built-in higher-order functions (`filter`, `exists`, `get`,
`transform`), so they run in the JVM next to the scan, one row at a time,
before anything is shuffled. Lookups that take "the first match" keep array
order, which is the order the chain recorded.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event and extrinsic names, matched exactly and case-sensitively.
TIMESTAMP_SET = ("timestamp", "set")
SEGMENT_SECTION = "archive"  # networks name the section of segment headers differently
SEGMENT_HEADER_STORED = "SegmentHeaderStored"
BUNDLE_STORED = ("domains", "BundleStored")
DOMAIN_EPOCH_COMPLETED = ("domains", "DomainEpochCompleted")
OPERATOR_OFFLINE = ("domains", "OperatorOffline")

# Digest item of a domain block that carries the consensus block hash: a
# PreRuntime log whose engine id is the four bytes "RGTR".
PRE_RUNTIME = "PreRuntime"
RGTR_ENGINE_ID = "0x52475452"


def _is(item: Column, name: tuple[str, str]) -> Column:
    return (item["section"] == F.lit(name[0])) & (item["method"] == F.lit(name[1]))


def event_filter(name: tuple[str, str], events: str = "events") -> Column:
    """Events of one kind, in block order."""
    return F.filter(F.col(events), lambda e: _is(e, name))


def event_count(name: tuple[str, str], events: str = "events") -> Column:
    """Number of events of one kind; 0 for an empty or missing list."""
    return F.coalesce(F.size(event_filter(name, events)), F.lit(0)).cast("bigint")


def has_event(name: tuple[str, str], events: str = "events") -> Column:
    """Whether any event is of the kind; false for an empty or missing list."""
    return F.coalesce(F.exists(F.col(events), lambda e: _is(e, name)), F.lit(False))


def timestamp_argument(extrinsics: str = "extrinsics") -> Column:
    """Argument 0 of the first `timestamp.set` extrinsic, as text, or null."""
    first = F.get(F.filter(F.col(extrinsics), lambda x: _is(x, TIMESTAMP_SET)), 0)
    return F.get(first["args"], 0)


def extrinsic_timestamp(extrinsics: str = "extrinsics") -> Column:
    """The timestamp extrinsic's value when it is a base-10 integer of digits only."""
    arg = timestamp_argument(extrinsics)
    return F.when(arg.rlike("^[0-9]+$"), arg.try_cast("bigint"))


def resolved_timestamp(extrinsics: str = "extrinsics", state: str = "state_timestamp_ms") -> Column:
    """Block time in Unix ms: the timestamp extrinsic, else the state timestamp."""
    return F.coalesce(extrinsic_timestamp(extrinsics), F.col(state))


def timestamp_source(extrinsics: str = "extrinsics") -> Column:
    """'extrinsic' when the extrinsic value is used, else 'state'."""
    return F.when(extrinsic_timestamp(extrinsics).isNotNull(), F.lit("extrinsic")).otherwise(
        F.lit("state")
    )


def digest_link(digest_logs: str = "digest_logs") -> Column:
    """Lower-cased consensus hash of the first RGTR PreRuntime digest item, or null."""
    first = F.get(
        F.filter(
            F.col(digest_logs),
            lambda g: (g["kind"] == F.lit(PRE_RUNTIME))
            & (F.lower(g["engine_id"]) == F.lit(RGTR_ENGINE_ID)),
        ),
        0,
    )
    return F.lower(first["data"])


def json_long(data: Column, path: str) -> Column:
    """A JSON value at `path` of an event payload, as bigint (null if absent)."""
    return F.get_json_object(data, path).try_cast("bigint")


def indexed_events(events: str = "events") -> Column:
    """Events paired with their 0-based position: array<struct<pos, section, method, data>>."""
    return F.transform(
        F.col(events),
        lambda e, i: F.struct(
            i.alias("pos"),
            e["section"].alias("section"),
            e["method"].alias("method"),
            e["data"].alias("data"),
        ),
    )


def epoch_events(events: str = "events") -> Column:
    """Completed epochs of a block: array<struct<event_index, domain_id, epoch_index>>."""
    return F.transform(
        F.filter(indexed_events(events), lambda e: _is(e, DOMAIN_EPOCH_COMPLETED)),
        lambda e: F.struct(
            e["pos"].alias("event_index"),
            json_long(e["data"], "$[0]").alias("domain_id"),
            json_long(e["data"], "$[1]").alias("epoch_index"),
        ),
    )


def offline_events(events: str = "events") -> Column:
    """Operator-offline events of a block, flattened from their JSON payload."""
    return F.transform(
        F.filter(indexed_events(events), lambda e: _is(e, OPERATOR_OFFLINE)),
        lambda e: F.struct(
            e["pos"].alias("event_index"),
            json_long(e["data"], "$[0]").alias("operator_id"),
            json_long(e["data"], "$[1]").alias("domain_id"),
            json_long(e["data"], "$[2]").alias("submitted_bundles"),
            json_long(e["data"], "$[3].expectedBundles").alias("expected_bundles"),
            json_long(e["data"], "$[3].minRequiredBundles").alias("min_required_bundles"),
        ),
    )
