"""Small hand-built inputs for the tests.

All hashes, heights, times and payloads here are made up for the tests.
"""

from __future__ import annotations

import datetime
import json

from chainlens import schemas

UTC = datetime.timezone.utc


def h(tag: str, n: int) -> str:
    """A made-up 0x hash for block `n` of series `tag`."""
    return "0x" + (f"{tag}{n:x}").rjust(64, "0")


def ts_ext(value: str) -> dict:
    return {"section": "timestamp", "method": "set", "args": [value]}


def event(section: str, method: str, data) -> dict:
    return {"section": section, "method": method, "data": json.dumps(data)}


def epoch_completed(domain: int, epoch: int) -> dict:
    return event("domains", "DomainEpochCompleted", [domain, epoch])


def operator_offline(op: int, domain: int, submitted: int, expected: int, required: int) -> dict:
    return event(
        "domains",
        "OperatorOffline",
        [op, domain, submitted, {"expectedBundles": expected, "minRequiredBundles": required}],
    )


def rgtr(data: str) -> dict:
    return {"kind": "PreRuntime", "engine_id": "0x52475452", "data": data}


def raw_block(chain, n, hash_, parent, ts_ms=None, state=None, events=None, digests=None, extrinsics=None):
    if extrinsics is None:
        extrinsics = [] if ts_ms is None else [ts_ext(str(ts_ms))]
    return {
        "chain": chain,
        "block_number": n,
        "hash": hash_,
        "parent_hash": parent,
        "state_timestamp_ms": state,
        "extrinsics": extrinsics,
        "events": events if events is not None else [],
        "digest_logs": digests,
    }


def raw_df(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_BLOCKS)


def chain_rows(chain, tag, times_s, start=1, wrong_parent=()):
    """A linked run of blocks at the given times (seconds); heights in `wrong_parent` get a bad parent."""
    out = []
    for i, t in enumerate(times_s):
        n = start + i
        parent = h("f" + tag, n) if n in wrong_parent else h(tag, n - 1)
        out.append(raw_block(chain, n, h(tag, n), parent, ts_ms=int(t * 1000)))
    return out


def bt_row(chain, n, delta, ts_ms, ingestion=1, hash_=None, link=None, seg=None, bundles=None, date=None):
    t = datetime.datetime.fromtimestamp(ts_ms / 1000, UTC)
    return {
        "chain": chain,
        "block_number": n,
        "hash": hash_ or h("c" if chain == "consensus" else "d", n),
        "parent_hash": h("c" if chain == "consensus" else "d", n - 1),
        "timestamp_ms": ts_ms,
        "timestamp_utc": t,
        "delta_since_parent_ms": delta,
        "ingestion_ts_ms": ingestion,
        "contained_store_segment_headers": seg,
        "bundle_count": bundles,
        "consensus_block_hash": link,
        "date": date or t.date(),
    }


def bt_df(spark, rows):
    return spark.createDataFrame(rows, schemas.BLOCK_TIMES)


def off_row(n, domain, op, submitted, expected, required, ts_ms=0, epoch=1, ingestion=1, pct=None):
    t = datetime.datetime.fromtimestamp(ts_ms / 1000, UTC)
    shortfall = required - submitted
    if pct is None:
        pct = round(shortfall / expected * 100, 2) if expected else 0.0
    return {
        "block_number": n,
        "block_hash": h("c", n),
        "timestamp_ms": ts_ms,
        "timestamp_utc": t,
        "domain_id": domain,
        "epoch_index": epoch,
        "operator_id": op,
        "submitted_bundles": submitted,
        "expected_bundles": expected,
        "min_required_bundles": required,
        "shortfall": shortfall,
        "shortfall_pct": pct,
        "ingestion_ts_ms": ingestion,
        "date": t.date(),
    }


def off_df(spark, rows):
    return spark.createDataFrame(rows, schemas.OFFLINE_OPERATORS)
