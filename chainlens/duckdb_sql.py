"""DuckDB restatements of the reports, for checking them against an independent engine.

Each `<name>.sql` file sits in a `sql/` folder beside the module whose
function computes report `<name>`. The queries are written for DuckDB over the
same tables registered as views under their table names; they restate each
report's rules directly (window de-duplication, list lambdas, JSON paths), so
they share no code with the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_FOLDERS = [_HERE / "operators" / "sql", _HERE / "plans" / "sql", _HERE / "streaming" / "sql"]

# Jobs whose rows carry their own write time (ingestion_ts_ms); their SQL
# leaves that column null and is compared without it.
WRITE_TIME = {
    "backfill_block_times", "backfill_chain_slice", "backfill_offline_operators", "settle_forked_blocks", "stream_block_times",
    "resume_chain_backfill", "compact_stream_output",
}


def sql_for(name: str) -> str:
    """The DuckDB SQL of report `name`."""
    for folder in _FOLDERS:
        p = folder / f"{name}.sql"
        if p.exists():
            return p.read_text()
    raise KeyError(name)


def all_sql(with_write_time: bool = False) -> dict[str, str]:
    """Every report that has DuckDB SQL, by name; write-time jobs only when asked."""
    out = {}
    for folder in _FOLDERS:
        for p in sorted(folder.glob("*.sql")):
            if with_write_time or p.stem not in WRITE_TIME:
                out[p.stem] = p.read_text()
    return out
