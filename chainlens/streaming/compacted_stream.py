"""The block-time stream with a table that stays in few files while the stream goes on.

Each batch writes small files under `tail/batch=<number>`. Now and then the rows below the
confirmed tip are copied into one larger part under `settled`, and a new, numbered state file names
the parts in use and the batches and heights they cover. A reader takes the newest state: the parts,
and of the tail what they do not cover. So a replacement shows at once or, after a crash, not
at all, and a row is never missing or there twice. What a state no longer uses goes one replacement later,
when readers of the state before are done, if this run of the stream made it.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainlens import schemas
from chainlens.plans.ranges import CONFIRMATION_DEPTH
from chainlens.sources import storage
from chainlens.streaming import block_times_stream

_TAIL_SCHEMA = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in schemas.BLOCK_TIMES)}, batch bigint"
_NEW = {"parts": [], "through": -1, "limits": {}}


def _state(spark: SparkSession, root: str) -> tuple[int, dict]:
    """The newest state and its number: parts [name, rows], and the batches and heights (per chain) that these cover."""
    numbers = [int(n) for n in storage.file_names(spark, f"{root}/states")]
    if not numbers:
        return 0, _NEW
    (text,) = spark.read.text(f"{root}/states/{max(numbers):09d}", wholetext=True).first()
    return max(numbers), json.loads(text)


def _covered(state: dict) -> Column:
    """Whether a row of the tail is in the state's parts too."""
    below = F.lit(False)
    for chain, height in state["limits"].items():
        below |= (F.col("chain") == F.lit(chain)) & (F.col("block_number") <= F.lit(height))
    return (F.col("batch") <= F.lit(state["through"])) & below


def _tail(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(_TAIL_SCHEMA).parquet(f"{root}/tail")


def _parts(spark: SparkSession, root: str, names: list[str]) -> list[DataFrame]:
    return [spark.read.schema(schemas.BLOCK_TIMES).parquet(f"{root}/settled/{n}").select(*schemas.BLOCK_TIMES_COLUMNS) for n in names]


def _written(spark: SparkSession, root: str) -> DataFrame | None:
    """Every row that the stream has written, once; none before the first one."""
    _, state = _state(spark, root)
    rows = _parts(spark, root, [name for name, _ in state["parts"]])
    if storage.has_parquet(spark, f"{root}/tail"):
        rows.append(_tail(spark, root).where(~_covered(state)).select(*schemas.BLOCK_TIMES_COLUMNS))
    return reduce(DataFrame.union, rows) if rows else None


def read_compacted_block_times(spark: SparkSession, root: str) -> DataFrame:
    """The stream's rows without those that a late sibling withdrew."""
    rows = _written(spark, root)
    if rows is None:
        return spark.createDataFrame([], schemas.BLOCK_TIMES)
    return block_times_stream.without_withdrawn(spark, rows, root)


class Compaction:
    """Replaces the small files of one table; `made` and `unused` hold folders of this run alone."""

    def __init__(self, spark: SparkSession, root: str, depth: int = CONFIRMATION_DEPTH):
        self.spark, self.root, self.depth = spark, root, depth
        self.tips: dict[str, int] = {}
        self.made: set[str] = set()
        self.unused: list[str] = []

    def append(self, rows: DataFrame, batch_id: int) -> None:
        folder = f"{self.root}/tail/batch={batch_id}"
        if not storage.path_exists(self.spark, folder):
            self.made.add(folder)
        storage.write_block_times(rows, folder)

    def run(self, batch_id: int) -> None:
        """Copy settled rows of batches up to `batch_id` into a part, and switch to it."""
        if not storage.has_parquet(self.spark, f"{self.root}/tail"):
            return
        number, state = _state(self.spark, self.root)
        limits = {c: max(h - self.depth, state["limits"].get(c, 0)) for c, h in self.tips.items()}
        new = {"through": max(batch_id, state["through"]), "limits": state["limits"] | limits}
        moved = _tail(self.spark, self.root).where(_covered(new) & ~_covered(state)).select(*schemas.BLOCK_TIMES_COLUMNS)
        count = moved.count()
        if not count:
            return
        # Parts no larger than what is new are merged with it: few parts stay, and a row is copied rarely.
        kept = list(state["parts"])
        while kept and kept[-1][1] <= count:
            count += kept.pop()[1]
        merged = [name for name, _ in state["parts"][len(kept) :]]
        name = uuid.uuid4().hex
        self.made.add(f"{self.root}/settled/{name}")
        rows = reduce(DataFrame.union, [moved, *_parts(self.spark, self.root, merged)])
        storage.write_block_times(rows, f"{self.root}/settled/{name}", max_rows=1_000_000)
        new["parts"] = [*kept, [name, count]]
        storage.write_text(self.spark, f"{self.root}/states/{number + 1:09d}", json.dumps(new))
        for folder in self.unused:
            storage.remove(self.spark, folder)
        done = _tail(self.spark, self.root).groupBy("batch").agg(F.count_if(~_covered(new)).alias("open")).where("open = 0")
        free = [f"{self.root}/settled/{n}" for n in merged] + [f"{self.root}/tail/batch={r.batch}" for r in done.collect()]
        self.unused = [f for f in free if f in self.made]
        self.made -= set(self.unused)


def stream_compacted_block_times(
    spark: SparkSession, raw_path: str, root: str, checkpoint: str, every: int = 60, available_now: bool = False,
    seconds: int = block_times_stream.ROTATE_SECONDS,
) -> StreamingQuery:
    """Start the stream of `block_times_stream`, with its files replaced after each `every` batches.

    Read its table with `read_compacted_block_times`. Heights count as settled CONFIRMATION_DEPTH below
    the highest landed one; their rows can still be withdrawn. One stream writes a table at a time.
    """
    compaction = Compaction(spark, root)
    write = block_times_stream._batch_writer(
        spark, root, f"{checkpoint.rstrip('/')}_landed", storage.MAX_ROWS_PER_FILE, compaction.append, lambda: _written(spark, root)
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        for chain, height in write(batch, batch_id).items():
            compaction.tips[chain] = max(height, compaction.tips.get(chain, height))
        if (batch_id + 1) % every == 0:
            compaction.run(batch_id)

    source = spark.readStream.schema(schemas.RAW_BLOCKS).parquet(raw_path)
    trigger = {"availableNow": True} if available_now else {"processingTime": f"{seconds} seconds"}
    return source.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(**trigger).start()
