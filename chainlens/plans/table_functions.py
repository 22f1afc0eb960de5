"""The block-time report as a SQL table function.

`register_block_time_stats(spark, view)` creates a temporary SQL function

    inspect_block_times(start_block BIGINT, end_block BIGINT)

over a registered view of block_times, so analysts can call the report from
SQL with optional inclusive height bounds (NULL leaves a bound open). Copies of
a block count once: the earliest written one, taken by an aggregate (partial
before the shuffle) rather than a window, so a block with very many copies
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

FUNCTION_NAME = "inspect_block_times"

_BODY = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(start_block BIGINT, end_block BIGINT)
RETURNS TABLE (
  rows BIGINT, p50_ms DOUBLE, p90_ms DOUBLE, p99_ms DOUBLE,
  mean_ms DOUBLE, stddev_ms DOUBLE, max_ms BIGINT
)
RETURN
  WITH one AS (
    SELECT min(named_struct('i', ingestion_ts_ms, 'd', delta_since_parent_ms)).d AS delta
    FROM {view}
    WHERE chain = 'consensus'
      AND (start_block IS NULL OR block_number >= start_block)
      AND (end_block IS NULL OR block_number <= end_block)
    GROUP BY chain, hash
  ), q AS (
    SELECT count(1) AS n,
           percentile(delta, array(0.5, 0.9, 0.99)) AS p,
           avg(delta) AS mean_ms,
           stddev_samp(delta) AS stddev_ms,
           max(delta) AS max_ms
    FROM one
  )
  SELECT n, CAST(p[0] AS DOUBLE), CAST(p[1] AS DOUBLE), CAST(p[2] AS DOUBLE),
         mean_ms, stddev_ms, max_ms
  FROM q
"""


def register_block_time_stats(spark: SparkSession, view: str, name: str = FUNCTION_NAME) -> str:
    """Register the table function over `view`; returns its name."""
    spark.sql(_BODY.format(name=name, view=view))
    return name
