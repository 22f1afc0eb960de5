"""When did a chain's typical block time change for good?

Days are summed up by Spark; what remains is a row per chain and day, which one task
per chain splits into the segments of least cost.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions import timeutil
from chainlens.sources.tables import stored_blocks

SHORTEST = 7  # days of a segment
PENALTY = 3.0


def segments(x: np.ndarray, shortest: int = SHORTEST, penalty: float = PENALTY) -> list[int]:
    """Starts of the consecutive segments with the least sum of squared differences from their means plus a penalty each.

    The penalty is `penalty` * v * ln(n), v being half the mean squared difference between
    neighbours. Of equally cheap splits the one with fewer segments counts, then the one with the earlier first change.
    """
    n = len(x)
    v = np.mean(np.diff(x) ** 2) / 2 if n > 1 else 0.0
    if n < 2 * shortest or v == 0:
        return [0]
    price, centred = penalty * v * np.log(n), x - x.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(y)]) for y in (centred, centred**2))
    # Costs closer than this are equal but for rounding.
    equal = 1e-9 * squares[-1]
    cost, count, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[n] = 0.0
    for i in range(n - shortest, -1, -1):
        ends = np.arange(i + shortest, n + 1)
        own = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        total = own + price + cost[ends]
        best = ends[total <= total.min() + equal]
        end = best[np.lexsort((best, count[best]))[0]]
        cost[i], count[i], following[i] = total[end - i - shortest], count[end] + 1, end
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def _split(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day")
    x = days["mean"].to_numpy()
    starts = segments(x)
    ends = [*starts[1:], len(x)]
    means = [float(x[a:b].mean()) for a, b in zip(starts, ends, strict=True)]
    return pd.DataFrame({
        "chain": days["chain"].iloc[0], "first_day": days["day"].to_numpy()[starts], "last_day": days["day"].to_numpy()[np.array(ends) - 1],
        "days": np.diff([*starts, len(x)]), "mean_ms": means, "change_ms": [None, *np.diff(means)],
    })


def block_time_shifts(bt: DataFrame) -> DataFrame:
    """One row per chain and stretch of days with a steady mean block time: its days, mean and change from the one before.

    Only days with blocks count. A stretch has at least 7 of them; a chain with fewer than 14 has one.
    """
    rows = stored_blocks(bt, ["timestamp_utc", "delta_since_parent_ms"])
    days = rows.groupBy("chain", timeutil.utc_date(F.col("timestamp_utc")).alias("day")).agg(F.avg("delta_since_parent_ms").alias("mean"))
    result = "chain string, first_day date, last_day date, days bigint, mean_ms double, change_ms double"
    return days.groupBy("chain").applyInPandas(_split, result)
