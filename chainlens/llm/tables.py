"""Small helpers shared by the corpus operators: written intermediate tables and streamed groups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from chainlens.sources.storage import new_run_dir


class Workspace:
    """A fresh folder in the cluster's shared work folder for one run's intermediate tables.

    A written table cuts the lineage: what has been computed once survives the
    loss of executors and is never computed again.
    """

    def __init__(self, spark, name: str):
        self.spark, self.folder, self._count = spark, new_run_dir(spark, name), 0

    def write(self, df: DataFrame) -> DataFrame:
        """`df` written as Parquet and read back."""
        self._count += 1
        path = f"{self.folder}/{self._count:03d}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def runs_of(batches: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of a partition that is sorted by `keys`, also where a group spans batches."""
    held: list[pd.DataFrame] = []
    last = None
    for pdf in batches:
        if not len(pdf):
            continue
        values = [pdf[k].to_numpy() for k in keys]
        change = np.zeros(len(pdf), bool)
        for v in values:
            change[1:] |= v[1:] != v[:-1]
        cuts = [0, *np.flatnonzero(change), len(pdf)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            key = tuple(v[a] for v in values)
            if held and key != last:
                yield held[0] if len(held) == 1 else pd.concat(held, ignore_index=True)
                held = []
            held.append(pdf.iloc[a:b])
            last = key
    if held:
        yield held[0] if len(held) == 1 else pd.concat(held, ignore_index=True)


def whole_runs(batches: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of a partition that is sorted by `keys`, in frames that hold whole groups, many at a time."""
    held: list[pd.DataFrame] = []
    for pdf in batches:
        if not len(pdf):
            continue
        last = (pdf[keys] == pdf[keys].iloc[-1]).all(axis=1).to_numpy()
        start = len(pdf) - int(last.sum())
        if held and (start or (held[-1][keys].iloc[-1] != pdf[keys].iloc[0]).any()):
            if start:
                held.append(pdf.iloc[:start])
            yield pd.concat(held, ignore_index=True)
            held = []
        elif start:
            yield pdf.iloc[:start].reset_index(drop=True)
        held.append(pdf.iloc[start:])
    if held:
        yield pd.concat(held, ignore_index=True)
