"""User code per key group: the DataFrame form of ``REDUCE ... USING`` and of a reducer callback.

``fn`` receives one group as a pandas DataFrame and returns zero or more rows of ``schema``. Spark
ships each group to a Python worker with Arrow, so a single group must fit one worker. When the
reduction can be done in two steps (``combine`` merges partial results of ``fn`` for the same key),
each task first reduces the rows it holds per key (a map-side combine), so a key holding a large share
of all rows is reduced by many tasks and only the small partial results meet.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Python code of this module runs inside Spark tasks; ship it by value so workers need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def reduce_groups(
    df: DataFrame,
    keys: Sequence[str],
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    combine: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
) -> DataFrame:
    """Apply ``fn`` once per key group and return its rows.

    With ``combine``, ``fn`` first runs inside each task on the part of every group that task holds
    (a map-side combine over Arrow batches, no shuffle), and ``combine`` then merges the partial rows
    of each key after one shuffle of the small partial results.
    """
    keys = list(keys)
    if combine is None:
        return df.groupBy(*keys).applyInPandas(fn, schema)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            parts = [fn(group) for _, group in pdf.groupby(keys, sort=False, dropna=False)]
            if parts:
                yield pd.concat(parts, ignore_index=True)

    partials = df.mapInPandas(partial, schema)
    return partials.groupBy(*keys).applyInPandas(combine, schema)
