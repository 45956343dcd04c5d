"""Run array code over a text column inside Spark's tasks, and tell tasks which keys are wanted."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Most bits in a filter of keys: 32 MB. A full filter lets more keys through to the join that decides.
MAX_FILTER_BITS = 1 << 28


def map_column(
    frame: DataFrame, column: str, keep: Sequence[str], fields: str, compute: Callable[[pa.Array], list]
) -> DataFrame:
    """The ``keep`` columns of every row and the new ``fields`` (a DDL string) that ``compute`` derives
    from ``column``, one Arrow batch at a time. ``compute`` returns one array per field, in order.
    No other column is read, so names in ``frame`` cannot clash with the new ones."""
    kept = frame.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{column}`").alias("_input"))
    new = StructType.fromDDL(fields)
    schema = StructType(kept.schema.fields[:-1] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = to_arrow_schema(new).types
        for batch in batches:
            if batch.num_rows:
                made = [pa.array(x, t) if not isinstance(x, pa.Array) else x.cast(t) for x, t in zip(compute(batch.column(len(keep))), types)]
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *made], schema.names)

    return kept.mapInArrow(run, schema)


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bit array, about 16 bits for each 64-bit ``_key``, with the bit set that each key's last binary digits number."""
    bits = min(MAX_FILTER_BITS, max(1 << 16, 1 << (16 * keys.count()).bit_length()))
    bit = F.col("_key").bitwiseAND(F.lit(bits - 1))
    blocks = keys.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(_key & 63 as int))")).alias("bits")).toArrow()
    wanted = np.zeros(bits // 64, np.uint64)
    wanted[blocks["at"].to_numpy()] = blocks["bits"].to_numpy().view(np.uint64)
    return wanted


def passing(wanted: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which unsigned ``keys`` have their bit set in a :func:`key_filter`."""
    bit = keys & np.uint64(64 * len(wanted) - 1)
    return (wanted[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
