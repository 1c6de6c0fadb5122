"""Bounded groups of rows handed to numpy one at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite_vector(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component and not all zero."""
    return F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
        & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of a list array, all of one length, as a matrix of doubles."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    return flat.reshape(len(vectors), -1)


def _groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table]).combine_chunks()
        if not table.num_rows:
            continue
        columns = [table[k].to_numpy() for k in keys]
        starts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        for a, b in zip([0, *starts], starts):
            yield table.slice(a, b - a)
        rest = table.slice(starts[-1] if len(starts) else 0)
    if rest is not None and rest.num_rows:
        yield rest


def map_cells(rows: DataFrame, keys: list[str], work: Callable[[Iterator[pa.Table]], Iterator[pa.RecordBatch]],
              schema: str) -> DataFrame:
    """Give ``work`` the rows of a partition, one group of equal ``keys`` (numbers, not null)
    at a time. Only one group is held at once, so groups have to be bounded."""
    return (rows.repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(lambda batches: work(_groups(batches, keys)), schema))
