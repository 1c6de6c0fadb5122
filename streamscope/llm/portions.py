"""Arrow columns as Python values, a bounded portion at a time."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

#: Characters of text that are taken apart at once; one longer text is a portion by itself.
CHARACTERS = 1 << 20
#: Documents that a Python worker gets at once; Spark's own default suits short rows.
DOCUMENTS = 1000


def send_few_documents(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to ``DOCUMENTS`` rows, so that the memory of Python
    workers stays small next to long texts. A lower limit is left as it is."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= DOCUMENTS:
        spark.conf.set(key, str(DOCUMENTS))


def texts_of(column: pa.Array) -> Iterator[list[str | None]]:
    """The texts of a column, in portions of about ``CHARACTERS``."""
    part, size = [], 0
    for text in column:
        part.append(text.as_py())
        size += len(part[-1] or "")
        if size >= CHARACTERS:
            yield part
            part, size = [], 0
    if part:
        yield part


def numbers_of(column: pa.ListArray) -> Iterator[list[int]]:
    """The numbers of each row of a list column; a null row has none."""
    numbers, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    for start, end in zip(ends[:-1], ends[1:]):
        yield numbers[start:end].tolist()
