"""Table access and staging shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from metricfold.session import new_work_dir
from metricfold.sources.tables import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text collection: doc_id, text, lang, source, n_chars."""
    return read_table(spark, data_dir, "documents")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared checkpoint folder and read back.

    Later steps read the files, so a lost executor costs no recomputation and
    expensive columns are computed once.  The folder belongs to the cluster's
    checkpoint area and may be cleared when the session has ended.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose text takes about ``max_bytes`` at most.

    A single longer text forms a block of its own.
    """
    for batch in batches:
        bounds = text_buffer(batch.column(column))[1]
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(bounds, bounds[row] + max_bytes, side="right")) - 1
            end = min(max(end, row + 1), batch.num_rows)
            yield batch.slice(row, end - row)
            row = end


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the bounds of each text in them.

    A null text is an empty one.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]
