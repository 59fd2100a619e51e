"""Small helpers for functions that Spark runs over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

PIECE_BYTES = 4 << 20


def small_batches(spark: SparkSession) -> None:
    """Have the session send rows to Python in batches of a few megabytes, so that neither side holds large ones."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(PIECE_BYTES))


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of a few megabytes, so that what is made of one batch stays small too."""
    for batch in batches:
        step = max(1, len(batch) * PIECE_BYTES // max(batch.nbytes, PIECE_BYTES))
        for at in range(0, len(batch), step):
            yield batch.slice(at, step)
        pa.default_memory_pool().release_unused()


def with_columns(df: DataFrame, source: str, made: dict[str, str], convert: Callable[[pa.Array], list]) -> DataFrame:
    """``df`` with columns made from ``source``: an Arrow array to a list of arrays.

    Columns of the names in ``made`` (name to type) are replaced.  The others may have any name.
    """
    small_batches(df.sparkSession)
    kept = [c for c in df.columns if c not in made]
    sent = kept if source in kept else [*kept, source]
    at, width = sent.index(source), len(kept)
    names = [f"c{i}" for i in range(width + len(made))]

    def run(batches):
        for batch in pieces(batches):
            new = [c if isinstance(c, pa.Array) else pa.array(c) for c in convert(batch.column(at))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], *new], names=names)

    kinds = [*(df.schema[c].dataType for c in kept), *(DataType.fromDDL(kind) for kind in made.values())]
    schema = StructType([StructField(n, k) for n, k in zip(names, kinds)])
    return df.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(sent)]).mapInArrow(run, schema).toDF(*kept, *made)


def key_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Whole runs of equal first columns from sorted batches, with the start of each run."""
    rest = None
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if rest:
            columns = [np.concatenate(x) for x in zip(rest, columns)]
        if not len(columns[0]):
            continue
        cut = int(np.searchsorted(columns[0], columns[0][-1]))
        rest = [c[cut:] for c in columns]
        if cut:
            keys = columns[0][:cut]
            yield [c[:cut] for c in columns], np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    if rest and len(rest[0]):
        yield rest, np.array([0])


def rows(**columns) -> pa.RecordBatch:
    """A record batch of the named columns (Arrow or numpy arrays)."""
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()],
                                      names=list(columns))


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """The rows of a list column without nulls as a matrix; shorter ones are filled up with zeros."""
    lengths, flat = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy()
    if len(flat) == len(vectors) * width:
        return flat.reshape(-1, width)
    out = np.zeros((len(vectors), width), flat.dtype)
    row = np.repeat(np.arange(len(lengths)), lengths)
    out[row, np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = flat
    return out
