"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.session import new_workspace


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared folder and read it back.

    This cuts the lineage: what follows neither repeats the work nor depends on
    the executors that did it.
    """
    path = new_workspace(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text as UTF-8 bytes (null text: empty), whatever else the frame holds."""
    return df.select(df[id_col].alias("doc_id"), utf8(df[text_col]).alias("data"))


def utf8(text: Column) -> Column:
    """A text's bytes; a null text is empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def hex_bytes(data: Column) -> Column:
    """Lower-case hexadecimal digits of a binary column."""
    return F.lower(F.hex(data))


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column of texts (null: empty) in one row, and where each text starts; the end comes last."""
    column = pa.concat_arrays([column.fill_null("")])
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:][:len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    return data, ends - ends[0]


def bounded_batches(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts hold about ``size`` bytes, or one long text."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        groups = np.cumsum(sizes, dtype=np.int64) // size
        for rows in np.split(np.arange(len(groups)), np.flatnonzero(np.diff(groups)) + 1):
            if len(rows):
                yield batch.slice(rows[0], len(rows))
