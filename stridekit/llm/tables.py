"""Reading the corpus tables and cutting lineage with written tables."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.session import run_folder

SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def whole_text(name: str = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it
    back: later steps start from the files, also after an executor is lost."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_batches(df: DataFrame) -> DataFrame:
    """``df``, after telling the session to hand Python functions a few megabytes at a time
    instead of ten thousand rows, whose texts may fill a worker's memory."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df


def id_remainder(column: str, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``: a fixed split of rows."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(0)) % modulus


def slices(batch: pa.RecordBatch, column: str = "text",
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``most`` bytes, so that
    a task's working memory does not depend on how long the texts are."""
    lengths = batch.column(column).cast(pa.binary())
    start, held = 0, 0
    for i, value in enumerate(pc.binary_length(lengths).to_pylist()):
        if held and held + (value or 0) > most:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += value or 0
    if start < batch.num_rows:
        yield batch.slice(start)
