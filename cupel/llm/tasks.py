"""Helpers for running Python code over texts in Spark tasks, in blocks of bounded size."""

from __future__ import annotations

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel.llm.arrays import get_run_offsets
from cupel.llm.documents import MEGABYTE, to_utf8_bytes
from cupel.sources.files import HadoopFileSystem
from cupel.sources.scratch import new_scratch_path

Columns = Mapping[str, object]

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, even if it is only installed on the driver."""
    package_dir = Path(__file__).resolve().parents[1]
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'library')}.zip"
    fs = HadoopFileSystem(spark, path)
    fs.create(path, buffer.getvalue())
    sc.addPyFile(fs.url(path))
    _shipped_app_ids.add(sc.applicationId)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def release_memory() -> None:
    """Return freed memory to the operating system.

    Arrow and NumPy each retain freed allocations, so a reused worker would otherwise hold the sum
    of their peak usage over all the tasks that it has run.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def make_text_udf(
    spark: SparkSession, batch_fn: Callable[[list[bytes]], Columns], ddl: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that maps a text column to a struct with the schema ``ddl``.

    ``batch_fn`` receives about a megabyte of complete UTF-8 texts, which fits in the CPU cache, and
    returns an array for each field.
    """
    ship_library(spark)
    schema = ddl_to_arrow_schema(ddl)

    def process_texts(texts):
        release_memory()
        empty_batch = pa.RecordBatch.from_pylist([], schema)
        blocks = (
            texts[start:end].to_pylist()
            for start, end in iter_block_ranges(texts, MEGABYTE)
        )
        batches = [
            pa.RecordBatch.from_pydict(batch_fn(block), schema) for block in blocks
        ]
        return pa.concat_batches([empty_batch, *batches]).to_struct_array()

    text_udf = F.arrow_udf(process_texts, StructType.fromDDL(ddl))
    return lambda text: text_udf(to_utf8_bytes(text))


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into slices of at most ``max_rows`` rows."""
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch[start : start + max_rows]


def iter_block_ranges(texts: pa.Array, block_bytes: int) -> Iterator[tuple[int, int]]:
    """Yield row ranges of about ``block_bytes`` each. A longer text is never split."""
    sizes = _estimate_row_bytes(texts)
    return pairwise(get_run_offsets((np.cumsum(sizes) - sizes) // block_bytes).tolist())


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks that hold about ``block_bytes`` of the binary ``text`` column."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for start, end in iter_block_ranges(batch["text"], max(block_bytes // 8, 1)):
            buffer.append(batch[start:end])
            buffered_bytes += _estimate_row_bytes(buffer[-1]["text"]).sum()
            if buffered_bytes >= block_bytes:
                block = pa.concat_batches(buffer)
                buffer = []
                buffered_bytes = 0
                yield block
                release_memory()
    if buffer:
        yield pa.concat_batches(buffer)
        release_memory()


def _estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    """Return text sizes plus a fixed overhead that bounds the number of empty texts per block."""
    return pc.binary_length(texts).to_numpy().astype(np.int64) + 32
