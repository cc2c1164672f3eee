"""Helpers for running NumPy kernels over a text column in slices of about one megabyte.

Lists are stored as a flat array plus offsets: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from triplake.llm.corpus import text_or_empty
from triplake.scratch import new_scratch_path
from triplake.sources.storage import StoragePath

Source = TypeVar("Source")
Loaded = TypeVar("Loaded")

SLICE_BYTES = 1 << 20

_LIBRARY_ROOT = Path(__file__).parents[1]
_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def apply_text_udf(
    kernel: Callable[..., pa.Array],
    return_type: str,
    text: Column | str = "text",
    *extra_cols: str,
    bulky: bool = False,
) -> Column:
    """Apply ``kernel`` as an Arrow UDF over ``text`` and any ``extra_cols``, producing one result per row.

    Null texts are passed as empty strings. Working memory scales with ``SLICE_BYTES`` and the longest text.
    Set ``bulky`` to stream large results back to Spark slice by slice. Otherwise results are returned per batch,
    which lets several UDF columns share one Python worker.
    """
    ship_library(SparkSession.active())

    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch, flatten_bytes(batch.flatten()[0])[1]):
                yield kernel(*batch_slice.flatten())
            pa.default_memory_pool().release_unused()

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(process_slices([batch]))

    return F.arrow_udf(process_slices if bulky else process_batch, return_type)(
        F.struct(text_or_empty(text), *extra_cols)
    )


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once, unless it was loaded from an archive that Spark already distributes."""
    if spark.sparkContext in _contexts_with_library or not _LIBRARY_ROOT.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in _LIBRARY_ROOT.rglob("*.py"):
            archive.writestr(
                source.relative_to(_LIBRARY_ROOT.parent).as_posix(), source.read_bytes()
            )
    target = StoragePath(spark, f"{new_scratch_path(spark, _LIBRARY_ROOT.name)}.zip")
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.qualified())
    _contexts_with_library.add(spark.sparkContext)


@lru_cache(maxsize=1)
def kept_in_worker(load: Callable[[Source], Loaded], source: Source) -> Loaded:
    """Return ``load(source)``, cached across a worker's tasks. Evicts any value cached by an earlier operator."""
    kept_in_worker.cache_clear()
    return load(source)


def iter_slices(batch: pa.Array, offsets: np.ndarray) -> Iterator[pa.Array]:
    """Split ``batch`` at row boundaries wherever the byte ``offsets`` cross a multiple of ``SLICE_BYTES``."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // SLICE_BYTES, prepend=-1))
    for start, end in pairwise([*starts.tolist(), len(batch)]):
        yield batch[start:end]


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' bytes, along with their offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans."""
    return np.diff(lengths_to_offsets(values)[offsets])


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order; several times faster than ``np.unique`` on short arrays."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
