"""Helpers shared by the corpus operators: shared work folders and text rules."""

from __future__ import annotations

import ctypes
import functools
import sys
import types
import uuid
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.session import checkpoint_dir

# A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
_SLICE_BYTES = 4 << 20


def work_path(spark: SparkSession, name: str) -> str:
    """A new folder name on the storage that the whole cluster shares."""
    return f"{checkpoint_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back: later steps neither
    recompute it nor depend on the executor that made it."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_bytes(text: Column) -> Column:
    """UTF-8 length of the text; null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def text_slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that no piece holds much more than a few MB of text."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(sizes.astype(np.int64)) // _SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def release_memory() -> None:
    """Hand memory that is free again back to the system, which allocators else keep."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def releasing(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """A task that hands back its memory at its end.

    Python workers outlast their tasks.  Several wait idle on each executor, and
    what they keep would add up beside those that work."""

    @functools.wraps(task)
    def run(batches):
        yield from task(batches)
        release_memory()

    return run


def per_worker(key: object, make: Callable[[], Any]) -> Any:
    """The object that ``make`` gives, made once per Python worker.

    Functions reach a worker anew with every task, so what is to outlast a task
    (a loaded tokenizer and the words it has seen) hangs on a module there."""
    name = "_corpus_worker_state"
    state = vars(sys.modules.setdefault(name, types.ModuleType(name))).setdefault("kept", {})
    if key not in state:
        state.clear()
        state[key] = make()
    return state[key]
