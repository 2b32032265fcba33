"""Arrow UDF helpers for processing text in size-bounded batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise, starmap
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel.sources.in_tasks import distribute_library

# Keep slices small: intermediate arrays are tens of times larger than the input text.
_SLICE_BYTES = 2 << 20

Fields = Mapping[str, Any]


def make_text_udf(
    spark: SparkSession, compute: Callable[[pa.Array], Fields], schema_ddl: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that maps non-null texts to structs with the schema `schema_ddl`.

    `compute` takes a few megabytes of whole texts and returns one array per field.
    """
    distribute_library(spark)
    return_type = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(return_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in bounded_slices(texts):
                yield pa.record_batch(
                    dict(compute(texts[chunk])), schema=arrow_schema
                ).to_struct_array()
        # The Python worker is reused and would otherwise hold this memory through later stages.
        pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, return_type)


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert to Python strings, avoiding the Arrow scalar that `to_pylist` creates per value."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def bounded_slices(values: pa.Array) -> Iterator[slice]:
    """Return slices of a few megabytes each over a string or binary array.

    A single value is never split, even if it exceeds the limit.
    """
    slice_ids = np.cumsum(pc.binary_length(values).to_numpy()) // _SLICE_BYTES
    split_points = np.flatnonzero(np.diff(slice_ids)) + 1
    return starmap(slice, pairwise([0, *split_points, len(values)]))
