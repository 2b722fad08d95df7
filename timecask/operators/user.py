"""User functions applied to every row of a table or stream, yielding zero or more rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def flat_map(df: DataFrame, fn: Callable[[dict], Iterable[dict]], schema: T.StructType | str) -> DataFrame:
    """Apply fn to each row (as a dict) and emit the rows it yields (dicts with schema's fields).

    Values reach fn as Python objects, nulls as None and integers exact. Rows travel in Arrow batches; fn itself is per-row
    user code, so keep it small and prefer built-in expressions where they suffice.
    """
    out_schema = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    arrow_schema = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([row for rec in batch.to_pylist() for row in fn(rec)], schema=arrow_schema)

    return df.mapInArrow(run, out_schema)
