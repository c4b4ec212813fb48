"""Helpers for applying per-document Python functions to size-limited Arrow batches.

Functions receive strings as UTF-8 bytes (nulls become empty bytes) and arrays as NumPy arrays.
Calling `split()` on these bytes returns exactly the words matched by `corpus.WORD_PATTERN`.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BATCH_BYTES = 2 * 2**20


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches until each fits in `MAX_BATCH_BYTES` or has one row. Drop empty batches."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > MAX_BATCH_BYTES:
            midpoint = batch.num_rows // 2
            yield from split_batches([batch.slice(0, midpoint), batch.slice(midpoint)])
        elif batch.num_rows:
            yield batch


def python_values(column: pa.Array) -> Sequence:
    if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
        return column.cast(pa.large_binary()).fill_null(b"").to_pylist()
    if pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    return column.to_pylist()


def _to_arrow_array(values: Sequence, kind: pa.DataType) -> pa.Array:
    """Build an Arrow array. Strings are built as binary to preserve invalid UTF-8 from Spark."""
    if pa.types.is_string(kind):
        return pa.array(values, pa.binary()).view(kind)
    return pa.array(values, kind)


def vectorize(row_func: Callable[..., tuple]) -> Callable[..., Iterable]:
    """Wrap a row-wise function so that it accepts and returns whole columns."""
    return lambda *columns: zip(*map(row_func, *columns))


def with_computed_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    batch_func: Callable[..., Iterable],
    schema: str,
) -> DataFrame:
    """Add the columns defined by `schema`, replacing existing columns with the same names.

    `batch_func` takes one sequence of values per input column and returns one per new column.
    """
    new_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(new_schema).types
    col_names = [name.lower() for name in df.columns]
    input_indices = [col_names.index(name) for name in input_cols]
    passthrough_indices = [
        i for i, name in enumerate(col_names) if name not in new_schema.names
    ]
    # Reference columns by position, since input names may be duplicated or contain dots.
    positional_df = df.toDF(*(f"_{i}" for i in range(len(col_names))))
    output_schema = StructType(
        [*(positional_df.schema[i] for i in passthrough_indices), *new_schema]
    )

    def add_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            computed = batch_func(*(python_values(batch[i]) for i in input_indices))
            columns = [
                *(batch[i] for i in passthrough_indices),
                *map(_to_arrow_array, computed, arrow_types),
            ]
            yield pa.record_batch(columns, names=output_schema.names)

    passthrough_cols = [df.columns[i] for i in passthrough_indices]
    return positional_df.mapInArrow(add_columns, output_schema).toDF(
        *passthrough_cols, *new_schema.names
    )


def flat_map_rows(
    df: DataFrame,
    input_cols: Sequence[str],
    row_func: Callable[..., Sequence[Sequence]],
    schema: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Expand each row into zero or more rows with the `carry` columns, then the `schema` columns.

    `row_func` takes a row's `input_cols` and returns equal-length sequences, one per new column.
    """
    new_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(new_schema).types
    output_schema = StructType([*df.select(*carry).schema, *new_schema])

    def expand_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            results = list(
                map(row_func, *(python_values(batch[name]) for name in input_cols))
            )
            source_indices = np.repeat(
                np.arange(len(results)), [len(result[0]) for result in results]
            )
            columns = [batch[name].take(source_indices) for name in carry] + [
                pa.concat_arrays([pa.array(values, arrow_type) for values in column])
                for column, arrow_type in zip(zip(*results), arrow_types, strict=True)
            ]
            yield pa.record_batch(columns, names=output_schema.names)

    return df.select(*dict.fromkeys([*carry, *input_cols])).mapInArrow(
        expand_batches, output_schema
    )
