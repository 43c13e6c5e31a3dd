"""Parquet files that lie as rows (path, content) in a table."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellframe.operators.polyfill import spread

ROWS_AT_ONCE = 1000


def parquet_rows(files: DataFrame, schema: str) -> DataFrame:
    """The rows of all files with their path. `schema` names the columns to read, in DDL form.

    The rows are dealt to all tasks, so that the work on them doesn't follow the files'
    sizes and its Python processes don't run beside those that read.
    """
    columns = to_arrow_schema(StructType.fromDDL(schema))
    whole = columns.insert(0, pa.field("path", pa.string()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for rows in pq.ParquetFile(content.as_buffer()).iter_batches(ROWS_AT_ONCE, columns=columns.names):
                    values = [rows.column(field.name).cast(field.type) for field in columns]
                    yield pa.RecordBatch.from_arrays([pa.array([path] * rows.num_rows, pa.string()), *values], schema=whole)

    return spread(files.select("path", "content").mapInArrow(read, f"path string, {schema}"))
