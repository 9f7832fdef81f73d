"""Shared operator helpers for reading a corpus, building document keys and adding results."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.llm.texts import Texts, lengths_to_offsets, run_starts

DOC_KEY = ("id", "variant")
MAX_ID = 2**63 - 1

# Target text size per slice. NumPy processing needs tens of bytes of memory per byte of text.
SLICE_BYTES = 2 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.parquet``, such as ``documents`` or ``benchmark``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def doc_key_columns() -> list[Column]:
    """Return the non-null ``DOC_KEY`` columns used to identify and order documents."""
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MAX_ID)).alias("id"),
        F.hash("text").alias("variant"),
    ]


def text_bytes() -> Column:
    return F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing any columns with the same names."""
    temp_name = temp_column_name()
    struct_df = docs.withColumn(temp_name, struct_col)
    new_columns = {
        field: F.col(temp_name)[field]
        for field in struct_df.schema[temp_name].dataType.names
    }
    return struct_df.withColumns(new_columns).drop(temp_name)


def with_doc_results(
    docs: DataFrame, results_df: DataFrame, build_struct: Callable[[Column], Column]
) -> DataFrame:
    """Left join results to documents and add the fields of ``build_struct(result)`` as columns.

    ``results_df`` has at most one row per ``DOC_KEY``; ``result`` is the matching row, or null.
    """
    temp_name = temp_column_name()
    return with_struct_fields(
        _join_on_doc_key(docs, results_df, temp_name, "left"),
        build_struct(F.col(temp_name)),
    ).drop(temp_name)


def attach_texts(docs: DataFrame, results_df: DataFrame) -> DataFrame:
    """Join each row of ``results_df`` with its document's ``text`` as bytes.

    If the query also uses ``with_doc_results`` on these documents, Spark shuffles them only once.
    """
    temp_name = temp_column_name()
    return _join_on_doc_key(docs, results_df, temp_name, "inner").select(
        f"{temp_name}.*", text_bytes()
    )


def without(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents whose ``DOC_KEY`` is not in ``excluded_df`` (left anti join)."""
    return _join_on_doc_key(
        docs, excluded_df.select(*DOC_KEY), temp_column_name(), "left_anti"
    )


def _join_on_doc_key(
    docs: DataFrame, results_df: DataFrame, struct_name: str, how: str
) -> DataFrame:
    join_conditions = [
        key_col == F.col(struct_name)[key]
        for key_col, key in zip(doc_key_columns(), DOC_KEY)
    ]
    return docs.join(
        results_df.select(F.struct("*").alias(struct_name)), join_conditions, how
    )


def slice_text_batch(
    batch: pa.RecordBatch, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into slices with about ``target_bytes`` of ``text`` each."""
    offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
    boundaries = np.flatnonzero(run_starts(offsets // target_bytes)).tolist()
    for start, end in pairwise([*boundaries, len(batch)]):
        yield batch.slice(start, end - start)


def broadcast_with_code(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object with its classes, which a plain broadcast pickles only by reference."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def apply_text_udf(
    func: Callable[..., Mapping[str, Any]], ddl: str, *extra_cols: Column
) -> Column:
    """Apply ``func(texts, *extra_cols)`` to each slice, returning a struct with schema ``ddl``.

    Only the text and ``extra_cols`` are sent to Python; the rest of each row stays in the JVM.
    """
    schema = arrow_schema(ddl)

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in slice_text_batch(pa.RecordBatch.from_struct_array(batch)):
                result = func(Texts.of(rows["text"]), *rows.columns[1:])
                yield pa.record_batch(result).cast(schema).to_struct_array()

    # The UDF is deterministic; the flag only stops Spark from re-evaluating it for each filter.
    scan_udf = F.arrow_udf(scan, StructType.fromDDL(ddl)).asNondeterministic()
    return scan_udf(
        F.struct(
            text_bytes(),
            *[column.alias(f"_{i}") for i, column in enumerate(extra_cols)],
        )
    )
