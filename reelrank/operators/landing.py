"""Parsing and validation of landed CSV files, stored as ``file_name, line_no, line_text``.

Processing is per line, not per file, so one large file parallelises as well as many small ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.csv_lines import field_at, split_fields
from reelrank.functions.numbers import DECIMAL, INTEGER, parse_number
from reelrank.operators.joins import Lookup, join_lookup

# Column types from narrowest to widest, with the pattern each one accepts.
NUMBER_PATTERNS = {"int": INTEGER, "bigint": INTEGER, "double": DECIMAL}
COLUMN_TYPES = (*NUMBER_PATTERNS, "string")
# Raw table column types, preceded by "void" for an all-null column.
STORED_TYPES = ("void", "bigint", "double", "string")

LINE_KEY = ("file_name", "line_no")


@dataclass(frozen=True)
class FileFormat:
    """A source file format: its file name prefix, target table, header and column types."""

    prefix: str
    table: str
    header: str
    columns: Mapping[str, str]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


RATING_FILES = FileFormat(
    "ratings_",
    "ratings",
    "userId,movieId,rating,timestamp",
    {
        "user_id": "bigint",
        "movie_id": "bigint",
        "rating": "double",
        "epoch_s": "bigint",
    },
)
MOVIE_FILES = FileFormat(
    "movies_",
    "movies",
    "movieId,title,genres",
    {"movie_id": "bigint", "title": "string", "genres": "string"},
)
TAG_FILES = FileFormat(
    "tags_",
    "movie_tags",
    "userId,movieId,tag,timestamp",
    {"user_id": "bigint", "movie_id": "bigint", "tag": "string", "epoch_s": "bigint"},
)


def parse_lines(lines_df: DataFrame, file_format: FileFormat) -> DataFrame:
    """Parse the data lines of matching files into typed columns and a ``reject_reason``.

    The reason is ``bad_shape`` for malformed quoting or a wrong field count, ``bad_value`` for a
    field that cannot be cast, and null for a valid line. Rejected lines have null typed columns.
    """
    text, fields = F.col("line_text"), F.col("fields")
    raw_values = {
        name: field_at(fields, index) for index, name in enumerate(file_format.columns)
    }
    cast_failures = [
        raw_values[c].isNotNull() & F.col(c).isNull() for c in file_format.columns
    ]
    reject_reason = F.when(
        ~F.array_size(fields).eqNullSafe(len(raw_values)), "bad_shape"
    ).when(F.greatest(F.lit(False), *cast_failures), "bad_value")
    is_valid = F.col("reject_reason").isNull()
    # The generator blocks predicate pushdown, which would split the line again for every column.
    parsed_fields = F.explode_outer(F.array(split_fields(text)))
    return (
        lines_df.filter(
            F.col("file_name").startswith(file_format.prefix)
            & ~text.isin("", file_format.header)
        )
        .withColumn("fields", parsed_fields)
        .withColumns(
            {
                c: _cast_field(raw_values[c], dtype)
                for c, dtype in file_format.columns.items()
            }
        )
        .withColumn("reject_reason", reject_reason)
        .select(
            *LINE_KEY,
            "line_text",
            *[F.when(is_valid, F.col(c)).alias(c) for c in file_format.columns],
            "reject_reason",
        )
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values of each column in each file.

    Line 1 is the header. Malformed lines, repeated headers and lines with a different field count
    are ignored.
    """
    text, field = F.col("line_text"), F.col("field")
    non_empty_df = lines_df.filter(text != "")
    header_lookup = Lookup.measure(
        non_empty_df.filter(F.col("line_no") == 1)
        .select("file_name", text.alias("header"), split_fields(text).alias("names"))
        .dropna()
    )
    valid_fields = F.when(F.size("fields") == F.size("names"), F.col("fields"))
    narrowest_type_rank = F.coalesce(
        *[
            F.when(_cast_field(field, dtype).isNotNull(), rank)
            for rank, dtype in enumerate(COLUMN_TYPES)
        ]
    )
    column_stats_df = (
        join_lookup(non_empty_df, header_lookup, "file_name")
        .filter(text != F.col("header"))
        .withColumn("fields", split_fields(text))
        .select("file_name", F.posexplode(valid_fields).alias("index", "field"))
        .filter(field != "")
        .groupBy("file_name", "index")
        .agg(
            F.max(narrowest_type_rank).alias("widest"),
            F.count("*").alias("filled_count"),
        )
    )
    inferred_type = F.coalesce(
        F.get(F.lit(list(COLUMN_TYPES)), "widest"), F.lit("string")
    )
    return (
        header_lookup.rows.select(
            "file_name", F.posexplode("names").alias("index", "column_name")
        )
        .join(column_stats_df, ["file_name", "index"], "left")
        .select(
            "file_name",
            (F.col("index") + 1).alias("column_no"),
            "column_name",
            inferred_type.alias("inferred_type"),
            F.coalesce("filled_count", F.lit(0)).alias("filled_count"),
        )
    )


def split_records(lines_df: DataFrame, prefix: str, field_count: int) -> DataFrame:
    """Add ``is_data`` and ``fields`` to all lines of files whose name starts with ``prefix``.

    The header (line 1), repeated headers and empty lines are not data. ``fields`` is null unless
    the line is data, is correctly quoted and has ``field_count`` fields.
    """
    lines_df = lines_df.filter(F.col("file_name").startswith(prefix))
    text = F.col("line_text")
    headers_df = lines_df.filter(F.col("line_no") == 1).select(
        "file_name", text.alias("header")
    )
    is_data = (text != "") & ~text.eqNullSafe(F.col("header"))
    fields = F.when(
        F.col("is_data") & (F.size("fields") == field_count), F.col("fields")
    )
    return (
        join_lookup(lines_df, Lookup.measure(headers_df), "file_name", "left")
        .select(
            *LINE_KEY,
            text,
            is_data.alias("is_data"),
            split_fields(text).alias("fields"),
        )
        .withColumn("fields", fields)
    )


def validate_files(records_df: DataFrame, target_types: Sequence[str]) -> DataFrame:
    """Return ``inferred_types``, ``bad_lines`` and ``is_loaded`` for each file.

    A file can be loaded if none of its columns needs a wider type than in ``target_types``.
    """

    def max_type_rank(index: int) -> Column:
        field = field_at(F.col("fields"), index)
        ranks = [
            F.when(_cast_field(field, dtype).isNotNull(), rank)
            for rank, dtype in enumerate(STORED_TYPES[1:], start=1)
        ]
        return F.max(F.coalesce(*ranks, F.lit(0)))

    ranks = [max_type_rank(index) for index in range(len(target_types))]
    type_checks = [
        rank <= STORED_TYPES.index(dtype) for rank, dtype in zip(ranks, target_types)
    ]
    return records_df.groupBy("file_name").agg(
        F.array(*[F.lit(list(STORED_TYPES))[rank] for rank in ranks]).alias(
            "inferred_types"
        ),
        F.least(F.lit(True), *type_checks).alias("is_loaded"),
        F.count_if(F.col("is_data") & F.col("fields").isNull()).alias("bad_lines"),
    )


def cast_records(records_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Cast data lines tagged with their file's ``is_loaded`` to the :func:`parse_lines` schema."""
    fields = F.col("fields")
    is_loaded = F.col("is_loaded")
    values = [
        F.when(is_loaded, _cast_field(field_at(fields, index), dtype)).alias(name)
        for index, (name, dtype) in enumerate(columns.items())
    ]
    reject_reason = F.when(fields.isNull(), "bad_shape").when(
        ~is_loaded, "refused_file"
    )
    return records_df.select(
        *LINE_KEY, "line_text", *values, reject_reason.alias("reject_reason")
    )


def _cast_field(text: Column, data_type: str) -> Column:
    if data_type == "string":
        return text
    return parse_number(text, NUMBER_PATTERNS[data_type], data_type)
