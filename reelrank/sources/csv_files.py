"""Read and write UTF-8 CSV files with headers so that strings round-trip exactly."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property, reduce
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from reelrank.literals import create_literal_df
from reelrank.sources.csv_records import read_records

# By default, Spark escapes quotes with a backslash, drops NUL characters and trims on write.
_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Maps source file headers to the canonical column names.
COLUMN_NAMES = {"userId": "user_id", "movieId": "movie_id", "timestamp": "epoch_s"}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    at_least: str | None = None,
) -> DataFrame:
    """Read a CSV file or directory. Without a ``schema``, types are inferred in an extra pass.

    The schema is matched to the header by name; undeclared columns are read as strings. Inferred
    types are widened to those in ``at_least``, so that a table's schema does not depend on the
    range of values in one load, and numeric-looking strings remain strings.

    Files are read line by line, so even a single large file is read in parallel. Files with
    multiline fields are too, at the cost of two shuffles to reassemble their records.
    """
    declared = {
        f.name: f.dataType for f in StructType.fromDDL(schema or at_least or "struct<>")
    }
    files = _CsvFiles(spark, path)
    detected = (
        dict.fromkeys(_reader(spark).csv(path).columns)
        if schema
        else files.inferred_types()
    )
    fields = []
    for name, data_type in detected.items():
        declared_type = declared.pop(COLUMN_NAMES.get(name, name), None)
        fields.append(
            StructField(name, _widen_type(declared_type, data_type) or StringType())
        )
    if declared:
        raise ValueError(f"the header of {path} lacks {', '.join(declared)}")
    has_strings = any(isinstance(field.dataType, StringType) for field in fields)
    read_schema = StructType(fields)
    dfs = (
        files.parts(schema=read_schema)
        if has_strings
        else [_reader(spark).csv(path, read_schema)]
    )
    return reduce(DataFrame.union, dfs).withColumnsRenamed(COLUMN_NAMES)


def _reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(**_DIALECT, mode="FAILFAST", enforceSchema=False)


def _parse(reader: DataFrameReader, records: DataFrame) -> DataFrame:
    """Parse a column of records within the JVM. Unlike ``from_csv``, a reader can infer types."""
    spark = records.sparkSession
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        reader._jreader.csv(getattr(records._jdf, "as")(string_encoder)), spark
    )


class _CsvFiles:
    """CSV files under a path, classified as single-line or multiline.

    A parallel scan marks a file as multiline if any of its lines has unbalanced quotes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @cached_property
    def _by_line_and_rejoined(self) -> tuple[list[str], list[str]]:
        lines = self.spark.read.text(self.path)
        text = F.col("value")
        quote_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))
        unbalanced = lines.filter(text.contains('"') & (quote_count % 2 == 1)).select(
            F.input_file_name()
        )
        multiline = {_uri(file) for (file,) in unbalanced.distinct().collect()}
        single_line = (
            set(map(_uri, lines.inputFiles())) - multiline if multiline else [self.path]
        )
        return sorted(single_line), sorted(multiline)

    @cached_property
    def _headers_and_records(self) -> tuple[list[list[str]], DataFrame]:
        """The distinct headers and the data records of the multiline files."""
        records = read_records(self.spark, self._by_line_and_rejoined[1])
        headers_df = records.groupBy("file").agg(
            F.min("number").alias("number"), F.min_by("text", "number").alias("header")
        )
        header_rows = [row.asDict() for row in headers_df.collect()]
        headers_df = create_literal_df(
            self.spark, headers_df.schema.toDDL(), header_rows
        )
        parsed_headers = [
            _parse(
                _reader(self.spark),
                create_literal_df(self.spark, "text string", [{"text": text}]),
            )
            for text in sorted({row["header"] for row in header_rows})
        ]
        data_records = records.join(
            F.broadcast(headers_df), ["file", "number"], "left_anti"
        )
        return [header.columns for header in parsed_headers], data_records.select(
            "text"
        )

    def parts(self, schema: StructType | None = None) -> Iterator[DataFrame]:
        """Yield a DataFrame per file group. Without a ``schema``, types are inferred per group."""
        single_line, multiline = self._by_line_and_rejoined
        if single_line:
            yield _reader(self.spark).csv(single_line, schema, inferSchema=not schema)
        if multiline:
            yield self._rejoined(schema)

    def _rejoined(self, schema: StructType | None) -> DataFrame:
        headers, records = self._headers_and_records
        columns = schema.names if schema else headers[0]
        if len({tuple(map(str.lower, header)) for header in (columns, *headers)}) > 1:
            raise ValueError(f"the files of {self.path} have different headers")
        if not schema and records.isEmpty():
            schema = StructType([StructField(name, StringType()) for name in columns])
        reader = _reader(self.spark).options(header=False, inferSchema=not schema)
        return _parse(reader.schema(schema) if schema else reader, records).toDF(
            *columns
        )

    def inferred_types(self) -> dict[str, DataType | None]:
        """Infer column types. All-null columns get ``None``, where Spark would infer string."""
        types = {}
        for df in self.parts():
            for index, field in enumerate(df.schema):
                is_string = isinstance(field.dataType, StringType)
                is_all_null = is_string and df.filter(df[index].isNotNull()).isEmpty()
                inferred_type = None if is_all_null else field.dataType
                types[field.name] = _widen_type(types.get(field.name), inferred_type)
        return types


def _widen_type(a: DataType | None, b: DataType | None) -> DataType | None:
    """Return a common type that can represent values of both types."""
    if a is None or b is None or a == b:
        return a or b
    if isinstance(a, IntegralType) and isinstance(b, IntegralType):
        return LongType()
    if isinstance(a, NumericType) and isinstance(b, NumericType):
        return DoubleType()
    return StringType()


def _uri(file: str) -> str:
    """Percent-decode a file URI and escape its glob characters for Spark's readers."""
    scheme, host, path, *_ = urlsplit(file)
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", f"{scheme}://{host}{unquote(path)}")


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new directory; nulls become empty fields."""
    df.write.options(**_DIALECT).csv(path)
