"""Split CSV files into records in parallel, with support for multiline fields.

An input split may start inside a quoted field, so its lines are numbered for both start states. A
prefix scan over one summary row per split then resolves the actual state. Counting quotes is not
enough: as in Spark's parser, a quote in the middle of an unquoted field is a literal character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from reelrank.scratch import checkpoint

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_OPEN_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:(?:{_OPEN_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTED_FIELD_PATTERN}\z'


def read_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return each non-blank record's ``file``, ``number`` (ascending per file) and ``text``."""
    lines = checkpoint(_read_numbered_lines(spark, paths))
    record_number = F.col("first_number") + F.col("ended")[F.col("starts_open")]
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "place", "text")))
    ends_in_quotes = F.col("open")[F.col("starts_open")] == 1
    text = F.when(ends_in_quotes, F.col("text")).otherwise(
        F.left("text", F.length("text") - 1)
    )
    return checkpoint(
        lines.join(F.broadcast(_compute_split_start_states(lines)), ["file", "split"])
        .withColumns({"number": record_number, "text": text})
        .groupBy("file", "number")
        .agg(F.array_join(sorted_lines["text"], "").alias("text"))
        .filter(F.trim("text") != "")
    )


def _read_numbered_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read lines with their terminators, adding the quote state and a running record count.

    ``open`` flags whether the line ends inside quotes, and ``ended`` counts the records completed
    earlier in its split. Both are arrays indexed by the split's start state: 0 for outside quotes
    and 1 for inside.
    """
    lines = F.explode(F.split(F.concat("value", F.lit("\n")), r"(?<=\r)"))
    text_by_state = F.col("text"), F.concat(F.lit('"'), "text")
    split_window = Window.partitionBy("file", "split").orderBy("place")
    record_counts = [
        _sum_preceding(1 - F.col("open")[state], split_window) for state in (0, 1)
    ]
    return (
        spark.read.text(paths, lineSep="\n")
        .select("_metadata.file_path", "_metadata.file_block_start", lines)
        .toDF("file", "split", "text")
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn(
            "open",
            F.array(
                *[
                    text.rlike(_UNCLOSED_QUOTE_PATTERN).cast("int")
                    for text in text_by_state
                ]
            ),
        )
        .withColumn("open", _compose_state_transitions(F.col("open"), split_window))
        .withColumn("ended", F.array(*record_counts))
    )


def _compute_split_start_states(lines: DataFrame) -> DataFrame:
    """Compute each split's start state (``starts_open``) and record offset (``first_number``)."""
    last_line = F.max_by(F.struct("open", "ended"), "place").alias("last")
    file_window = Window.partitionBy("file").orderBy("split")
    start_state = F.col("starts_open")
    record_count = (
        F.col("last.ended")[start_state] + 1 - F.col("last.open")[start_state]
    )
    return (
        lines.groupBy("file", "split")
        .agg(last_line)
        .withColumn(
            "ends_open", _compose_state_transitions(F.col("last.open"), file_window)[0]
        )
        .withColumn("starts_open", F.lag("ends_open", default=0).over(file_window))
        .select(
            "file",
            "split",
            start_state,
            _sum_preceding(record_count, file_window).alias("first_number"),
        )
    )


def _compose_state_transitions(step: Column, window: WindowSpec) -> Column:
    """Compose transitions up to the current row, returning the results for start states 0 and 1.

    Each transition maps state ``i`` to ``step[i]``. It preserves the state, flips it or resets it
    to a constant, so only the flips since the last reset matter.
    """
    cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flips = F.count_if(step[0] > step[1]).over(cumulative)
    reset_offset = F.last(
        F.when(step[0] == step[1], step[0] - flips), ignorenulls=True
    ).over(cumulative)
    return F.array(
        *[
            ((F.coalesce(reset_offset, F.lit(i)) + flips) % 2).cast("int")
            for i in (0, 1)
        ]
    )


def _sum_preceding(value: Column, window: WindowSpec) -> Column:
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(preceding), F.lit(0))
