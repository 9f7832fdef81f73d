"""Load lines from CSV landing files into the bronze tables, quarantining invalid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators import landing
from reelrank.operators.joins import Lookup, join_lookup
from reelrank.operators.landing import LINE_KEY, FileFormat
from reelrank.scratch import checkpoint
from reelrank.sources.bronze import RawTable
from reelrank.sources.tables import Warehouse

_LINE_KEY_SCHEMA = "file_name string, line_no bigint"
_QUARANTINE_SCHEMA = f"{_LINE_KEY_SCHEMA}, line_text string, reject_reason string"


class IngestionTables:
    """The target tables for one file format.

    Attributes:
        accepted: the bronze table feed that holds the valid lines.
        rejected: the raw text of malformed lines, with the reject reason.
        refused: the remaining lines of files that failed file-level validation.
    """

    def __init__(self, warehouse: Warehouse, layout: FileFormat):
        self.layout = layout
        self.raw = RawTable(warehouse, layout.table)
        self.accepted = self.raw.feed(
            "files", f"{_LINE_KEY_SCHEMA}, {layout.schema}", LINE_KEY
        )
        dataset = layout.prefix.rstrip("_")
        self.rejected = warehouse.table(
            f"quarantined_{dataset}", _QUARANTINE_SCHEMA, LINE_KEY
        )
        self.refused = warehouse.table(
            f"refused_{dataset}", _QUARANTINE_SCHEMA, LINE_KEY
        )

    def load(self, lines: DataFrame) -> None:
        """Append only new lines, so that overlapping loads do not create duplicates."""
        valid, rejected = _split_valid_and_rejected(
            landing.parse_lines(lines, self.layout)
        )
        self.accepted.append_new(valid)
        self.rejected.append_new(rejected)

    def load_batch(self, lines: DataFrame, batch_label: str) -> None:
        """Append a streaming micro-batch without deduplicating against earlier batches."""
        valid, rejected = _split_valid_and_rejected(
            landing.parse_lines(lines, self.layout)
        )
        self.accepted.append(valid, batch_label)
        self.rejected.append(rejected, batch_label)

    def load_inferred(self, lines: DataFrame) -> DataFrame:
        """Load files whose inferred schema is compatible with the table; reject the rest entirely.

        Returns one row per file with ``inferred_types``, ``is_loaded``, ``loaded_rows`` and
        ``null_cells`` (both counted in the target table), and ``bad_lines``.
        """
        columns = dict(self.raw.read().dtypes)
        if columns != self.layout.columns:
            raise ValueError(
                f"{self.raw.name} has {columns}, not the columns of its files"
            )
        records = checkpoint(
            landing.split_records(lines, self.layout.prefix, len(columns))
        )
        file_checks = Lookup.measure(
            landing.validate_files(records, list(columns.values()))
        )
        checked_records = join_lookup(
            records.filter("is_data"), file_checks, "file_name"
        )
        valid, invalid = _split_valid_and_rejected(
            landing.cast_records(checked_records, columns)
        )
        is_malformed = F.col("reject_reason") == "bad_shape"
        self.accepted.append_new(valid)
        self.rejected.append_new(invalid.filter(is_malformed))
        self.refused.append_new(invalid.filter(~is_malformed))

        null_count = sum(F.col(name).isNull().cast("bigint") for name in columns)
        aggregates = F.count("*").alias("loaded_rows"), F.sum(null_count).alias(
            "null_cells"
        )
        load_stats = self.accepted.read().groupBy("file_name").agg(*aggregates)
        report = file_checks.rows.join(load_stats, "file_name", "left").fillna(0)
        return report.select(
            "file_name",
            "inferred_types",
            "is_loaded",
            "loaded_rows",
            "null_cells",
            "bad_lines",
        )


def _split_valid_and_rejected(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_valid = F.col("reject_reason").isNull()
    return parsed.filter(is_valid), parsed.filter(~is_valid)
