"""Token totals by source, language and tokenizer version, updated incrementally from signed deltas.

Totals are additive, so each batch of deltas is aggregated and added to the previous totals. The
corpus is never rescanned: a commit processes only the batch plus one row per group.
"""

from __future__ import annotations

import hashlib
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.literals import create_literal_df
from reelrank.llm.corpus import apply_text_udf, with_struct_fields
from reelrank.llm.texts import Texts
from reelrank.llm.tokens import Encoder, default_tokenizer
from reelrank.sources.folders import Folder

GROUP = ("source", "lang", "tokenizer_version")
TOTALS_SCHEMA = "source string, lang string, tokenizer_version string, n_documents bigint, n_tokens bigint"


def tokenizer_version(path: str | Path) -> str:
    """Return the file stem plus a content hash, so editing the file changes the version."""
    return (
        f"{Path(path).stem}@{hashlib.sha256(Path(path).read_bytes()).hexdigest()[:12]}"
    )


def count_tokens(docs: DataFrame, tokenizer: str | Path | None = None) -> DataFrame:
    """Add ``n_tokens`` and ``tokenizer_version`` columns, overwriting them if present.

    Counts cover the full text and exclude special tokens; null or empty text has zero tokens.
    Duplicate rows are counted separately, and empty input yields empty output.
    """
    path = tokenizer or default_tokenizer()
    encoder = Encoder(docs.sparkSession, path)

    def count_batch_tokens(texts: Texts) -> dict:
        return {"n_tokens": np.diff(encoder.encode(texts)[1])}

    token_counts = with_struct_fields(
        docs, apply_text_udf(count_batch_tokens, "n_tokens bigint")
    )
    return token_counts.withColumn("tokenizer_version", F.lit(tokenizer_version(path)))


def inserted(token_counts: DataFrame) -> DataFrame:
    """Return positive deltas that add documents and their token counts to the totals."""
    return _signed_deltas(token_counts, 1)


def deletion_deltas(token_counts: DataFrame) -> DataFrame:
    """Return negative deltas for deleted documents. Counts must match those originally inserted."""
    return _signed_deltas(token_counts, -1)


def update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas for documents whose token count, source, language or tokenizer changed."""
    return deletion_deltas(before).union(inserted(after))


def _signed_deltas(token_counts: DataFrame, sign: int) -> DataFrame:
    n_tokens = F.coalesce(F.col("n_tokens").cast("bigint"), F.lit(0))
    return token_counts.select(
        *[F.col(key).cast("string") for key in GROUP],
        F.lit(sign).cast("bigint").alias("n_documents"),
        (sign * n_tokens).alias("n_tokens"),
    )


class TokenRollup:
    """Persisted totals with one snapshot per committed batch. Concurrent writers are unsupported.

    A null source or language forms its own group, and a null token count is treated as zero. Groups
    with zero documents and zero tokens are dropped. Deleting documents that were never inserted
    produces negative totals, which a later insert offsets.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder)

    def commit(self, deltas: DataFrame, batch_id: int) -> bool:
        """Apply a batch of deltas and return whether it was new. Compatible with ``foreachBatch``.

        Batch ids must be consecutive from 0, and batches may be empty. Commits are idempotent: an
        already committed batch is skipped without being read. New totals are staged and then
        renamed, so a failed attempt leaves the totals unchanged and is safe to retry.
        """
        if (self.folder / batch_id).exists():
            return False
        if batch_id != 0 and not (self.folder / (batch_id - 1)).exists():
            raise ValueError(
                f"batch {batch_id} cannot be committed before batch {batch_id - 1}"
            )
        totals = (
            self.totals(batch_id - 1)
            .unionByName(deltas.select(*GROUP, "n_documents", "n_tokens"))
            .groupBy(*GROUP)
            .agg(
                F.sum("n_documents").alias("n_documents"),
                F.sum("n_tokens").alias("n_tokens"),
            )
            .filter((F.col("n_documents") != 0) | (F.col("n_tokens") != 0))
        )
        (self.folder / batch_id).publish(totals)
        return True

    def last_batch(self) -> int:
        """Return the id of the last committed batch, or -1 if there is none."""
        return self.folder.count_numbered() - 1

    def totals(self, batch_id: int | None = None) -> DataFrame:
        """Return the totals per group as of ``batch_id``, defaulting to the latest batch."""
        batch_id = self.last_batch() if batch_id is None else batch_id
        if batch_id < 0:
            return create_literal_df(self.spark, TOTALS_SCHEMA, [])
        return self.spark.read.schema(TOTALS_SCHEMA).parquet(
            (self.folder / batch_id).path
        )
