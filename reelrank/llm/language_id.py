"""Language identification with a bidirectional recurrent network over UTF-8 bytes.

The network is trained on a bounded sample and serialized with each task. Texts are split into
chunks (lanes) of ``LANE_BYTES``, so short and very long texts can share a batch. Every byte is
classified, and a document's probabilities are the mean over its bytes. Inference needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm import gru
from reelrank.llm.corpus import apply_text_udf, with_struct_fields
from reelrank.llm.texts import Texts, concat_ranges, run_starts, span_lists

UNDETERMINED = "und"
LANE_BYTES = 256
MAX_LANGUAGES = 1000

_LANES_PER_BATCH = 256
_PASSAGE_CHARACTERS = 512


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling settings and hyperparameters for training.

    Attributes:
        rows_per_language: maximum number of distinct texts sampled per language. Each text
            contributes one passage of at most 512 characters.
        hidden: hidden state size in each direction.
        steps: number of weight updates, each on ``batch`` sequences of ``unrolled`` bytes.
    """

    rows_per_language: int = 1000
    hidden: int = 16
    steps: int = 250
    batch: int = 64
    unrolled: int = 48
    learning_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its class labels. ``network`` is None if there are no languages."""

    languages: tuple[str, ...]
    network: gru.Network | None

    def pooled(self, texts: Texts) -> np.ndarray:
        """Return mean-pooled ``(text, language)`` probabilities, or zeros without predictions."""
        sums = np.zeros((len(texts), len(self.languages)))
        for text_ids, mask, probabilities in self._lanes(texts):
            np.add.at(sums, text_ids, (probabilities * mask[:, None]).sum(axis=0).T)
        return np.minimum(sums / np.maximum(np.diff(texts.offsets), 1)[:, None], 1)

    def byte_labels(self, texts: Texts) -> np.ndarray:
        """Return the index of the most likely language for each byte."""
        labels = [
            scores.argmax(axis=1).T[mask.T] for _, mask, scores in self._lanes(texts)
        ]
        return np.concatenate(labels) if labels else np.zeros(len(texts.data), np.int64)

    def _lanes(
        self, texts: Texts
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the text indices, non-padding mask and probabilities for each batch of lanes."""
        if self.network is None:
            return
        lane_counts = -(-np.diff(texts.offsets) // LANE_BYTES)
        text_ids = np.repeat(np.arange(len(texts)), lane_counts)
        starts = texts.offsets[text_ids] + LANE_BYTES * concat_ranges(0, lane_counts)
        for batch_start in range(0, len(text_ids), _LANES_PER_BATCH):
            batch = slice(batch_start, batch_start + _LANES_PER_BATCH)
            symbols = _encode_lanes(texts, text_ids[batch], starts[batch], LANE_BYTES)
            yield text_ids[batch], symbols != gru.PADDING, self.network.probabilities(
                symbols
            )


def fit_language_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns; no other column is read.

    Rows with a null language or no letters are ignored, and duplicate rows count once. The
    result is independent of row order and partitioning. If no row is usable, the model has no
    languages and labels every document as undetermined.
    """
    sample = _sample_passages(labelled_df, config)
    if not len(sample):
        return LanguageModel((), None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    texts = Texts.of(sample["passage"].combine_chunks())
    rng = np.random.default_rng(config.seed)

    def next_batch() -> tuple[np.ndarray, np.ndarray]:
        text_ids = rng.integers(len(texts), size=config.batch)
        max_offsets = np.maximum(np.diff(texts.offsets)[text_ids] - config.unrolled, 0)
        starts = texts.offsets[text_ids] + rng.integers(max_offsets + 1)
        return _encode_lanes(texts, text_ids, starts, config.unrolled), labels[text_ids]

    network = gru.Network.untrained(config.hidden, len(languages), rng)
    gru.train(network, next_batch, config.steps, config.learning_rate)
    return LanguageModel(tuple(languages), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its pooled probability ``score``, replacing columns of those names.

    Only ``text`` is read, without truncation, so duplicate rows get identical results. Text that
    is null, empty or has no letters is labelled ``und`` with score 0. Ties go to the language that
    sorts first. Empty input produces empty output.
    """
    class_names = pa.array([UNDETERMINED, *model.languages])

    def predict(texts: Texts, has_letters: pa.Array) -> dict:
        scores = (
            model.pooled(texts) * has_letters.to_numpy(zero_copy_only=False)[:, None]
        )
        scores = np.pad(scores, ((0, 0), (1, 0)))
        return {
            "lang_pred": class_names.take(scores.argmax(axis=1)),
            "score": scores.max(axis=1),
        }

    return with_struct_fields(
        docs, apply_text_udf(predict, "lang_pred string, score double", has_letter())
    )


def label_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_spans``: contiguous UTF-8 byte ranges with the same predicted language.

    The spans show where a multilingual document switches language. Null or empty text has none.
    """
    class_names = pa.array(model.languages or [UNDETERMINED])

    def predict_spans(texts: Texts) -> dict:
        labels = model.byte_labels(texts)
        boundaries = np.union1d(np.flatnonzero(run_starts(labels)), texts.offsets)
        starts, ends = boundaries[:-1], boundaries[1:]
        lang = class_names.take(labels[starts])
        return {"lang_spans": span_lists(starts, ends, texts.offsets, lang=lang)}

    schema = "lang_spans array<struct<start: bigint, end: bigint, lang: string>>"
    return with_struct_fields(docs, apply_text_udf(predict_spans, schema))


def has_letter() -> Column:
    """Return whether ``text`` contains a letter in any script; false for null."""
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _sample_passages(labelled_df: DataFrame, config: TrainingConfig) -> pa.Table:
    """Sample passages from the lowest-hash texts of each language, in deterministic order."""
    valid_df = (
        labelled_df.select(F.col("lang").cast("string"), "text")
        .dropna()
        .filter(has_letter())
    )
    sample_hash = F.pmod(F.xxhash64("text", F.lit(config.seed)), F.lit(2**53))
    valid_df = valid_df.withColumn("draw", sample_hash)
    distinct_count = F.approx_count_distinct("draw")
    counts = dict(valid_df.groupBy("lang").agg(distinct_count).take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    # The filter keeps only about twice the target sample size, regardless of corpus size.
    rates = [2 * config.rows_per_language / max(count, 1) for count in counts.values()]
    rate = F.map_from_arrays(F.lit(list(counts)).cast("array<string>"), F.lit(rates))[
        F.col("lang")
    ]
    max_offset = F.greatest(F.length("text") - _PASSAGE_CHARACTERS, F.lit(0))
    start = (F.col("draw") % (max_offset + 1) + 1).cast("int")
    sample = (
        valid_df.filter(F.col("draw") < rate * 2.0**53)
        .select(
            "lang",
            "draw",
            F.substring("text", start, _PASSAGE_CHARACTERS).alias("passage"),
        )
        .distinct()
        .toArrow()
        .sort_by([("lang", "ascending"), ("draw", "ascending")])
    )
    _, sample_sizes = np.unique(sample["lang"].to_numpy(), return_counts=True)
    return sample.filter(concat_ranges(0, sample_sizes) < config.rows_per_language)


def _encode_lanes(
    texts: Texts, text_ids: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return a ``(time, lane)`` matrix of the bytes from each start, padded past the text's end."""
    positions = starts + np.arange(length)[:, None]
    values = texts.values.take(positions, mode="clip").astype(np.int16)
    return np.where(positions < texts.offsets[text_ids + 1], values, gru.PADDING)
