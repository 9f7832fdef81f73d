"""Tokenization from a ``tokenizers`` file, cached to encode each distinct word once per task."""

from __future__ import annotations

import os
import re
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from reelrank.llm.texts import (
    Texts,
    lengths_to_offsets,
    find_segment_ids,
    range_mask,
    concat_ranges,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The UTF-8 lead bytes of all non-ASCII whitespace characters.
_MAYBE_WHITESPACE = (0xC2, 0xE1, 0xE2, 0xE3)
_VISIBLE = bytes(byte > 0x20 and byte not in _MAYBE_WHITESPACE for byte in range(256))
_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))

_CACHE_BYTES = 32 * 1024 * 1024
_WORDS_PER_CALL = 2048


def default_tokenizer() -> Path:
    """Return the path of the default byte-level tokenizer under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("pass the path of a tokenizer file, or set TOKENIZER_DIR")
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class Encoder:
    """Batch encoder producing the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level BPE never merges across pre-tokenizer boundaries, so texts are split at
    guaranteed boundaries and token ids are cached per word. Other tokenizers fall back to encoding
    full texts. The tokenizer file is read once and broadcast; its size scales with the vocabulary.
    """

    def __init__(self, spark: SparkSession, path: str | Path | None = None):
        definition = Path(path or default_tokenizer()).read_text(encoding="utf-8")
        self._definition = spark.sparkContext.broadcast(definition)
        self._forget()

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset into it."""
        if self._token_bytes is None:
            return self._encode_whole(texts)
        boundaries = self._borders(texts)
        words = Texts(texts.data, boundaries).to_arrow().dictionary_encode()
        cache_indices = self._look_up(words.dictionary)[words.indices.to_numpy()]
        token_counts = np.diff(self._offsets)[cache_indices]
        ids = self._ids[concat_ranges(self._offsets[cache_indices], token_counts)]
        return (
            ids,
            lengths_to_offsets(token_counts)[
                np.searchsorted(boundaries, texts.offsets)
            ],
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray | None:
        """Byte length of each token by id; ``None`` unless this is a plain byte-level BPE."""
        tokenizer = self._tokenizer
        pre_tokenizer = tokenizer.pre_tokenizer
        model = tokenizer.model
        vocabulary = tokenizer.get_vocab()
        added_tokens = tokenizer.get_added_tokens_decoder()
        if (
            tokenizer.normalizer is not None
            or not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            or not isinstance(model, models.BPE)
            or pre_tokenizer.add_prefix_space
            or not pre_tokenizer.use_regex
            or any(
                (
                    model.dropout,
                    model.continuing_subword_prefix,
                    model.end_of_word_suffix,
                )
            )
            or any(token.lstrip or token.rstrip for token in added_tokens.values())
            or not vocabulary.keys() >= set(pre_tokenizer.alphabet())
        ):
            return None
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        lengths[list(added_tokens)] = [
            len(token.content.encode()) for token in added_tokens.values()
        ]
        return lengths

    def _encode_whole(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode
        ids = [encode(text.decode(), add_special_tokens=False).ids for text in texts]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            list(map(len, ids))
        )

    def _borders(self, texts: Texts) -> np.ndarray:
        """Return the byte offsets at which texts can be safely split.

        Splits fall before a word's leading space, around a newline that precedes a word, and after
        a run of letters.
        """
        values = texts.values
        is_letter = texts.flags(_LETTER)
        is_visible_mid_text = np.append(texts.flags(_VISIBLE), False)
        is_visible_mid_text[texts.offsets] = False
        next_is_visible = is_visible_mid_text[1:-1]
        is_line_break = (values[:-1] == ord("\n")) & next_is_visible
        is_boundary = np.zeros(len(values) + 1, np.bool_)
        is_boundary[:-2] = is_line_break | ((values[:-1] == ord(" ")) & next_is_visible)
        is_boundary[1:-1] |= is_line_break | (
            is_letter[:-1] & ~is_letter[1:] & (values[1:] < 0x80)
        )
        # Added tokens are matched before pre-tokenization, so texts containing one are not split.
        for token in self._tokenizer.get_added_tokens_decoder().values():
            matches = re.finditer(re.escape(token.content.encode()), texts.data)
            if positions := [match.start() for match in matches]:
                text_ids = np.unique(find_segment_ids(texts.offsets, positions))
                is_boundary[
                    range_mask(
                        texts.offsets[text_ids],
                        texts.offsets[text_ids + 1],
                        len(is_boundary),
                    )
                ] = False
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the given distinct words, encoding and caching any misses."""
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        cache_indices = (
            pc.index_in(words, self._words).fill_null(-1).to_numpy().astype(np.int64)
        )
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._learn(words.take(misses))
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        strings = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        batches = (
            strings[i : i + _WORDS_PER_CALL]
            for i in range(0, len(strings), _WORDS_PER_CALL)
        )
        encode = self._tokenizer.encode_batch_fast
        encodings = (
            encode([batch], is_pretokenized=True, add_special_tokens=False)[0]
            for batch in batches
        )
        ids = np.concatenate(
            [np.array(encoding.ids, np.uint32) for encoding in encodings]
        )
        ends = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), Texts.of(words).offsets[1:]
        )
        self._offsets = np.concatenate([self._offsets, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids])
        self._words = pa.concat_arrays([self._words, words])

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = np.empty(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)
