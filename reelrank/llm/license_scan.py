"""Detect short license notices in documents, using fuzzy matching to tolerate typos.

A notice that allows ``k`` edits is split into ``k + 1`` seeds. At least one seed must stay intact,
so a single exact multi-pattern search finds every candidate position. Only the few bytes around a
seed are passed to the ``regex`` library's fuzzy matcher. No shuffle is required.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.corpus import apply_text_udf, with_struct_fields
from reelrank.llm.texts import (
    ALPHANUMERIC,
    Texts,
    Words,
    lengths_to_offsets,
    find_segment_ids,
    range_mask,
    span_lists,
)

_RESULT_SCHEMA = (
    "n_words bigint, notices array<struct<start: bigint, end: bigint, word: bigint, "
    "label: string, phrase: string, edits: int>>"
)


@dataclass(frozen=True)
class Notice:
    """A phrase that identifies a license.

    Attributes:
        phrase: lowercase words separated by single spaces.
        max_edits: maximum number of byte insertions, deletions and substitutions.
        exact_words: words that must match exactly, because an edit would identify another license.
    """

    label: str
    phrase: str
    max_edits: int = 0
    exact_words: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        words = Texts.of(pa.array([self.phrase])).lower().words(ALPHANUMERIC).to_arrow()
        if b" ".join(words.to_pylist()) != self.phrase.encode():
            raise ValueError(
                f"{self.phrase!r} is not lower-case words with single spaces"
            )
        if not 0 <= self.max_edits < len(self.phrase):
            raise ValueError(f"{self.phrase!r} cannot take {self.max_edits} edits")


# Standard phrases used to cite common licenses.
NOTICES = (
    Notice("mit", "under the mit license", 2, ("mit",)),
    Notice("mit", "permission is hereby granted free of charge", 3),
    Notice("apache-2", "apache license version 2", 2, ("2",)),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 3),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "creative commons attribution sharealike", 3),
    Notice("cc0", "cc0 1 0 universal", 1, ("cc0",)),
    Notice("gpl-2", "gnu general public license version 2", 3, ("2",)),
    Notice("gpl-3", "gnu general public license version 3", 3, ("3",)),
    Notice("lgpl", "gnu lesser general public license", 2),
    Notice("agpl", "gnu affero general public license", 2),
    Notice("mpl", "mozilla public license", 2),
    Notice("bsd", "redistribution and use in source and binary forms", 3),
    Notice("all-rights-reserved", "all rights reserved", 1),
)


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Add ``n_words``, the matched ``notices``, their ``labels`` and a ``score``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased; separators are
    normalized to a single space. Notices match whole words. Each match includes its UTF-8 byte
    range (``start``, ``end``), the zero-based index of its first ``word``, its ``label``,
    ``phrase`` and ``edits``. All exact matches are reported. A fuzzy match is dropped in favour of
    an overlapping match of the same phrase that has fewer edits or, on a tie, starts earlier.

    ``labels`` are distinct, sorted and comma-separated. ``score`` is one minus the best match's
    edits per byte. Null or empty text has no words, no notices, empty labels and score 0. Only
    ``text`` is read, without truncation, so duplicate rows get identical results. Empty input
    produces empty output. Existing columns with the same names as the outputs are replaced.
    """
    if not notices:
        raise ValueError("give at least one notice")
    scanned_df = with_struct_fields(
        docs, apply_text_udf(_Scanner(tuple(notices)), _RESULT_SCHEMA)
    )
    match_scores = F.transform(
        "notices", lambda n: 1 - n["edits"] / F.octet_length(n["phrase"])
    )
    score = F.coalesce(F.array_max(match_scores), F.lit(0.0))
    return scanned_df.withColumns(
        {"labels": join_labels(F.col("notices")), "score": score}
    )


def join_labels(notices: Column) -> Column:
    """Return the distinct labels of the matched notices as a sorted, comma-separated string."""
    return F.array_join(F.sort_array(F.array_distinct(notices["label"])), ",")


class _Match(NamedTuple):
    edits: int
    start: int
    end: int


@dataclass(frozen=True)
class _Scanner:
    """Matches notices in normalized text: one space after each word, one character per byte."""

    notices: tuple[Notice, ...]

    def __call__(self, texts: Texts) -> dict:
        words = texts.lower().words(ALPHANUMERIC)
        text, word_starts = _join_words(words)
        matches = sorted(self._search(text, word_starts[words.offsets]))
        starts, ends, notice_ids, edits = np.array(matches, np.int64).reshape(-1, 4).T
        first = find_segment_ids(word_starts, starts)
        last = find_segment_ids(word_starts, ends - 1)
        notices = span_lists(
            words.starts[first],
            words.ends[last],
            texts.offsets,
            word=first - words.offsets[find_segment_ids(words.offsets, first)],
            label=pa.array([n.label for n in self.notices]).take(notice_ids),
            phrase=pa.array([n.phrase for n in self.notices]).take(notice_ids),
            edits=edits,
        )
        return {"n_words": words.counts, "notices": notices}

    def _search(
        self, text: str, doc_offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        candidates = defaultdict(set)
        for last_index, seed_entries in self._seeds.iter(text):
            doc_index = int(find_segment_ids(doc_offsets, last_index))
            for notice_id, seed_end in seed_entries:
                candidates[doc_index, notice_id].add(last_index + 1 - seed_end)
        for (doc_index, notice_id), starts in candidates.items():
            low, high = doc_offsets[doc_index : doc_index + 2].tolist()
            matches = {
                self._verify(text, notice_id, start, low, high) for start in starts
            }
            for match in _resolve_overlaps(matches - {None}):
                yield match.start, match.end, notice_id, match.edits

    def _verify(
        self, text: str, notice_id: int, start: int, low: int, high: int
    ) -> _Match | None:
        """Return the match with the fewest edits near ``start`` in ``text[low:high]``, if any."""
        margin = self.notices[notice_id].max_edits
        window = max(low, start - margin), min(
            high, start + len(self._phrases[notice_id]) + margin + 1
        )
        required_words = {
            _to_byte_string(word) for word in self.notices[notice_id].exact_words
        }
        for edits, pattern in enumerate(self._patterns[notice_id]):
            for match in pattern.finditer(text, *window, overlapped=True):
                if required_words.issubset(match[0].split(" ")):
                    return _Match(edits, *match.span())
        return None

    @cached_property
    def _phrases(self) -> list[str]:
        return [_to_byte_string(notice.phrase) for notice in self.notices]

    @cached_property
    def _patterns(self) -> list[list[regex.Pattern]]:
        """Whole-word patterns, indexed by notice and then by number of allowed edits."""
        return [
            [
                regex.compile(f"(?<![^ ])(?:{regex.escape(phrase)}){{e<={edits}}}(?= )")
                for edits in range(notice.max_edits + 1)
            ]
            for notice, phrase in zip(self.notices, self._phrases)
        ]

    @cached_property
    def _seeds(self) -> ahocorasick.Automaton:
        """Aho-Corasick automaton mapping seeds to (notice index, end offset in phrase) pairs."""
        automaton = ahocorasick.Automaton()
        for notice_id, (notice, phrase) in enumerate(zip(self.notices, self._phrases)):
            n_seeds = notice.max_edits + 1
            for start, end in pairwise(
                len(phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                seed = phrase[start:end]
                automaton.add_word(seed, [*automaton.get(seed, []), (notice_id, end)])
        automaton.make_automaton()
        return automaton


def _to_byte_string(text: str) -> str:
    return text.encode().decode("latin-1")


def _join_words(words: Words) -> tuple[str, np.ndarray]:
    """Join the words with a space after each; return the string and the word start offsets."""
    starts = lengths_to_offsets(words.ends - words.starts + 1)
    buffer = np.full(starts[-1], ord(" "), np.uint8)
    word_bytes = words.texts.values[words.texts.flags(ALPHANUMERIC)]
    buffer[range_mask(starts[:-1], starts[1:] - 1, len(buffer))] = word_bytes
    return buffer.tobytes().decode("latin-1"), starts


def _resolve_overlaps(matches: set[_Match]) -> Iterator[_Match]:
    covered_positions: set[int] = set()
    for match in sorted(matches):
        span = range(match.start, match.end)
        if match.edits == 0 or covered_positions.isdisjoint(span):
            covered_positions.update(span)
            yield match
