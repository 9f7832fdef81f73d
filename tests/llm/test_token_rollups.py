from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelrank.llm import tokens
from reelrank.llm.texts import Texts
from reelrank.llm.token_rollups import (
    TokenRollup,
    count_tokens,
    deletion_deltas,
    inserted,
    update_deltas,
)
from tests.llm.corpora import edge_case_texts, collect_by_id, documents, assign_doc_ids
from tests.support import make_df, get_sorted_rows

TOKEN_COUNTS_SCHEMA = (
    "source string, lang string, tokenizer_version string, n_tokens bigint"
)
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x85\xa0 　'.,1é語🙂—",
    "s",
    "'ll",
    "The",
    "<|endoftext|>",
]


def test_word_cache_does_not_change_token_ids(spark, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 5000)
    encoder = tokens.Encoder(spark)
    tokenizer = Tokenizer.from_file(str(tokens.default_tokenizer()))

    @settings(max_examples=1500, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
        )
    )
    def assert_matches_tokenizer(texts):
        token_ids, offsets = encoder.encode(Texts.of(pa.array(texts)))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == expected

    assert_matches_tokenizer()


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
def test_token_counts_match_reference_tokenizer(spark, name):
    path = tokens.default_tokenizer().with_stem(name)
    rows = assign_doc_ids(edge_case_texts())
    encode = Tokenizer.from_file(str(path)).encode

    actual = collect_by_id(
        count_tokens(documents(spark, rows), path), "n_tokens", "tokenizer_version"
    )

    for doc_id, text in rows:
        assert actual[doc_id][0] == len(
            encode(text or "", add_special_tokens=False).ids
        )
        assert actual[doc_id][1].startswith(f"{name}@")


def test_totals_reflect_inserts_deletes_and_updates(spark, tmp_path):
    def make_counts(*rows):
        return make_df(spark, TOKEN_COUNTS_SCHEMA, rows)

    web = ("web", "en", "v1")
    book = ("book", "de", "v1")
    unknown = (None, None, "v1")
    rollup = TokenRollup(spark, tmp_path / "totals")
    assert get_sorted_rows(rollup.totals()) == []

    initial = make_counts(
        (*web, 5), (*web, 5), (*web, 7), (*book, 9), (*unknown, None), (*unknown, 2)
    )
    rollup.commit(inserted(initial), 0)
    rollup.commit(deletion_deltas(make_counts((*web, 5), (*book, 9))), 1)
    rollup.commit(inserted(make_counts()), 2)
    before = make_counts((*web, 7), (*unknown, 2))
    after = make_counts(("web", "en", "v2", 6), (*unknown, 3))
    rollup.commit(update_deltas(before, after), 3)

    assert get_sorted_rows(TokenRollup(spark, tmp_path / "totals").totals()) == [
        (*unknown, 2, 3),
        (*web, 1, 5),
        ("web", "en", "v2", 1, 6),
    ]
    assert get_sorted_rows(rollup.totals(0)) == [
        (*unknown, 2, 2),
        (*book, 1, 9),
        (*web, 3, 17),
    ]


def test_batch_commit_is_idempotent(spark, tmp_path):
    rollup = TokenRollup(spark, tmp_path / "totals")
    deltas = inserted(make_df(spark, TOKEN_COUNTS_SCHEMA, [("web", "en", "v1", 5)]))
    failing_deltas = deltas.repartition(1).withColumn(
        "n_tokens", F.raise_error("source").cast("bigint")
    )

    assert rollup.commit(deltas, 0)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        rollup.commit(failing_deltas, 1)
    assert rollup.last_batch() == 0
    assert [rollup.commit(deltas, batch_id) for batch_id in (1, 1, 0)] == [
        True,
        False,
        False,
    ]
    with pytest.raises(ValueError, match="before batch 2"):
        rollup.commit(deltas, 3)
    assert get_sorted_rows(rollup.totals()) == [("web", "en", "v1", 2, 10)]
