"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

Corpus = list[tuple[int | None, str | None]]

# Names that the operators use internally for intermediate columns.
CONFLICTING_COLUMNS = (
    *"id variant found row number place places hash key group value n_rows _salt".split(),
    *"start end first last run line lines windows unique set node other root leader".split(),
    "a.b `c`",
)

_SYLLABLES = "ka lo mi nu pe ra si to vu ze ñá ßü 語 🙂".split()


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, insert or delete words in the text."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return " ".join(tokens)


def edge_case_texts(seed: int = 0) -> list[str | None]:
    """Generate exact and near duplicates, shared passages, and repetitive, null or near-empty texts."""
    rng = random.Random(seed)
    original = random_text(rng, 150)
    passage = random_text(rng, 75)
    long_text = random_text(rng, 6000)
    texts = [
        None,
        None,
        "",
        " \t\r\n\x0b\x0c",
        "x",
        "X",
        "\x00",
        " ",
        "w" * 3000,
        long_text,
    ]
    texts += [
        "ha " * 400,
        "ha ho " * 150 + "end",
        f"{passage} {passage}",
        long_text[5000:9000],
    ]
    texts += [original] * 3 + [
        original.upper(),
        original.replace(" ", " \n\t"),
        original[:-1],
    ]
    texts += [mutate_text(rng, original, rng.randint(1, 9)) for _ in range(25)]
    texts += [
        f"{random_text(rng, i)} {passage} {random_text(rng, rng.randrange(40))}"
        for i in range(30)
    ]
    texts += [random_text(rng, rng.randrange(1, 120)) for _ in range(25)]
    rng.shuffle(texts)
    return texts


def assign_doc_ids(texts: Sequence[str | None]) -> Corpus:
    """Assign ascending ids to the texts, including negative ids and ids that exceed 32 bits."""
    return [((index - 3) * 3_000_000_001, text) for index, text in enumerate(texts)]


def documents(spark: SparkSession, rows: Corpus) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", rows).repartition(3)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    rows = df.select("doc_id", *columns).toArrow().to_pylist()
    rows_by_id = {row.pop("doc_id"): tuple(row.values()) for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "InArrow"))
