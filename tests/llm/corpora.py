"""Small test corpora with edge cases, and reference implementations for operators. All texts are synthetic."""

from __future__ import annotations

import os
from collections.abc import Iterable
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.tables import to_dicts, make_df

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = "score seed cell root shard line lines listed kept place row level ids count a b host".split()


def tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def prose(seed: int, num_words: int) -> str:
    rng = Random(seed)
    syllables = "ka lo mi re tu sé ña vo di pe zu gä".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def perturb_text(text: str, num_edits: int, seed: int) -> str:
    rng, words = Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = prose(rng.getrandbits(32), 1)
    return " ".join(words)


def edge_case_texts() -> dict[int, str | None]:
    """Return null, empty, blank, tiny, periodic, duplicate and very long texts, keyed by negative and extreme IDs."""
    texts = [
        None,
        "",
        " \t\n",
        "x",
        "X",
        "one two",
        "a" * 700,
        "ha " * 300,
        "日本語😀\x00 z\r\n\r\n",
        prose(-1, 80),
    ]
    return {
        **dict(enumerate(texts, -20)),
        2**63 - 1: prose(-1, 80),
        -(2**63): prose(10_000, 90_000),
    }


def documents(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    """Build a DataFrame from ``texts``, adding a duplicate row, a duplicate ID, a null ID and colliding columns."""
    rows = list(texts.items())
    if rows:
        rows += [rows[-1], (rows[-1][0], None), (None, rows[-1][1])]
    docs_df = make_df(spark, "doc_id bigint, text string", rows).repartition(3)
    return docs_df.withColumns(
        {name: F.lit(None).cast("string") for name in COLLIDING_COLUMN_NAMES}
    )


def index_by_id(df: DataFrame, id_col: str = "doc_id") -> dict[int, dict]:
    rows = to_dicts(df)
    assert len(rows) == len({row[id_col] for row in rows})
    return {row.pop(id_col): row for row in rows}


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
