"""Shared test data and helpers for the corpus tests. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.runtime.scratch import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "north": "th er on an re he in ed nd ha".split(),
    "south": "ción ue ar ll ez os ña ga bo que".split(),
    "east": "жи ва ко ст ро ни ем да лу ть".split(),
}


def prose(seed: int, words: int = 120, lang: str = "north") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "12345 67890",
    "a a a a a a a",
    "nul\x00byte \x1c\x85 no\u00a0break\u2003 wide\u3000 \u2028",
    "İstanbul ΟΔΟΣ straße e\u0301 😀👍🏽 漢字かな",
    "same line\nsame line\n\n\nsame line \nsame line",
    "x" * 50_000,
    prose(0, 70_000),
    "one",
]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame with a zero-based ``doc_id`` and a ``text`` column."""
    return create_local_df(spark, enumerate(texts), "doc_id long, text string")


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns: the given ``names``, common helper column names and a name containing a dot."""
    return df.withColumns(
        dict.fromkeys([*names, "count", "term", "_piece", "a.b"], F.lit("clutter"))
    )


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [
        value
        for _, value in sorted(
            df.select("doc_id", column).collect(), key=lambda row: row[0]
        )
    ]
