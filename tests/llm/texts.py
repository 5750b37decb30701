"""Synthetic text and document DataFrames for the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession

from feeworth.llm.corpus import TABLE_SCHEMAS
from tests.helpers import make_df

SYLLABLES = {
    "north": "th an er in on at st ing ed wh".split(),
    "south": "la ra co ción ñe do es mi ue ll".split(),
    "east": "ка ро ни ст ве ло да ми ту же".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "north") -> str:
    """Generate deterministic text made of synthetic words of two to four syllables."""
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a `documents` DataFrame with a single language and source, and sequential IDs starting at 0."""
    rows = [
        (doc_id, text, "north", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, rows, TABLE_SCHEMAS["documents"])


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: row["doc_id"])
