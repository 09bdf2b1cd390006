"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from landfall.llm.exchange import BUCKET_BYTES
from landfall.sources.tables import local_table
from tests.site import session_settings

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = "id text_hash row kept score size spans seeds words digest node component start count bucket".split()


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Build a multi-partition ``(doc_id, text, ...)`` DataFrame with extra columns to test for name collisions."""
    return with_conflicting_columns(
        local_table(
            spark, rows, f"doc_id long, text string{extra_ddl and ', '}{extra_ddl}"
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    ).repartition(3)


def use_small_buckets(
    spark: SparkSession, **settings: object
) -> AbstractContextManager:
    """Temporarily disable automatic broadcast joins and spread even a few kilobytes over many buckets."""
    return session_settings(
        spark,
        {
            BUCKET_BYTES.key: 4000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            **settings,
        },
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, count: int) -> list[str]:
    syllables = "ka lo mi ne su ta ri vo pe du é ßa".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 6))) for _ in range(count)]


def generate_overlapping_texts(
    seed: int, count: int = 60
) -> list[tuple[int, str | None]]:
    """Generate texts sharing passages of varying length, plus duplicate, periodic, NUL-byte, null and empty texts."""
    rng = random.Random(seed)
    passages = [generate_words(rng, rng.randint(5, 90)) for _ in range(8)]
    texts = [
        None,
        "",
        " \t\n",
        "a" * 700,
        "a" * 150,
        "ab " * 200,
        "\0" * 130,
        "x\0" * 90,
        "é" * 120,
        "è" + "é" * 70,
    ]
    while len(texts) < count:
        words = []
        for _ in range(rng.randint(1, 5)):
            passage = rng.choice(passages)
            words += (
                generate_words(rng, rng.randint(0, 30))
                + passage[rng.randint(0, 4) : rng.randint(4, 90)]
            )
        texts.append(
            "".join(
                word + rng.choices([" ", "\n", " \t"], [60, 1, 1])[0] for word in words
            )
        )
        if rng.random() < 0.15:
            texts.append(rng.choice(texts))
    ids = rng.sample(range(-20, 10 * count), len(texts))
    return list(zip(ids, texts, strict=True))
