"""Builders for small test corpora. All texts are synthetic."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barlake.schemas import LONG, TEXT, struct_of
from barlake.sources.frames import create_dataframe

DOCUMENT_SCHEMA = struct_of(doc_id=LONG, text=TEXT)
LABEL_SCHEMA = struct_of(doc_id=LONG, label=LONG)

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "fingerprint",
    "members",
    "_slice",
    "score",
    "label",
    "kept",
    "row",
    "rank",
    "dropped_id",
    "others",
    "a.b",
)

_SYLLABLES = (
    "an",
    "ber",
    "co",
    "di",
    "el",
    "fu",
    "ga",
    "hon",
    "is",
    "ja",
    "ke",
    "lo",
    "mü",
    "né",
    "or",
    "ta",
)


def vocabulary(filename: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def generate_prose(seed: int, num_words: int = 80) -> str:
    """Generate sentences of random pseudo-words, a few of them frequent and most rare."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 1, 2, 2, 3))))
        for _ in range(num_words)
    )
    return " ".join(
        word + rng.choice(("", "", "", "", "", "", ",", ".")) for word in words
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    return create_dataframe(spark, rows, DOCUMENT_SCHEMA).repartition(num_partitions)


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_dataframe(spark, rows, LABEL_SCHEMA)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*",
        *(
            lit(None if name == "label" else name).cast("string").alias(name)
            for name in CONFLICTING_COLUMNS
        ),
    )


# Nulls, empty and whitespace-only texts, a duplicate row, unusual characters and one very long text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "the same row twice"),
    (4, "the same row twice"),
    (None, "a text without an id"),
    (-5, "İstanbul ΟΔΟΣ é    漢字 🙂 \x00\x1f <|endoftext|> don't"),
    (2**62, generate_prose(0, 150_000)),
]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order returned by `values`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
