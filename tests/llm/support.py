"""Helpers for small test corpora. All text is synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import data_dir, frame

TEXTS_SCHEMA = "doc_id bigint, text string"

# Names that collide with the operators' internal columns or that need quoting.
CONFLICTING_COLUMN_NAMES = [
    "id",
    "variant",
    "_spare",
    "_SALT",
    "start",
    "key",
    "count",
    "spans",
    "a.b",
    "scope",
]

SYLLABLES = {
    "en": "th he in er an re on at nd ing tion ly".split(),
    "de": "sch ung keit ein ich ver ä ö ü ß tz pf".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ть".split(),
}


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words, ``n_words`` in total."""
    words = []
    for _ in range(n_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        starts_sentence = not words or words[-1].endswith(".")
        words.append(
            (word.capitalize() if starts_sentence else word)
            + "." * (rng.random() < 0.1)
        )
    return " ".join(words).rstrip(".") + "."


def create_documents_df(spark, texts) -> DataFrame:
    """Create a three-partition DataFrame of documents with IDs starting at 0."""
    return frame(spark, enumerate(texts), TEXTS_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the ``CONFLICTING_COLUMN_NAMES`` columns, each with its own name as its value."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_conflicting_columns_preserved(rows) -> None:
    """Assert that collected rows retain the values added by ``with_conflicting_columns``."""
    assert rows
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    """Collect rows into a dict keyed by ``id_col``, asserting that the IDs are unique."""
    rows = df.collect()
    rows_by_id = {row[id_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def load_sample_table(name: str, scale: str = "sf0.001") -> list[dict]:
    """Load a sample table as a list of records."""
    return pq.read_table(f"{data_dir(scale)}/{name}.parquet").to_pylist()
