"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, tokenization.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the
corpus tables. Every stage except the last preserves its input columns, regardless of their names.
Texts are never truncated, and an empty input produces an empty output.

Usage: ``spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairstream.llm.decontamination import drop_contaminated
from fairstream.llm.language import fit_language_model, filter_by_language
from fairstream.llm.pieces import encode, load_piece_model
from fairstream.llm.simhash import drop_near_duplicates
from fairstream.llm.span_dedup import drop_repeated_spans
from fairstream.llm.steps import saved
from fairstream.llm.tables import read_table
from fairstream.session import ensure_min_parallelism
from fairstream.sources.storage import publish


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose detected language is one of the corpus's language labels.

    Drops null texts and texts without letters. A row's own label and id may be null or duplicated.
    """
    return filter_by_language(ensure_min_parallelism(docs), fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Null ids sort last, identical rows collapse to one, and null and blank texts form one group.
    """
    return drop_near_duplicates(ensure_min_parallelism(docs))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans after their first occurrence, and drop documents emptied as a result.

    Recomputes ``n_chars``. Null and empty texts are kept, and duplicate rows get the same result.
    """
    deduped_df = drop_repeated_spans(ensure_min_parallelism(docs))
    return deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark items.

    All other rows pass through unchanged, including null and empty texts and duplicate rows.
    """
    return drop_contaminated(
        ensure_min_parallelism(docs), read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and a flag for whether the tokens decode back to the text.

    No rows are dropped. Null text produces nulls, and empty text produces no tokens.
    """
    encoded_df = encode(ensure_min_parallelism(docs), load_piece_model())
    return encoded_df.withColumn("n_tokens", F.array_size("token_ids").cast("bigint"))


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table.

    Each stage's output is written as Parquet to the shared checkpoint directory, read back as the
    next stage's input, and deleted once that stage completes.
    """
    return _after(read_table(spark, sf_dir, "documents"), len(STAGES), sf_dir)


@saved
def _after(docs: DataFrame, n_stages: int, sf_dir: str) -> DataFrame:
    _, stage = STAGES[n_stages - 1]
    input_df = _after(docs, n_stages - 1, sf_dir) if n_stages > 1 else docs
    return stage(docs.sparkSession, input_df, sf_dir)


def main() -> None:
    """Run the pipeline on the tables given on the command line and publish the result."""
    parser = argparse.ArgumentParser(description="Turn a corpus into training tokens.")
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="where to publish the result")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    print(f"Wrote the tokens to {publish(run(spark, args.tables), args.output)}")


if __name__ == "__main__":
    main()
