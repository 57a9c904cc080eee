"""Word counts. Each non-null ``line`` is a document, tokenized by splitting on single spaces.

Empty tokens count as words. Case, punctuation and Unicode form are not normalized.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairstream.arguments import require_int
from fairstream.operators.ranking import filter_top_ranks, build_score_histogram
from fairstream.sources.storage import materialize


def tokenize_line() -> Column:
    """Split ``line`` into an array of words."""
    return F.split("line", " ")


def split_into_lines(df: DataFrame, text_col: str, *keep_cols: str) -> DataFrame:
    """Split ``text_col`` on line feeds, returning one document per line."""
    return df.select(*keep_cols, F.explode(F.split(text_col, "\n")).alias("line"))


def explode_words(documents: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per ``word`` occurrence."""
    return documents.select(*keep_cols, F.explode(tokenize_line()).alias("word"))


def count_words(documents: DataFrame, *by: str) -> DataFrame:
    """Return the ``freq`` of each ``word`` per group. Map-side aggregation avoids hot-key skew."""
    return (
        explode_words(documents, *by)
        .groupBy(*by, "word")
        .agg(F.count("*").alias("freq"))
    )


def count_words_in_buckets(
    documents: DataFrame, buckets: int, id_col: str
) -> DataFrame:
    """Count words in two stages: within hash buckets of documents, then across buckets."""
    bucket = F.pmod(F.xxhash64(id_col), F.lit(require_int("buckets", buckets)))
    partial_counts = count_words(documents.withColumn("bucket", bucket), "bucket")
    return partial_counts.groupBy("word").agg(F.sum("freq").alias("freq"))


def count_words_in_partitions(documents: DataFrame, partitions: int) -> DataFrame:
    """Count words with at most ``partitions`` partial counts per word.

    Input splits are coalesced rather than repartitioned, so the raw text is not shuffled.
    """
    return count_words(
        documents.select("line").coalesce(require_int("partitions", partitions))
    )


def count_terms(documents: DataFrame, *keep_cols: str) -> DataFrame:
    """Return the ``freq`` of each ``word`` within each document, without a shuffle.

    Each document's words are sorted and run-length encoded, producing one row per run.
    """
    boundaries_sql = (
        "filter(sequence(0, size(words)), i -> NOT get(words, i - 1) <=> get(words, i))"
    )
    return (
        documents.where(F.col("line").isNotNull())
        .select(*keep_cols, F.sort_array(tokenize_line()).alias("words"))
        .selectExpr("*", f"{boundaries_sql} AS edges")
        .selectExpr("*", "posexplode(slice(edges, 2, size(edges) - 1)) AS (run, stop)")
        .selectExpr(
            *keep_cols, "words[stop - 1] AS word", "bigint(stop - edges[run]) AS freq"
        )
    )


def vocabulary(documents: DataFrame) -> DataFrame:
    """Return each ``word`` with its total ``freq`` and its document frequency, ``n_docs``."""
    terms = count_terms(documents)
    return terms.groupBy("word").agg(
        F.sum("freq").alias("freq"), F.count("*").alias("n_docs")
    )


def corpus_stats(documents: DataFrame, *by: str) -> DataFrame:
    """Return document, word and distinct word counts, and mean distinct word length, per group.

    Every document has exactly one first word, so documents can be counted in the same pass.
    """
    words = documents.select(
        *by, F.posexplode(tokenize_line()).alias("position", "word")
    )
    counts = words.groupBy(*by, "word").agg(
        F.count("*").alias("freq"), F.count_if(F.col("position") == 0).alias("n_first")
    )
    return counts.groupBy(*by).agg(
        F.coalesce(F.sum("n_first"), F.lit(0)).alias("n_docs"),
        F.coalesce(F.sum("freq"), F.lit(0)).alias("n_words"),
        F.count("*").alias("n_distinct_words"),
        F.avg(F.length("word")).alias("avg_word_length"),
    )


def top_words(documents: DataFrame, by: str, k: int) -> DataFrame:
    """Return each group's top ``k`` words, including ties, with their share of its word count."""
    counts = materialize(count_words(documents, by), "word-counts")
    share = F.col("freq") / F.sum(F.col("freq") * F.col("n_tied")).over(
        Window.partitionBy(by)
    )
    histogram = build_score_histogram(counts, [by], "freq").withColumn(
        "word_share", share
    )
    return filter_top_ranks(counts, histogram, [by], "freq", k)
