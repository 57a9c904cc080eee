"""Word count and vocabulary queries over ``text_lines`` and ``documents``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairstream.operators import approximate, words
from fairstream.session import ensure_min_parallelism, default_partition_count
from fairstream.sources.tables import read_table


def document_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents, including empty ones."""
    return _read_text_lines(spark, data_dir).agg(F.count("line").alias("n_docs"))


def term_counts_per_doc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in each document.

    Returns one row per ``line_id`` and ``word``.
    """
    return words.count_terms(_read_text_lines(spark, data_dir), "line_id")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the corpus.

    Text is split on single spaces without normalization, and empty tokens are kept.
    """
    return words.count_words(_read_text_lines(spark, data_dir))


def word_count_salted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``word_count`` with salting, pre-aggregating in four random document buckets."""
    return words.count_words_in_buckets(_read_text_lines(spark, data_dir), 4, "line_id")


def word_count_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``word_count``, pre-aggregating within each input partition."""
    lines = read_table(spark, data_dir, "text_lines")
    return words.count_words_in_partitions(lines, default_partition_count(lines))


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct words."""
    return words.corpus_stats(_read_text_lines(spark, data_dir)).select(
        "n_distinct_words"
    )


def avg_word_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean length of the distinct words, in code points."""
    return words.corpus_stats(_read_text_lines(spark, data_dir)).select(
        "avg_word_length"
    )


def top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's ten most frequent words, including ties, and their share of the file."""
    return words.top_words(_read_text_lines(spark, data_dir), "file_name", 10)


def word_stats_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute corpus statistics for ``documents`` by language, treating each line as a document.

    Returns one row per ``lang``, including null, with the document, word and distinct word counts
    and the mean length of the distinct words.
    """
    documents = ensure_min_parallelism(read_table(spark, data_dir, "documents"))
    return words.corpus_stats(words.split_into_lines(documents, "text", "lang"), "lang")


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct word counts per file and overall, without materializing the vocabulary.

    Returns one row per ``file_name``, with its exact ``n_words``. The estimates have a standard
    error under 1%.
    """
    occurrences = words.explode_words(_read_text_lines(spark, data_dir), "file_name")
    file_sketches = approximate.summarize_distinct(occurrences, ["file_name"], "word")
    estimates = approximate.estimate_distinct_counts(
        file_sketches, "vocabulary_estimate", "corpus_estimate"
    )
    return estimates.withColumnRenamed("n", "n_words")


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that each account for at least 0.1% of the corpus, using a fixed-size sketch.

    There are no false negatives. Each ``estimate`` exceeds the true count by at most 0.035% of the
    corpus's ``n`` words, so the result may include a few false positives.
    """
    occurrences = words.explode_words(_read_text_lines(spark, data_dir))
    min_share = 0.001
    sketch = approximate.summarize_frequencies(occurrences, [], "word", min_share)
    return approximate.find_frequent_values(sketch, [], "word", min_share)


def _read_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")
