"""Queries that run each corpus operator on its full table. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairstream.llm.decontamination import find_contamination
from fairstream.llm.html_extraction import extract_main_text, fit_block_labeller
from fairstream.llm.language import fit_language_model, identify_languages
from fairstream.llm.licenses import scan_licenses
from fairstream.llm.pieces import encode, load_piece_model
from fairstream.llm.quality_classifier import fit_grade_model, grade_documents
from fairstream.llm.quality_rules import evaluate_quality
from fairstream.llm.simhash import find_near_duplicate_groups
from fairstream.llm.span_dedup import remove_repeated_spans
from fairstream.llm.suffix_dedup import PASSAGE_WORDS, remove_repeated_bytes
from fairstream.llm.tables import read_table
from fairstream.session import ensure_min_parallelism

# Ordinal grades derived from a document's toxicity and quality labels, from worst to best.
TOXIC, POOR, GOOD = range(3)


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% holdout set."""
    model = fit_language_model(
        read_table(spark, data_dir, "documents").where(~_is_held_out())
    )
    predictions = identify_languages(_read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate mentions of four common licenses in each document and list all detected licenses."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    base_mentions = F.col("base_mentions")
    licenses = F.col("licenses")
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_mentions).cast("bigint").alias("n_base"),
        F.array_min(base_mentions["first"]).alias("first_word"),
        F.array_max(base_mentions["first"]).alias("last_word"),
        format_labels(base_mentions["label"]).alias("base_labels"),
        format_labels(F.concat(base_mentions["label"], licenses["label"])).alias(
            "labels"
        ),
        F.coalesce(F.array_max(licenses["confidence"]), F.lit(0.0)).alias("score"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 400-byte substrings and hash the remaining bytes.

    The last two columns measure duplicate passages of over 50 words, regardless of byte length.
    """
    deduped = remove_repeated_bytes(
        _read_documents(spark, data_dir), passage_words=PASSAGE_WORDS
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    passage_bytes = F.aggregate(
        "passage_spans", F.lit(0), lambda acc, span: acc + (span.end - span.start)
    )
    return deduped.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        passage_bytes.cast("bigint").alias("n_passage_bytes"),
        F.size("passage_spans").cast("bigint").alias("n_passages"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(
        ensure_min_parallelism(pages), fit_block_labeller(pages)
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark word overlap, matched item hash and contamination flag."""
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute basic statistics per document and flag outliers within each language and source."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = evaluate_quality(_read_documents(spark, data_dir))
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def sentencepiece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and whether decoding round-trips the text."""
    encoded = encode(_read_documents(spark, data_dir), load_piece_model())
    n_tokens = F.array_size("token_ids").cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", "token_ids", n_tokens, "round_trip")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade, 0 (toxic) to 2 (good), and whether it is likely good.

    Ratings in the 20% holdout set are excluded from training so they can be used for evaluation.
    """
    toxic, quality = F.col("toxic"), F.col("quality")
    grade = F.when(toxic == 1, TOXIC).when(toxic == 0, POOR + quality).alias("grade")
    ratings = (
        read_table(spark, data_dir, "labels")
        .where(~_is_held_out())
        .select("doc_id", grade)
    )
    docs = _read_documents(spark, data_dir)
    graded = grade_documents(docs, fit_grade_model(docs, ratings), min_grade=GOOD)
    held_out = _is_held_out().alias("held_out")
    return graded.select(
        "doc_id", held_out, "expected_grade", "tail_probability", "kept"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and count the removed bytes and spans."""
    deduped = remove_repeated_spans(_read_documents(spark, data_dir))
    n_removed = F.coalesce(
        F.octet_length("text") - F.octet_length("kept_text"), F.lit(0)
    )
    return deduped.select(
        "doc_id",
        F.col("kept_text").alias("text"),
        n_removed.cast("bigint").alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(read_table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    """Flag the holdout set: a deterministic 20% of documents, plus those with a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
