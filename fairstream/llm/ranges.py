"""Helpers for removing byte ranges from documents. Ranges are half-open: ``[start, end)``."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairstream.llm.rows import KEY_COLUMNS, apply_row_udf, utf8, join_by_document_key

RANGES_TYPE = "array<struct<start: int, end: int>>"


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``start``/``end`` rows into sorted ``spans`` per document."""
    doc_window = Window.partitionBy(*KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_window = doc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        ranges.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("opens").over(cumulative_window))
        .groupBy(*KEY_COLUMNS, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def with_spans(docs: DataFrame, merged_ranges: DataFrame, name: str) -> DataFrame:
    """Add spans from ``merge_ranges`` as column ``name``; unmatched rows get an empty array."""
    spans = F.coalesce(F.col(name)["spans"], F.array().cast(RANGES_TYPE))
    return join_by_document_key(docs.drop(name), merged_ranges, name).withColumn(
        name, spans
    )


def remove_spans_from_bytes(spans: Column) -> Column:
    """Return the bytes of ``text`` with the sorted, disjoint ``spans`` removed."""
    return apply_row_udf(_remove_ranges, "binary", utf8(), spans["start"], spans["end"])


def remove_spans_from_text(spans: Column) -> Column:
    """Like ``remove_spans_from_bytes``, but return a string and preserve nulls.

    Spans must not split a UTF-8 character.
    """
    return F.when(
        F.col("text").isNotNull(), remove_spans_from_bytes(spans).cast("string")
    )


def _remove_ranges(text: bytes, starts: Iterable[int], ends: Iterable[int]) -> bytes:
    return b"".join(
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    )
