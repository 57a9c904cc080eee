"""Near-duplicate detection with 64-bit SimHash fingerprints of word shingles."""

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fairstream.arguments import require_int
from fairstream.llm.components import connected_components
from fairstream.llm.hamming import find_near_duplicate_edges
from fairstream.llm.rows import (
    KEY_COLUMNS,
    document_key,
    apply_row_udf,
    unused_column_name,
    utf8,
    join_by_document_key,
)
from fairstream.llm.steps import saved
from fairstream.operators.joins import lookup_join
from fairstream.sources.storage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Count bits in chunks of this many shingles so that the 16-bit sums cannot overflow.
SHINGLES_PER_CHUNK = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (as a bigint) and ``component_id`` for each input row.

    Documents are linked if the Hamming distance between their fingerprints is at most
    ``max_distance``, and ``component_id`` is the smallest id in the connected component. Null and
    blank texts have fingerprint zero. They are linked normally, as are rows with a null or
    duplicate id. A component with only null ids has a null ``component_id``. Other columns are
    ignored, and empty input returns an empty result.
    """
    fingerprints = _fingerprints(docs, shingle_words)
    joined = lookup_join(
        fingerprints, _leaders(fingerprints, max_distance), ["fingerprint"], "left"
    )
    component_id = F.coalesce("leader.doc_id", "doc_id").alias("component_id")
    return joined.select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with all its columns.

    The row with the smallest id is kept, with null ids sorted last. If several rows share that id
    and text, an arbitrary one is kept. All null and blank texts form a single group.
    """
    duplicate_keys = _surplus(docs, shingle_words, max_distance)
    temp_col = unused_column_name(docs)
    unique_docs = (
        join_by_document_key(docs, duplicate_keys, temp_col)
        .where(F.col(temp_col).isNull())
        .drop(temp_col)
    )
    tied_keys = duplicate_keys.where("leads")
    if tied_keys.isEmpty():
        return unique_docs
    tied_docs = join_by_document_key(docs, tied_keys, temp_col).where(
        F.col(temp_col).isNotNull()
    )
    return unique_docs.union(tied_docs.dropDuplicates([temp_col]).drop(temp_col))


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of ``text``: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    require_int("shingle_words", shingle_words)
    return apply_row_udf(
        partial(_simhash, shingle_words=shingle_words), "bigint", utf8()
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


@saved
def _fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return docs.select(
        "doc_id", *document_key(), fingerprint(shingle_words).alias("fingerprint")
    )


@saved
def _leaders(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each fingerprint in a multi-row group to ``leader``, the row with the smallest key.

    Fingerprints are deduplicated before the search, so exact duplicates add no search cost.
    """
    require_int("max_distance", max_distance, minimum=0)
    canonical_row = F.min(F.struct(*KEY_COLUMNS, "doc_id")).alias("leader")
    distinct = fingerprints.groupBy("fingerprint").agg(
        canonical_row, F.count("*").alias("copies")
    )
    distinct = materialize(distinct, "distinct")
    roots = connected_components(
        find_near_duplicate_edges(distinct.select("fingerprint"), max_distance)
    )

    members = lookup_join(
        distinct, roots.toDF("fingerprint", "root"), ["fingerprint"], "left"
    )
    members = members.withColumn("root", F.coalesce("root", "fingerprint"))
    groups = members.groupBy("root").agg(
        F.min("leader").alias("leader"), F.sum("copies").alias("n")
    )
    groups = materialize(groups.where(F.col("n") > 1).drop("n"), "groups")
    return lookup_join(members.select("fingerprint", "root"), groups, ["root"]).drop(
        "root"
    )


@saved
def _surplus(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return the keys of non-canonical rows, and of canonical rows that occur more than once."""
    fingerprints = _fingerprints(docs, shingle_words)
    joined = lookup_join(
        fingerprints, _leaders(fingerprints, max_distance), ["fingerprint"]
    )
    is_canonical = (F.col("id") == F.col("leader.id")) & (
        F.col("variant") == F.col("leader.variant")
    )
    key_counts = joined.groupBy(*KEY_COLUMNS, is_canonical.alias("leads")).count()
    return key_counts.where(~F.col("leads") | (F.col("count") > 1)).drop("count")
