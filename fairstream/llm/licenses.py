"""Detect licence statements with ordered signature rules, using native Spark expressions.

The scan is a single projection with no shuffle and no Python UDFs. Each text is tokenized once to
prefilter the rules by keyword. The remaining rules run against a copy in which each word is
prefixed with its position, so a match's span can be parsed from the match itself. Overlaps are
resolved by sorting, which keeps the cost per text near linear regardless of the number of matches.
"""

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairstream.llm.license_rules import SIGNATURES, Signature
from fairstream.llm.rows import with_struct_fields

# A word is a run of ASCII alphanumeric or non-ASCII characters.
WORD = r"[\p{Alnum}\P{ASCII}]+"

# Matches the position prefix of each word in indexed text, e.g. " 0:mit 1:license ".
NUMBER = "(?: [0-9]+:)"


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Scan the full ``text`` and add ``n_words``, ``base_mentions`` and ``licenses`` columns.

    Both arrays list detections in text order. Each detection has zero-based ``first`` and ``last``
    word positions, the rule's index in ``signatures``, and its ``label``, ``priority`` and
    ``confidence``. ``base_mentions`` contains every match of a base rule. ``licenses`` contains the
    matches of all rules, except those that start or end inside a higher-priority match or are
    contained in another match of equal priority. Ties on span and priority go to the earlier rule.

    Null and empty texts yield zero words and empty arrays. Rows are processed independently, so
    null ids, duplicate rows and empty DataFrames pass through.
    """
    text = F.coalesce("text", F.lit(""))
    rules = _build_rule_array(signatures)
    keywords = F.array_distinct(F.flatten(rules["keywords"]))

    def scan(words: Column) -> Column:
        matched_keywords = F.array_intersect(words, keywords)
        detections = _let(
            matched_keywords, lambda matched: _match_rules(text, rules, matched)
        )
        return _let(
            detections, lambda matches: _build_scan_result(F.size(words), matches)
        )

    # Unicode lowercasing is fast. It can cause prefilter false positives, but no false negatives.
    return with_struct_fields(docs, _let(_words(F.lower(text)), scan))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, however often ``body`` or its lambdas use it."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def _build_rule_array(signatures: Sequence[Signature]) -> Column:
    """Build one constant array of all rules, keeping the query plan small as rules are added."""

    def quote_sql_string(value: str) -> str:
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"

    def to_struct_sql(index: int, rule: Signature) -> str:
        regex = f"{NUMBER}(?:{rule.pattern.replace(' ', NUMBER)})(?= )"
        return (
            f"struct({index} AS rule, {quote_sql_string(rule.label)} AS label, {rule.priority} AS priority, "
            f"{rule.confidence}D AS confidence, {rule.is_base} AS is_base, "
            f"array({', '.join(map(quote_sql_string, rule.keywords))}) AS keywords, {quote_sql_string(regex)} AS regex)"
        )

    return F.expr(
        f"array({', '.join(to_struct_sql(*indexed_rule) for indexed_rule in enumerate(signatures))})"
    )


def _match_rules(text: Column, rules: Column, keywords: Column) -> Column:
    """Return all matches of the rules that use any of the ``keywords`` found in the text."""
    candidate_rules = F.filter(
        rules, lambda rule: F.arrays_overlap(rule["keywords"], keywords)
    )

    def search(indexed_text: Column) -> Column:
        def match_rule(rule: Column) -> Column:
            matches = F.regexp_extract_all(indexed_text, rule["regex"], 0)
            return F.transform(matches, lambda match: _build_detection(match, rule))

        return F.flatten(F.transform(candidate_rules, match_rule))

    return F.when(
        F.size(keywords) > 0, _let(_add_word_positions(text), search)
    ).otherwise(F.array())


def _add_word_positions(text: Column) -> Column:
    words = _words(F.translate(text, ascii_uppercase, ascii_lowercase))
    indexed_words = F.transform(
        words, lambda word, i: F.concat_ws(":", i.cast("string"), word)
    )
    return F.concat(F.lit(" "), F.array_join(indexed_words, " "), F.lit(" "))


def _build_detection(match: Column, rule: Column) -> Column:
    def parse_position(indexed_text: Column) -> Column:
        return F.substring_index(indexed_text, ":", 1).cast("bigint")

    first = parse_position(match)
    last = parse_position(F.substring_index(match, " ", -1))
    rule_fields = ("rule", "label", "priority", "confidence", "is_base")
    return F.struct(
        first.alias("first"),
        last.alias("last"),
        *(rule[name].alias(name) for name in rule_fields),
    )


def _build_scan_result(n_words: Column, detections: Column) -> Column:
    return F.struct(
        n_words.cast("bigint").alias("n_words"),
        F.sort_array(
            F.filter(detections, lambda detection: detection["is_base"])
        ).alias("base_mentions"),
        F.sort_array(
            _resolve_overlaps(_resolve_overlaps(detections, "first"), "last")
        ).alias("licenses"),
    )


def _resolve_overlaps(detections: Column, boundary: str) -> Column:
    """Keep the detections that rank highest at their own ``first`` or ``last`` word.

    Each detection is a candidate at every word it spans. Candidates are ranked by priority, then by
    how far they extend away from ``boundary``, so at equal priority a detection is only dropped in
    favour of one that contains it.
    """

    def expand_to_candidates(detection: Column) -> Column:
        span_keys = [-detection["last"], detection["first"]][
            :: 1 if boundary == "first" else -1
        ]
        rank = F.array(-detection["priority"], *span_keys)
        return F.transform(
            F.sequence(detection["first"], detection["last"]),
            lambda position: F.struct(
                position.alias("word"), rank.alias("rank"), detection.alias("found")
            ),
        )

    def select_top_ranked(candidates: Column) -> Column:
        def is_top_at_boundary(candidate: Column, i: Column) -> Column:
            is_top_ranked = ~candidate["word"].eqNullSafe(
                F.get(candidates, i - 1)["word"]
            )
            return is_top_ranked & (candidate["word"] == candidate["found"][boundary])

        return F.filter(candidates, is_top_at_boundary)["found"]

    return _let(
        F.sort_array(F.flatten(F.transform(detections, expand_to_candidates))),
        select_top_ranked,
    )
