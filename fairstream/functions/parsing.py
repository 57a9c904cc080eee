"""Expressions that parse raw text lines into items and points."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairstream.functions.vectors import is_valid_point

PADDING = " \t"
INTEGER = r"[ \t]*+[+-]?+[0-9]++[ \t]*+"
DECIMAL = r"[ \t]*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+[ \t]*+"

# Rejection reasons for lines that cannot be parsed as points.
BLANK = "blank"
RAGGED = "ragged"
BAD_NUMBER = "bad_number"


def parse_item(line: Column) -> Column:
    """Parse a signed 64-bit integer, allowing space or tab padding. Return null if malformed.

    The cast is strict except that it accepts leading and trailing control characters, so the
    expensive regex is only evaluated for lines that do not start and end like a number.
    """
    last_byte = F.substring(line.cast("binary"), -1, 1)
    is_unpadded = (
        (line >= "+") & (line < ":") & last_byte.between(F.lit(b"0"), F.lit(b"9"))
    )
    return F.when(is_unpadded | line.rlike(rf"\A{INTEGER}\z"), line.try_cast("bigint"))


def with_parsed_items(lines: DataFrame) -> DataFrame:
    """Add an ``item`` column parsed from ``line``, with nulls for malformed lines."""
    return _with_columns_once(lines, item=parse_item(F.col("line")))


def with_parsed_points(lines: DataFrame, dim: int) -> DataFrame:
    """Add ``features``, ``grp`` and ``reason``, parsed from a ``line`` like ``x1,...,xd,label``.

    The line is trimmed and split on commas with no quote handling; the last field is used verbatim
    as the label. ``reason`` is null for valid points and holds the rejection reason otherwise.
    """
    trimmed = F.btrim(F.coalesce("line", F.lit("")), F.lit(PADDING))
    fields = F.col("_fields")
    is_numeric = F.col("line").rlike(rf"\A(?:{DECIMAL},){{{dim}}}+")
    split_df = lines.withColumn("_fields", F.split(trimmed, ",")).withColumn(
        "_numbers",
        F.when(is_numeric, F.slice(fields, 1, dim).try_cast("array<double>")),
    )
    reason = (
        F.when((F.size(fields) == 1) & (fields[0] == ""), BLANK)
        .when(F.size(fields) != dim + 1, RAGGED)
        .when(~is_valid_point("_numbers", dim), BAD_NUMBER)
    )
    parsed_df = _with_columns_once(
        split_df, features=F.col("_numbers"), grp=F.get(fields, dim), reason=reason
    )
    return parsed_df.drop("_fields", "_numbers")


def _with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns via a single-row generator so downstream filters do not re-evaluate them."""
    struct_col = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(struct_col)))
