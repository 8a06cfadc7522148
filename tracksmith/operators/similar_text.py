"""Pairs of texts that differ by few edits, found without comparing all of them.

Two texts are similar if at most a fifth of the longer one's characters must be
inserted, deleted or replaced to turn one into the other. For ``k`` allowed edits the
longer text is cut into ``k + 1`` pieces. An edit changes one piece only, so one piece
stands unchanged in the shorter text, and not far from its old place: the first unchanged
piece that has just as many edits before it as there are pieces before it. So both texts
are joined on their pieces, and only pairs that meet there are measured. No pair is lost.

Scale notes: a text of ``n`` characters gives about ``n³ / 200`` pieces to look up (some
40 for 20 characters), one row each and none held together, so this suits names and titles.
The join's key holds the length, the place and the piece; its sides are plain shuffles, which
adaptive execution splits where a piece is common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One edit is allowed for each so many characters of the longer text.
CHARACTERS_PER_EDIT = 5


def letters_and_digits(text: Column | str) -> Column:
    """A text in lower case without anything but letters and decimal digits, of any script."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]", "")


def _edits(length: Column) -> Column:
    return F.floor(length / CHARACTERS_PER_EDIT).cast("int")


def _cut(length: Column, piece: Column) -> Column:
    """Where a piece of a text of this length starts, counted from 0."""
    return F.floor(piece * length / (_edits(length) + 1)).cast("int")


def _pieces(texts: DataFrame, by: list[str]) -> DataFrame:
    """The pieces of each text, seen as the longer one."""
    length, piece = F.col("length"), F.col("piece")
    rows = texts.select(*by, F.col("text").alias("longer"), F.length("text").alias("length"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), _edits(length))).alias("piece"))
    return rows.withColumn("part", F.substring("longer", _cut(length, piece) + 1, _cut(length, piece + 1) - _cut(length, piece)))


def _places(texts: DataFrame, by: list[str]) -> DataFrame:
    """What stands in each text wherever a piece of a text of the same or a greater length may have gone."""
    own, length, piece = F.length("shorter"), F.col("length"), F.col("piece")
    longest = F.floor(own * CHARACTERS_PER_EDIT / (CHARACTERS_PER_EDIT - 1)).cast("int")
    rows = texts.select(*by, F.col("text").alias("shorter"))
    rows = rows.select("*", F.explode(F.sequence(own, longest)).alias("length"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), _edits(length))).alias("piece"))
    start, size = _cut(length, piece), _cut(length, piece + 1) - _cut(length, piece)
    # As many edits before the piece as pieces before it, the others behind it.
    before, behind, shift = piece, _edits(length) - piece, own - length
    first = F.greatest(start - before, start + shift - behind, F.lit(0))
    last = F.least(start + before, start + shift + behind, own - size)
    rows = rows.select("*", size.alias("size"), F.explode(F.when(first <= last, F.sequence(first, last))).alias("place"))
    return rows.select(*by, "shorter", "length", "piece", F.substring("shorter", F.col("place") + 1, F.col("size")).alias("part"))


def similar_pairs(texts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Similar but different texts: (``by``, ``text_a``, ``text_b``, ``distance``), each pair once and in order.

    ``texts`` has a column ``text``; only texts that agree on the columns ``by`` are paired.
    Characters are code points. Null and empty texts have no pairs.
    """
    by = by or []
    texts = texts.where("text != ''").select(*by, "text").distinct()
    met = _pieces(texts, by).join(_places(texts, by), [*by, "length", "piece", "part"])
    # Texts of equal length meet both ways.
    met = met.where((F.length("shorter") < F.col("length")) | (F.col("shorter") < F.col("longer")))
    near = met.withColumn("distance", F.levenshtein("shorter", "longer")).where(F.col("distance") <= _edits(F.col("length")))
    return near.select(*by, F.least("shorter", "longer").alias("text_a"), F.greatest("shorter", "longer").alias("text_b"), "distance").distinct()


def similar_names(names: DataFrame) -> DataFrame:
    """Names that are probably one name spelled differently: (``name_a``, ``name_b``, ``distance``), each pair once.

    Compared are letters and digits only, whatever their case; names without any have no pairs.
    """
    keyed = names.select("name", letters_and_digits("name").alias("key")).where("key != ''").distinct()
    a = keyed.select(F.col("name").alias("left"), F.col("key").alias("text_a"))
    b = keyed.select(F.col("name").alias("right"), F.col("key").alias("text_b"))
    same = a.join(b, F.col("text_a") == F.col("text_b")).where("left < right").select("left", "right", F.lit(0).alias("distance"))
    near = similar_pairs(keyed.withColumnRenamed("key", "text")).join(a, "text_a").join(b, "text_b").select("left", "right", "distance")
    return same.unionByName(near).select(F.least("left", "right").alias("name_a"), F.greatest("left", "right").alias("name_b"), "distance")
