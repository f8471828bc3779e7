"""Names that differ in a few characters, found by the pieces they share."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(name: str) -> str:
    """A name in lower case, without accents, with single blanks and none at the ends."""
    plain = unicodedata.normalize("NFD", name.lower())
    return " ".join("".join(c for c in plain if unicodedata.category(c)[0] != "M").split())


def folded(names: Column) -> Column:
    @F.pandas_udf("string")
    def fold_all(batch: pd.Series) -> pd.Series:
        return batch.map(fold, na_action="ignore")

    return fold_all(names)


def _pieces(text: Column, length: Column, max_distance: int, shifts: range) -> Column:
    """(length, number, piece) for each of the ``max_distance`` + 1 equal parts that a text of ``length`` is cut into."""
    count = max_distance + 1
    cuts = [(length * n / count).cast("int") for n in range(count + 1)]
    return F.array(*[
        F.struct(length.alias("length"), F.lit(n).alias("number"), F.lit(shift).alias("shift"),
                 F.when(cuts[n] + shift >= 0, F.substring(text, cuts[n] + shift + 1, cuts[n + 1] - cuts[n])).alias("piece"))
        for n in range(count) for shift in shifts
    ])


def nearest_names(names: DataFrame, known: DataFrame, max_distance: int) -> DataFrame:
    """The nearest ``known`` name of each of ``names``, both with a column ``name``, if it differs in ``max_distance`` characters at most.

    Returns ``name``, ``similar_name`` and ``distance``, null where no name is that near; on ties the first name in
    binary order. Folded names are compared. Of ``max_distance`` + 1 parts of a known name one is free of changes,
    and stands in the other name at most ``max_distance`` characters from its place; only names that share such a
    part are compared.
    """
    spread = range(-max_distance, max_distance + 1)
    names = names.select("name", folded(F.col("name")).alias("text"))
    known = known.select(F.col("name").alias("similar_name"), folded(F.col("name")).alias("other"))
    index = known.select("*", F.explode(_pieces(F.col("other"), F.length("other"), max_distance, range(1))).alias("part"))
    lengths = F.filter(F.array(*[F.length("text") + n for n in spread]), lambda length: length >= 0)
    tried = names.select("*", F.explode(lengths).alias("length"))
    tried = tried.select("name", "text", F.explode(_pieces(F.col("text"), F.col("length"), max_distance, spread)).alias("part"))
    keys = ["part.length", "part.number", "part.piece"]
    pairs = tried.select("name", "text", *keys).distinct().join(index.select("similar_name", "other", *keys), ["length", "number", "piece"])
    distance = F.levenshtein("text", "other", max_distance)
    near = pairs.select("name", F.struct(distance.alias("distance"), "similar_name").alias("best")).where("best.distance >= 0")
    best = near.groupBy("name").agg(F.min("best").alias("best"))
    return names.select("name").join(best, "name", "left").select("name", "best.similar_name", "best.distance")
