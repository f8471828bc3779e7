"""Document quality rules: repetition, and how far a text's distributions lie from those of its language."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbank.llm.tables import materialize

#: The most common words of some languages; those of others are counted.
COMMON_WORDS = {
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "ist", "im", "nicht"),
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "it", "was", "for", "on", "are", "with", "as"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "no"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans"),
}
#: How many common words are counted out for another language, and how many words of text it must have.
COMMON_PER_LANGUAGE, LEAST_LANGUAGE_WORDS = 15, 2_000
#: Fewest words of a document, and greatest share of its words in repeated three-word windows.
LEAST_WORDS = 50
MOST_REPEATED = 0.5
#: Greatest Jensen-Shannon distances from the nearest reference, and the lengths from which they count.
MOST_CLASS_DISTANCE, LEAST_CLASS_CHARS = 0.25, 200
MOST_WORD_DISTANCE, LEAST_WORD_WORDS = 0.27, 100

SPACES = "\t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def _words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")


def _left_of(text: Column, others: str) -> Column:
    """How many characters of ``text`` are left when runs of ``others`` are taken out."""
    return F.length(F.regexp_replace(text, others, "")).cast("long")


def _repeated_places(docs: DataFrame) -> DataFrame:
    """Replace ``words`` by ``n_repeat_words``: the words in three-word windows that occur more than once.

    A window's hash and place share one long, so that sorting plain numbers brings equal windows together.
    The few windows found are then compared by their words, which also tells chance meetings of hashes.
    """

    def equal_neighbours(values: Column, key) -> Column:
        def near(value: Column, n: Column) -> Column:
            same = [F.coalesce(key(F.get(values, n + step)) == key(value), F.lit(False)) for step in (1, -1)]
            return same[0] | same[1]

        return F.filter(values, near)

    words, bits, windows = F.col("words"), F.col("bits"), F.col("windows")
    shift = lambda value: F.call_function("shiftright", value, bits)
    hashed = lambda w, n: F.call_function("shiftleft", F.xxhash64(w, F.get(words, n + 1), F.get(words, n + 2)), bits).bitwiseOR(n.cast("long"))
    place = lambda value: (value - F.call_function("shiftleft", shift(value), bits)).cast("int")
    window = lambda n: F.struct(F.concat_ws(" ", F.get(words, n), F.get(words, n + 1), F.get(words, n + 2)).alias("text"), n.alias("place"))
    covered = lambda n, i: F.least(F.lit(3), F.coalesce(F.get(F.col("places"), i + 1) - n, F.lit(3)))
    return (
        docs.withColumn("bits", F.length(F.bin("n_words")))
        .withColumn("windows", F.sort_array(F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))), hashed)))
        .withColumn("windows", F.transform(equal_neighbours(windows, shift), place))
        .withColumn("windows", F.sort_array(F.transform(windows, window)))
        .withColumn("places", F.sort_array(F.transform(equal_neighbours(windows, lambda w: w["text"]), lambda w: w["place"])))
        .withColumn("n_repeat_words", F.aggregate(F.transform("places", covered), F.lit(0).cast("long"), lambda a, b: a + b))
        .drop("bits", "windows", "places", "words")
    )


def measure(docs: DataFrame, common: list[str]) -> DataFrame:
    """The counts that the rules use, one row per document, from its whole text (null: none)."""
    text, words = F.col("text"), F.col("words")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    listed = F.concat(F.lit(" "), F.array_join(F.filter(words, lambda w: w.isin(common)), "  "), F.lit(" "))
    without = [F.length(F.replace(F.col("listed"), F.lit(f" {w} "), F.lit(""))) for w in common]
    counts = [((F.length("listed") - left) / (len(w) + 2)).cast("long") for w, left in zip(common, without, strict=True)]
    base = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", F.coalesce("text", F.lit("")).alias("text"))
    measured = (
        base.withColumn("words", _words_of(text))
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
        .withColumn("n_symbols", _left_of(text, f"[^{SYMBOLS}]+"))
        .withColumn("n_lines", F.size(lines).cast("long"))
        .withColumn("n_dup_lines", F.col("n_lines") - F.size(F.array_distinct(lines)))
        .withColumn("classes", F.array(*[_left_of(text, kind) for kind in (r"[^\p{Lu}]+", r"[^\p{N}]+", r"[^.,;:!?]+")]))
        .withColumn("n_chars", F.length("text").cast("long"))
        .withColumn("listed", listed)
        .drop("text")
    )
    return _repeated_places(measured).select(
        "doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_chars",
        F.concat("classes", F.array("n_symbols", F.col("n_chars") - F.col("word_chars"))).alias("classes"),
        F.array(*counts).alias("common"),
    )


def _shares(counts: Column, total: Column) -> Column:
    """``counts`` and what is left of ``total``, as shares of it."""
    rest = total - F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)
    return F.transform(F.concat(counts, F.array(rest)), lambda n: n / F.greatest(total, F.lit(1)))


def jensen_shannon(shares: Column, reference: list[float]) -> Column:
    """The distance (0 to 1) between two distributions: the root of their divergence in bits."""

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    pairs = F.zip_with(shares, F.array(*map(F.lit, reference)), lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.aggregate(pairs, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def count_common_words(docs: DataFrame, known: list[str]) -> dict[str, tuple[str, ...]]:
    """The most common words of each language that is not ``known`` and has enough text, over all its documents."""
    others = docs.where(F.col("lang").isNotNull() & ~F.col("lang").isin(known))
    words = others.select("lang", F.explode(_words_of(F.col("text"))).alias("word"))
    counts = materialize(words.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("times")), "word-counts")
    enough = counts.groupBy("lang").agg(F.sum("times").alias("total")).where(F.col("total") >= LEAST_LANGUAGE_WORDS)
    order = Window.partitionBy("lang").orderBy(F.desc("times"), "word")
    first = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= COMMON_PER_LANGUAGE)
    found: dict[str, tuple[str, ...]] = {}
    for row in first.join(enough, "lang", "left_semi").collect():
        found[row["lang"]] = (*found.get(row["lang"], ()), row["word"])
    return found


def language_references(measured: DataFrame, languages: list[str]) -> dict[str, tuple[list[float], list[float]]]:
    """The character-class and common-word shares of each language over all its documents that pass the base rules.

    At most one row per entry of ``languages`` comes to the driver.
    """

    def total(column: str, size: int) -> Column:
        return F.array(*[F.sum(F.get(column, F.lit(n))) for n in range(size)]).alias(column)

    sizes = measured.select(F.size("classes").alias("a"), F.size("common").alias("b")).first()
    if sizes is None:
        return {}
    known = measured.where(F.col("lang").isin(languages) & ~F.col("base_failed"))
    sums = known.groupBy("lang").agg(
        total("classes", sizes["a"]), total("common", sizes["b"]), F.sum("n_chars").alias("n_chars"), F.sum("n_words").alias("n_words")
    )
    rows = sums.select("lang", _shares(F.col("classes"), F.col("n_chars")), _shares(F.col("common"), F.col("n_words"))).collect()
    return {row[0]: (list(row[1]), list(row[2])) for row in rows}


def judge_quality(docs: DataFrame, common_words: dict[str, tuple[str, ...]] = COMMON_WORDS) -> DataFrame:
    """Judge each document by repetition and by its distance from the nearest language reference.

    One row per row of ``docs`` (doc_id, text, lang): the counts, ``base_failed``, ``class_distance``,
    ``word_distance`` and ``kept``. A document is kept if it passes the base rules and neither distance
    counts against it; a distance does not count below its least length, nor for a document whose language has no
    reference. One without a language may be in any of them, so its distances count. A null text has no words and
    fails. Every language with enough text has a reference.
    """
    common_words = common_words | count_common_words(docs, sorted(common_words))
    common = sorted({word for words in common_words.values() for word in words})
    few = F.col("n_words") < LEAST_WORDS
    repeated = 100 * F.col("n_repeat_words") > 100 * MOST_REPEATED * F.col("n_words")
    measured = materialize(measure(docs, common).withColumn("base_failed", few | repeated), "measured")
    references = language_references(measured, sorted(common_words))

    def nearest(counts: str, total: str, which: int) -> Column:
        distances = [jensen_shannon(_shares(F.col(counts), F.col(total)), pair[which]) for pair in references.values()]
        return F.array_min(F.array(*distances)) if distances else F.lit(None).cast("double")

    far = ((F.col("class_distance") > MOST_CLASS_DISTANCE) & (F.col("n_chars") >= LEAST_CLASS_CHARS)) | (
        (F.col("word_distance") > MOST_WORD_DISTANCE) & (F.col("n_words") >= LEAST_WORD_WORDS)
    )
    comparable = F.col("lang").isNull() | F.col("lang").isin(list(references))
    return (
        measured.withColumn("class_distance", nearest("classes", "n_chars", 0))
        .withColumn("word_distance", nearest("common", "n_words", 1))
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far & comparable, F.lit(False)))
        .drop("classes", "common", "lang", "n_chars")
    )
