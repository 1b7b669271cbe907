"""Quality rules from the distance between a text's histograms and its language's.

Two histograms describe a text: the classes of its characters, and how often each of a
few common words occurs.  Both are compared with the average text of each reference
language by Jensen-Shannon distance (0: equal, 1: nothing in common).  A text far from
every language is rejected: symbol noise, shouting, word lists and tables of fragments
look like no language.  Short texts have histograms of a few counts, so neither is
judged below a minimum length.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.common import SPACE_RUN, saved, words_of

# The most frequent function words of each reference language.
COMMON_WORDS = {
    "de": ("der", "die", "und", "den", "das", "von", "zu", "ist"),
    "en": ("the", "of", "and", "to", "in", "is", "that", "for"),
    "es": ("de", "la", "que", "el", "los", "las", "y", "un"),
    "fr": ("de", "la", "le", "les", "des", "et", "que", "du"),
}
# Character classes, counted in this order; what no pattern takes is the last class.
CHARACTER_CLASSES = (r"\p{Ll}+", r"\p{Lu}+", r"[\p{L}\p{M}]+", r"\p{N}+", r"""[.,;:!?'"()\-]+""")
SYMBOLS = "#*$%&|<>"

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_CHARS_JUDGED = 200
MIN_WORDS_JUDGED = 100
MAX_CHARACTER_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.24
WINDOW = 5


def _histogram(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.transform(counts, lambda x: x / F.greatest(total, F.lit(1.0)))


def _with_window_keys(texts: DataFrame) -> DataFrame:
    """Adds ``windows``, a 64-bit key of each five-word window, from keys of one, two and four words.

    Every step is a column of its own, so that it is computed once.
    """
    def joined(a: str, b: str, ahead: int) -> Column:
        return F.zip_with(a, F.slice(b, ahead + 1, F.greatest(F.size(b), F.lit(1))), lambda x, y: F.xxhash64(x, y))

    return (texts.withColumn("ones", F.transform("words", lambda w: F.xxhash64(w)))
            .withColumn("twos", joined("ones", "ones", 1))
            .withColumn("fours", joined("twos", "twos", 2))
            .withColumn("fives", joined("fours", "ones", WINDOW - 1))
            .withColumn("windows", F.slice("fives", 1, F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))))
            .drop("ones", "twos", "fours", "fives"))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2) of two histograms, arrays of shares of equal length."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    both = F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x))
    return F.sqrt(F.greatest(F.aggregate(both, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  common_words: Mapping[str, Sequence[str]] = COMMON_WORDS) -> DataFrame:
    """Word, line and symbol counts and both histograms' counts of every whole text."""
    vocabulary = sorted({w for words in common_words.values() for w in words})
    base = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    split = base.select("id", "lang", "text", words_of(F.col("text")).alias("words"))
    split = _with_window_keys(split).withColumn("rest0", F.array_join("words", ""))
    # Each class is cut out in turn, so later patterns only see what is left.
    for i, pattern in enumerate(CHARACTER_CLASSES):
        split = split.withColumn(f"rest{i + 1}", F.regexp_replace(f"rest{i}", pattern, ""))
    lengths = [F.length(f"rest{i}") for i in range(len(CHARACTER_CLASSES) + 1)]
    classes = [a - b for a, b in zip(lengths, lengths[1:])] + [lengths[-1]]
    lines = F.filter(F.split("text", "\n"), lambda line: F.trim(line, F.lit(" \t\x0b\x0c\r")) != "")
    n = F.size("words")
    measured = split.select(
        "id", "lang", n.cast("long").alias("n_words"), lengths[0].cast("long").alias("word_chars"),
        # Symbols are in no class, so all of them are in what the classes leave.
        (lengths[-1] - F.length(F.translate(f"rest{len(CHARACTER_CLASSES)}", SYMBOLS, ""))).cast("long")
        .alias("n_symbols"),
        lines.alias("lines"), F.array(*[c.cast("double") for c in classes]).alias("characters"),
        "windows",
        F.filter("words", lambda w: w.isin(*vocabulary)).alias("common"))
    hits = F.size("common")
    counted = measured.withColumn("word_counts", F.array(
        *[(hits - F.size(F.array_remove("common", v))).cast("double") for v in vocabulary],
        (F.col("n_words") - hits).cast("double")))
    # Windows in sorted order stand beside their copies; only texts with copies are sorted.
    numbered = counted.withColumn("sorted", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    copied = numbered.withColumn("starts", F.array_sort(F.transform(
        F.filter("sorted", lambda w, i: (w["h"] == F.get("sorted", i - 1)["h"]).eqNullSafe(True)
                 | (w["h"] == F.get("sorted", i + 1)["h"]).eqNullSafe(True)), lambda w: w["i"])))
    covered = F.aggregate(
        F.transform("starts", lambda s, i: F.least(F.lit(WINDOW), F.coalesce(
            F.get("starts", i + 1) - s, F.lit(WINDOW)))), F.lit(0), lambda a, x: a + x)
    return copied.select(
        "id", "lang", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"), "characters", "word_counts")


def language_references(measures: DataFrame, languages: Sequence[str]) -> list[tuple[list[float], list[float]]]:
    """The mean histograms of each language, over all its texts long enough to judge.

    Every text weighs the same, so one very long text does not set the reference.  One
    row per reference language comes back; a language without such texts has none.
    """
    judged = measures.filter(F.col("lang").isin(*languages) & (F.col("n_words") >= MIN_WORDS_JUDGED)
                             & (F.col("word_chars") >= MIN_CHARS_JUDGED))
    shares = judged.select("lang", _histogram(F.col("characters")).alias("c"), _histogram(F.col("word_counts")).alias("w"))
    n_c, n_w = len(CHARACTER_CLASSES) + 1, len(measures.select("word_counts").head()[0]) if measures.head() else 0
    rows = shares.groupBy("lang").agg(
        F.array(*[F.avg(F.get("c", F.lit(i))) for i in range(n_c)]).alias("c"),
        F.array(*[F.avg(F.get("w", F.lit(i))) for i in range(n_w)]).alias("w")).orderBy("lang").collect()
    return [(r["c"], r["w"]) for r in rows]


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                     common_words: Mapping[str, Sequence[str]] = COMMON_WORDS,
                     max_character_distance: float = MAX_CHARACTER_DISTANCE,
                     max_word_distance: float = MAX_WORD_DISTANCE) -> DataFrame:
    """One row per document: its counts, distances and whether it is ``kept``.

    ``base_failed`` marks texts under 10 words and those with more than 20% of their
    words in repeated five-word windows.  The others are rejected when the nearest
    language is farther than the limit in either histogram.  The document's own language
    tag only serves to build the references, so a wrong or null tag does no harm.  Null
    and empty texts fail the base rule; rows that repeat an id are judged one by one; an
    empty table gives an empty result.
    """
    measures = saved(text_measures(docs, id_col, text_col, lang_col, common_words), "text-measures")
    references = language_references(measures, sorted(common_words))

    def nearest(counts: str, side: int) -> Column:
        distances = [js_distance(_histogram(F.col(counts)), F.array(*map(F.lit, r[side]))) for r in references]
        return F.array_min(F.array(*distances)) if distances else F.lit(0.0)

    judged = measures.withColumns({
        "character_distance": F.when(F.col("word_chars") >= MIN_CHARS_JUDGED, nearest("characters", 0)),
        "word_distance": F.when(F.col("n_words") >= MIN_WORDS_JUDGED, nearest("word_counts", 1))})
    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    far = ((F.coalesce("character_distance", F.lit(0.0)) > max_character_distance)
           | (F.coalesce("word_distance", F.lit(0.0)) > max_word_distance))
    return judged.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & ~far).alias("kept"), "character_distance", "word_distance")
