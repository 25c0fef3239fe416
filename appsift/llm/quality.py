"""Quality rules: does a document look like running text of a known language?

Two fixed rules reject fragments and texts that repeat themselves.  The others
compare distributions: the document's histogram of character classes and its
histogram of common words, each against the average histogram of every
reference language, by Jensen-Shannon distance.  A document passes when both
histograms are close enough to those of one and the same language.

The references are averages over all labelled documents that pass the fixed
rules, so they follow the corpus.  Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appsift.llm.storage import written
from appsift.sources.tables import read_table

#: Common words by language, the bins of the word histogram (matched in lower case only).
COMMON_WORDS = {
    "en": "the of and to in a is that it for on was",
    "de": "der die und in den von zu das mit sich des auf",
    "fr": "de la le et les des en un du une que est",
    "es": "de la que el en y a los se del las un",
}
MIN_WORDS = 50
MAX_REPEATED = 50
#: Greatest Jensen-Shannon distances (0 to 1) to a language's average histograms.
MAX_CHARACTER_DISTANCE = 0.33
MAX_WORD_DISTANCE = 0.28

BINS = sorted({w for words in COMMON_WORDS.values() for w in words.split()})


def _runs(text: Column, pattern: str) -> Column:
    return F.array_remove(F.split(text, pattern), "")


def _repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur at least twice."""
    window = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return F.slice(window, 1, F.greatest(F.size(words) - 2, F.lit(0)))


def _covered(grams: Column) -> Column:
    """Words covered by the windows that have an equal one: sort by value, keep equal neighbours."""
    ordered = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))

    def repeated(found: Column) -> Column:
        same = F.filter(found, lambda e, i: F.coalesce(e.g == F.get(found, i - 1).g, F.lit(False))
                        | F.coalesce(e.g == F.get(found, i + 1).g, F.lit(False)))
        return F.sort_array(F.transform(same, lambda e: e.i))

    def length(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    # One-element arrays name an intermediate value, so that it is computed once.
    positions = F.transform(F.array(ordered), repeated)
    return F.get(F.transform(positions, length), F.lit(0))


def _shares(counts: Column, total: str) -> Column:
    return F.transform(counts, lambda n: F.when(F.col(total) > 0, n / F.col(total)).otherwise(0.0))


def _occurrences(word: Column) -> Column:
    return F.size("common") - F.size(F.array_remove("common", word))


def with_measures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and each document's counts and histograms (null text: empty)."""
    df = docs.select("doc_id", F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string").alias("lang"),
                     F.coalesce("text", F.lit("")).alias("text"))
    df = df.select("doc_id", "lang", "text", _runs(F.col("text"), r"[\x20\x09-\x0D]+").alias("words"),
                   F.regexp_replace("text", "[a-z]+", "").alias("rest"))
    df = df.select(
        "doc_id", "lang", "words", F.char_length("text").alias("n_chars"), "rest",
        F.regexp_replace("rest", r"[A-Z\x20\x09-\x0D]+", "").alias("other"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        _repeated_words(F.col("words")).alias("grams"),
        F.filter("words", lambda w: w.isin(BINS)).alias("common"),
    )
    symbols = F.char_length("other") - F.char_length(F.regexp_replace("other", r"[#*$%&|<>]+", ""))
    digits = F.char_length("other") - F.char_length(F.regexp_replace("other", r"[0-9]+", ""))
    plain = F.char_length("other") - F.char_length(F.regexp_replace("other", r"[.,;:!?'\x22()\x2D]+", ""))
    letters = F.char_length("other") - F.char_length(F.regexp_replace("other", r"\p{L}+", ""))
    capitals = F.char_length("rest") - F.char_length(F.regexp_replace("rest", "[A-Z]+", ""))
    df = df.select(
        "doc_id", "lang", "n_chars", "common", "grams",
        F.size("words").alias("n_words"),
        F.char_length(F.array_join("words", "")).alias("word_chars"),
        symbols.alias("n_symbols"), digits.alias("digits"), plain.alias("plain"), letters.alias("letters"),
        capitals.alias("capitals"), (F.col("n_chars") - F.char_length("rest")).alias("small"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.size(F.array_distinct("grams")).alias("n_grams"),
    )
    classes = ["small", "capitals", "digits", "plain", "letters", "n_symbols"]
    known = sum((F.col(c) for c in classes), F.lit(0))
    return df.select(
        "doc_id", "lang", *(F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines")),
        F.when(F.col("n_grams") < F.size("grams"), _covered(F.col("grams"))).otherwise(0).cast("long").alias("n_repeat_words"),
        _shares(F.array(*classes, F.col("word_chars") - known), "word_chars").alias("characters"),
        _shares(F.concat(F.transform(F.array(*map(F.lit, BINS)), _occurrences), F.array(F.col("n_words") - F.size("common"))),
                "n_words").alias("common_words"),
    ).withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                 | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")))


def references(measures: DataFrame) -> dict[str, dict[str, list[float]]]:
    """The average histograms of each language of ``COMMON_WORDS`` that the corpus has.

    At most one row for each language and bin reaches the driver.
    """
    usable = measures.filter(~F.col("base_failed") & F.col("lang").isin(list(COMMON_WORDS)))
    both = usable.select("lang", F.posexplode(F.concat("characters", "common_words")).alias("bin", "share"))
    rows = both.groupBy("lang", "bin").agg(F.avg("share").alias("share")).orderBy("lang", "bin").collect()
    found: dict[str, list[float]] = {}
    for row in rows:
        found.setdefault(row.lang, []).append(row.share)
    split = -len(BINS) - 1
    return {lang: {"characters": shares[:split], "common_words": shares[split:]} for lang, shares in found.items()}


def js_distance(shares: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance, 0 (equal) to 1 (nothing in common)."""
    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(shares, F.array(*map(F.lit, reference)), lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, t: a + t) / 2, F.lit(0.0)))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Counts, distances and verdict of every document; one row per input row.

    ``kept`` is false for documents under ``MIN_WORDS`` words, for those with
    over half their words in repeated three-word windows, and for those far
    from every reference language; ``language`` is the nearest one.  A null or
    empty text has no words and is not kept.  Without any labelled document
    there is no reference and the fixed rules alone decide.  ``lang`` is used for the
    averages only and may be null or missing; other columns are ignored.
    """
    # Written once: both the averages and the verdicts need the measures, and a filter
    # on a verdict must not be pushed down to the texts, where it would measure them again.
    measures = written(with_measures(docs), "quality")
    known = references(measures)
    if known:
        distances = F.array(*(F.struct(
            js_distance(F.col("common_words"), r["common_words"]).alias("word_distance"),
            js_distance(F.col("characters"), r["characters"]).alias("character_distance"),
            F.lit(lang).alias("language")) for lang, r in sorted(known.items())))
        measures = measures.withColumn("nearest", F.array_min(distances))
    else:
        measures = measures.withColumn("nearest", F.lit(None).cast(
            "struct<word_distance: double, character_distance: double, language: string>"))
    near = F.coalesce((F.col("nearest.word_distance") <= MAX_WORD_DISTANCE)
                      & (F.col("nearest.character_distance") <= MAX_CHARACTER_DISTANCE), F.lit(True))
    return measures.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & near).alias("kept"), "nearest.language", "nearest.word_distance",
        "nearest.character_distance")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdicts over ``documents``."""
    return quality_verdicts(read_table(spark, tables_dir, "documents"))
