"""Rule-based text quality filter: a threshold table compiled into one projection.

Every measure is an expression of built-in functions over a text and its words, so a
scan of the table computes all of them without a shuffle or a user function.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.shared import text_words

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that for it with as on be at by this was are from or an not "
    "der die das und zu den von mit ist des dem für auf ein eine nicht im sich auch als "
    "la el de que y en los un del las por con una para se su al no es "
    "le les et une du est dans pour au qui par sur pas plus ce ne"
).split()
#: Words in a window for repeated passages.
WINDOW = 8


@dataclass(frozen=True)
class Threshold:
    """Bounds that a measure must keep; None leaves a side open."""

    measure: str
    least: float | None = None
    most: float | None = None


THRESHOLDS = (
    Threshold("n_words", least=20),
    Threshold("repeat_ratio", most=0.30),
    Threshold("mean_word_length", least=2.5, most=12.0),
    Threshold("symbol_ratio", most=0.10),
    Threshold("stop_word_ratio", least=0.10),
    Threshold("dup_line_ratio", most=0.50),
)


def _let(value: Column, use) -> Column:
    """``use`` applied to a value that is computed once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Number of words in windows found at least twice, overlapping windows counted once."""
    def of_hashes(h: Column) -> Column:
        places = F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))

        def repeated(sorted_windows: Column) -> Column:
            last = F.size(sorted_windows)
            same = lambda w, j: F.when((j >= 0) & (j < last), F.get(sorted_windows, j)["h"] == w["h"]).otherwise(False)
            return F.array_sort(F.transform(F.filter(sorted_windows, lambda w, i: same(w, i - 1) | same(w, i + 1)), lambda w: w["i"]))

        def covered(starts: Column) -> Column:
            zero = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("at"))
            return F.aggregate(
                starts,
                zero,
                lambda s, i: F.struct((s["n"] + F.least(F.lit(WINDOW), i - s["at"])).alias("n"), i.alias("at")),
                lambda s: s["n"],
            )

        found = _let(_let(F.array_sort(places), repeated), covered)
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(found)

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    windows = lambda w: F.transform(
        F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)])
    )
    return F.when(F.size(words) < WINDOW, 0).otherwise(_let(_let(hashed, windows), of_hashes))


def measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts and ratios that thresholds refer to."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda s: s.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        F.col("doc_id").cast("long"), text.alias("text"), text_words(text).alias("words"), lines.alias("lines")
    ).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.size(F.filter("words", lambda w: F.rtrim(F.lower(w), F.lit(".,;:")).isin(STOP_WORDS))).alias("n_stop_words"),
    )
    return counted.select(
        "*",
        F.expr("n_repeat_words / greatest(n_words, 1)").alias("repeat_ratio"),
        F.expr("word_chars / greatest(n_words, 1)").alias("mean_word_length"),
        F.expr("n_symbols / greatest(n_words, 1)").alias("symbol_ratio"),
        F.expr("n_stop_words / greatest(n_words, 1)").alias("stop_word_ratio"),
        F.expr("n_dup_lines / greatest(n_lines, 1)").alias("dup_line_ratio"),
    )


def passes(thresholds: tuple[Threshold, ...]) -> Column:
    """One condition that holds where every threshold does."""
    kept = F.lit(True)
    for rule in thresholds:
        value = F.col(rule.measure)
        if rule.least is not None:
            kept = kept & (value >= rule.least)
        if rule.most is not None:
            kept = kept & (value <= rule.most)
    return kept


def apply_quality_rules(docs: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """Measures of every document and whether it is ``kept``.

    Null, empty and blank texts have no words and fail the length rule.  Null and
    repeated ids are kept as they are; further columns are ignored.
    """
    return measures(docs).withColumn("kept", passes(thresholds))
