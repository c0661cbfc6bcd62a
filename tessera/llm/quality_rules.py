"""Quality rules whose cut-offs follow each language and source.

Fixed cut-offs ("at most 10 % symbols") fit one kind of text and misjudge the
rest. Here every document is measured once, each measure's distribution is
kept as a KLL quantile sketch per language and source, and a document is
dropped when a measure lies far outside the middle half of its own group.
Sketches merge, so a group with few documents borrows the sketch of its
whole language, or of the whole corpus, without another pass over the texts.
How long words are depends on the language, so that measure is never borrowed
from other languages; its range is wider the fewer documents a language has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import let, words
from tessera.session import materialize, read_table, run_dir

SYMBOLS = r"[#*$%&|<>]"

# Per measure: the smallest spread that counts, so that a group in which nearly every document has the
# same value (no symbols at all, say) does not drop a document for a single one.
MEASURES = {
    "symbols_per_word": 0.05,
    "repeated_lines_per_word": 0.02,
    "repeated_share": 0.1,
    "word_length": 0.3,
}
# Measures of which a low value is as suspect as a high one.
TWO_SIDED = {"word_length"}
# Measures that say nothing about quality across languages.
WITHIN_LANGUAGE = {"word_length"}


def repeated_words(all_words: Column, window: int = 3) -> Column:
    """How many words lie in a window of ``window`` words that occurs twice or more in the text.

    Windows are compared by 64-bit hash. Sorting the hashes shows which of
    them repeat. Mostly these are few and each window is looked up among
    them; a text with many is sorted once more as (hash, position) pairs, so
    that long texts cost n log n, not n squared.
    """
    few = 32
    none = F.array().cast("array<int>")

    def hashes(ws: Column) -> Column:
        last = F.size(ws) - window
        at = lambda i: F.xxhash64(*(F.get(ws, i + k) for k in range(window)))
        return F.transform(F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(none), at)

    def repeats(ordered: Column) -> Column:
        return F.array_distinct(F.filter(ordered, lambda h, k: h == F.get(ordered, k - 1)))

    def by_pairs(hs: Column) -> Column:
        twin = lambda pairs: F.filter(
            pairs, lambda x, k: (x["h"] == F.get(pairs, k - 1)["h"]) | (x["h"] == F.get(pairs, k + 1)["h"])
        )
        pairs = F.sort_array(F.transform(hs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.sort_array(F.transform(let(pairs, twin), lambda x: x["i"]))

    def starts(hs: Column) -> Column:
        every = F.sequence(F.lit(0), F.size(hs) - 1)
        look_up = lambda found: (
            F.when(F.size(found) == 0, none)
            .when(F.size(found) <= few, F.filter(every, lambda i: F.array_contains(found, F.get(hs, i))))
            .otherwise(by_pairs(hs))
        )
        return let(let(F.sort_array(hs), repeats), look_up)

    def covered(at: Column) -> Column:
        fresh = lambda s, k: F.least(F.coalesce(F.get(at, k + 1) - s, F.lit(window)), F.lit(window)).cast("long")
        return F.aggregate(F.transform(at, fresh), F.lit(0).cast("long"), lambda total, x: total + x)

    return let(let(let(all_words, hashes), starts), covered)


def measure(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, lang, source and what the rules count in its whole text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        "doc_id",
        "lang",
        "source",
        let(
            words(F.col("text")),
            lambda ws: F.struct(
                F.size(ws).cast("long").alias("n_words"),
                F.char_length(F.array_join(ws, "")).cast("long").alias("word_chars"),
                repeated_words(ws).alias("n_repeat_words"),
            ),
        ).alias("w"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
    )
    return counted.select(
        "doc_id", "lang", "source", "w.n_words", "w.word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words"
    )


def _fences(sketch: Column, name: str, width: Column) -> Column:
    """The lowest and highest value that the rule accepts, from the group's quartiles."""

    def around(q: Column) -> Column:
        margin = width * F.greatest(q[1] - q[0], F.lit(MEASURES[name]))
        low = q[0] - margin if name in TWO_SIDED else F.lit(float("-inf"))
        return F.struct(low.alias("low"), (q[1] + margin).alias("high"))

    return let(F.kll_sketch_get_quantile_double(sketch, F.array(F.lit(0.25), F.lit(0.75))), around)


def thresholds(measured: DataFrame, width: float = 3.0, least_docs: int = 100, sketch_size: int = 2000) -> DataFrame:
    """One row per language and source with the accepted range of every measure.

    ``width`` is how many times the middle half's spread a value may lie
    outside of it. A group with fewer than ``least_docs`` documents uses its
    language's merged sketch, and failing that the whole corpus's. Measures in
    ``WITHIN_LANGUAGE`` stay with the language's sketch however few documents
    it has; with an n-th of ``least_docs``, ``width`` is n times as large.
    """
    sketches = measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(m, F.lit(sketch_size)).alias(m) for m in MEASURES)
    )
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES)]
    of = lambda df, level: df.select(*(c for c in ("lang", "source") if c in df.columns), F.struct("n", *MEASURES).alias(level))
    by_lang = of(sketches.groupBy("lang").agg(*merged), "wide").withColumnRenamed("lang", "_lang")
    groups = of(sketches, "own").join(by_lang, F.col("lang").eqNullSafe(F.col("_lang")))
    groups = groups.join(F.broadcast(of(sketches.agg(*merged), "all")))  # one row
    own = F.when(F.col("own.n") >= least_docs, F.col("own"))
    chosen = own.when(F.col("wide.n") >= least_docs, F.col("wide")).otherwise(F.col("all"))
    groups = groups.select("lang", "source", chosen.alias("any"), own.otherwise(F.col("wide")).alias("same"))
    wider = width * F.greatest(F.lit(1.0), least_docs / F.col("same.n"))
    fences = lambda m: _fences(F.col("same")[m], m, wider) if m in WITHIN_LANGUAGE else _fences(F.col("any")[m], m, F.lit(width))
    return groups.select("lang", "source", *(fences(m).alias(f"{m}_range") for m in MEASURES))


def judge(docs: DataFrame, width: float = 3.0, least_docs: int = 100) -> DataFrame:
    """Measures and verdict per row of ``docs`` (doc_id, text, lang, source).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (under 50 words, or over half of them in
    repeated 3-word windows), kept, and ``broken``, the measures outside their
    group's range. A null or empty text has no words and fails. Null
    languages and sources are groups of their own; repeated rows are judged
    alike; other columns are ignored; an empty table gives an empty result.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "quality")
    counts = materialize(measure(docs), f"{folder}/measures")
    least = lambda c: F.greatest(F.col(c), F.lit(1))
    rated = counts.withColumns(
        {
            "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
            "symbols_per_word": F.col("n_symbols") / least("n_words"),
            "repeated_lines_per_word": F.col("n_dup_lines") / least("n_words"),
            "repeated_share": F.col("n_repeat_words") / least("n_words"),
            "word_length": F.col("word_chars") / least("n_words"),
        }
    )
    # Stored, so that its size is known: small enough it is broadcast, otherwise a hot source can be split.
    ranges = materialize(thresholds(rated.where(~F.col("base_failed")), width, least_docs), f"{folder}/ranges")
    ranges = ranges.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    outside = lambda m: ~F.col(m).between(F.col(f"{m}_range.low"), F.col(f"{m}_range.high"))
    broken = F.filter(F.array(*(F.when(outside(m), F.lit(m)) for m in MEASURES)), lambda m: m.isNotNull())
    return rated.join(ranges, same, "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.size(broken) == 0)).alias("kept"), broken.alias("broken"),
    )


def documents_by_adaptive_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The quality measures and verdict of every document in ``folder``."""
    return judge(read_table(spark, folder, "documents"))
