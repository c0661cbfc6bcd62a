"""Phrases whose words belong together, counted exactly one length after the other.

A phrase can only be frequent if the two phrases one word shorter inside it are.
Frequent phrases of each length are therefore numbered, and a longer phrase is
the pair of the numbers of its first and last words: one integer, whatever its
length. Tasks report how often they met each pair, so what they pass on grows
with the text and not with the number of frequent phrases times that of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import materialize, read_table, run_dir

_EDGE = b"\xff"  # occurs in no UTF-8 text
_PLAIN = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", _EDGE * 10 + b" ")
_BYTES = 1 << 20
_ROWS = 500
_HELD = 400_000
_LAST = (1 << 32) - 1


class WordNumbers(dict):
    """A number for each word met, from 1; ``_EDGE``, which ends a piece, is 0."""

    def __init__(self):
        super().__init__({_EDGE: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def blocks(self, texts: list[str | None], longest: int) -> Iterator[np.ndarray]:
        """Word numbers of all texts in blocks of bounded size; each repeats the last ``longest - 1`` of the one before."""
        whole = _EDGE.join((t or "").encode("utf-8", "replace") for t in texts).lower().translate(_PLAIN)
        whole = whole.replace(_EDGE, b" " + _EDGE + b" ") + (b" " + _EDGE) * longest
        at, last = 0, np.zeros(0, dtype="int32")
        while at < len(whole):
            end = whole.find(b" ", at + _BYTES)
            end = len(whole) if end < 0 else end
            words = whole[at:end].split()
            numbers = np.concatenate([last, np.fromiter(map(self.__getitem__, words), "int32", len(words))])
            at, last = end, numbers[max(len(numbers) - longest + 1, 0) :]
            if len(numbers) >= longest:
                yield numbers


class FrequentWords(WordNumbers):
    """The given numbers of frequent words; all others are 0, as no frequent phrase holds them."""

    def __missing__(self, word: bytes) -> int:
        return 0


def _languages(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, list[str | None]]]:
    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            for at in range(0, len(rows), _ROWS):
                yield lang, rows["text"].iloc[at : at + _ROWS].tolist()


def _word_counts(docs: DataFrame) -> DataFrame:
    """(lang, word, n): how often each word occurs in each language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        met: dict[str, tuple[WordNumbers, np.ndarray]] = {}

        def told(lang: str) -> pd.DataFrame:
            known, counts = met.pop(lang)
            return pd.DataFrame({"lang": lang, "word": [word.decode("utf-8", "replace") for word in islice(known, 1, None)], "n": counts[1:]})

        for lang, texts in _languages(batches):
            known, counts = met.get(lang) or (WordNumbers(), np.zeros(1, dtype="int64"))
            for numbers in known.blocks(texts, 1):
                more = np.bincount(numbers, minlength=len(known))
                more[: len(counts)] += counts
                counts = more
            met[lang] = known, counts
            if sum(len(known) for known, _ in met.values()) > _HELD:
                yield from map(told, list(met))
        yield from map(told, list(met))

    return docs.mapInPandas(count, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _pairs(numbers: np.ndarray) -> np.ndarray:
    """Each number with the one after it as one integer; 0 where either is 0."""
    first, last = numbers[:-1], numbers[1:]
    return np.where((first > 0) & (last > 0), first << 32 | last, 0)


def _numbered(pairs: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The place of each pair in the sorted array ``frequent``, from 1; 0 for others."""
    numbers, some = np.zeros(len(pairs), dtype="int64"), np.flatnonzero(pairs)
    at = np.minimum(np.searchsorted(frequent, pairs[some]), len(frequent) - 1)
    numbers[some] = np.where(frequent[at] == pairs[some], at + 1, 0)
    return numbers


def _pair_counts(docs: DataFrame, words: Broadcast, shorter: list[Broadcast], held: int) -> DataFrame:
    """(pair, n): occurrences of phrases one word longer than the last of ``shorter``, or of two words."""
    length = len(shorter) + 2

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, FrequentWords] = {}
        for number, (lang, word) in enumerate(zip(*words.value), 1):
            known.setdefault(lang, FrequentWords())[word.encode()] = number
        frequent = [level.value for level in shorter]
        counts, fresh, size = None, [], 0

        def merged() -> pa.Table:
            pairs = np.concatenate(fresh)
            table = pa.table({"pair": pairs, "n": np.ones(len(pairs), dtype="int64")})
            tables = [table] if counts is None else [counts, table]
            return pa.concat_tables(tables).group_by("pair", use_threads=False).aggregate([("n", "sum")]).rename_columns(["pair", "n"])

        for lang, texts in _languages(batches):
            for numbers in known[lang].blocks(texts, length) if lang in known else ():
                pairs = _pairs(reduce(lambda ids, level: _numbered(_pairs(ids), level), frequent, numbers.astype("int64")))
                fresh.append(pairs[pairs > 0])
                size += len(fresh[-1])
                if size > held:
                    counts, fresh, size = merged(), [], 0
                    if len(counts) > held:
                        yield counts.sort_by("pair").to_pandas()
                        counts = None
        if fresh:
            counts = merged()
        if counts is not None:
            yield counts.sort_by("pair").to_pandas()

    return docs.mapInPandas(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))


def _spelled(counts: DataFrame, words: Broadcast, shorter: list[Broadcast]) -> DataFrame:
    """(lang, words, f) of counted pairs of numbers."""

    def last(numbers: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        return reduce(lambda ids, level: level[ids - 1] & _LAST, reversed(levels), numbers)

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        langs, names = (np.array(column, dtype=object) for column in words.value)
        levels = [level.value for level in shorter]
        for batch in batches:
            pairs, parts = batch["pair"].to_numpy(), []
            for n in range(len(levels), -1, -1):
                parts.append(last(pairs & _LAST, levels[:n]))
                first = pairs >> 32
                pairs = levels[n - 1][first - 1] if n else first
            ids = [first, *reversed(parts)]
            phrases = [" ".join(phrase) for phrase in zip(*(names[i - 1] for i in ids))]
            yield pd.DataFrame({"lang": langs[first - 1], "phrase": phrases, "f": batch["n"]})

    return counts.mapInPandas(spell, "lang string, phrase string, f bigint").select("lang", F.split("phrase", " ").alias("words"), "f")


def phrase_counts(docs: DataFrame, longest: int = 5, min_count: int = 100, held: int = 2_000_000) -> DataFrame:
    """(lang, words, f): every phrase of up to ``longest`` words with ``min_count`` or more occurrences in its language.

    A row with no words holds the number of all words of the language. A to Z
    are lowered; phrases do not cross ``. , ; : ! ?`` or line ends. Null
    languages count as ``und``, null texts have no words, and repeated rows count again.
    A task passes its counts on when it has over ``held`` different phrases.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "phrase-counts")
    share = spark.sparkContext.broadcast
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counted = materialize(_word_counts(texts), f"{folder}/1")
    frequent = counted.where(F.col("n") >= min_count)
    total = counted.groupBy("lang").agg(F.sum("n").alias("f")).select("lang", F.array().cast("array<string>").alias("words"), "f")
    found = total.unionByName(frequent.select("lang", F.array("word").alias("words"), F.col("n").alias("f")))
    told = frequent.select("lang", "word").toArrow()
    words, shorter = share((told["lang"].to_pylist(), told["word"].to_pylist())), []
    some = len(told)
    for length in range(2, longest + 1):
        if not some:
            break
        counts = materialize(_pair_counts(texts, words, shorter, held).where(F.col("n") >= min_count), f"{folder}/{length}")
        found = found.unionByName(_spelled(counts, words, list(shorter)))
        pairs = np.sort(counts.select("pair").toArrow()["pair"].to_numpy())
        shorter.append(share(pairs))
        some = len(pairs)
    return found


def _score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """1000 * a * n / (left * right), rounded down; the products need up to 38 digits."""
    wide = lambda c: c.cast("decimal(19,0)")
    above = (wide(a) * wide(n)).cast("decimal(34,0)") * F.lit(1000).cast("decimal(4,0)")
    return F.call_function("div", above.cast("decimal(38,0)"), (wide(left) * wide(right)).cast("decimal(38,0)"))


def collocations(docs: DataFrame, longest: int = 5, min_count: int = 100, top: int = 2000, covered: int = 100) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together far more often than apart.

    A phrase is as strong as its weakest cut into two parts (``l`` and ``r``
    occurrences): score = 1000 * a * n / (l * r), where ``a`` counts the phrase
    and ``n`` all words. Phrases that lie inside a longer one are left out if
    that one has at least ``covered`` percent of their occurrences. Ties go to
    the more frequent phrase, then to the first in byte order.
    """
    counts = materialize(phrase_counts(docs, longest, min_count), run_dir(docs.sparkSession, "phrases"))
    text = lambda words: F.array_join(words, " ")
    named = counts.where("size(words) > 0").select(F.col("lang").alias("_lang"), text(F.col("words")).alias("_part"), F.col("f").alias("_f"))
    phrases = counts.where("size(words) > 1").select("lang", "words", text(F.col("words")).alias("phrase"), F.col("f").alias("a"))

    def with_count(df: DataFrame, part: str, name: str) -> DataFrame:
        on = (F.col("lang") == F.col("_lang")) & (F.col(part) == F.col("_part"))
        return df.join(named, on).withColumnRenamed("_f", name).drop("_lang", "_part", part)

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", text(F.slice("words", F.lit(1), F.col("k"))).alias("first"), text(F.slice("words", F.col("k") + 1, F.size("words"))).alias("rest")
    )
    totals = counts.where("size(words) = 0").select(F.col("lang").alias("_lang"), F.col("f").alias("n"))
    cut = with_count(with_count(cuts, "first", "l"), "rest", "r").join(totals, F.col("lang") == F.col("_lang")).drop("_lang")
    scored = cut.select("lang", "phrase", "a", "n", F.struct(_score(F.col("a"), F.col("n"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r").alias("cut"))
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min("cut").alias("cut"))

    lengths = F.sequence(F.lit(2), F.size("words") - 1)
    inside = F.flatten(F.transform(lengths, lambda m: F.transform(F.sequence(F.lit(1), F.size("words") - m + 1), lambda i: text(F.slice("words", i, m)))))
    longer = phrases.where("size(words) > 2").select("lang", "a", F.explode(inside).alias("phrase"))
    most = longer.groupBy(F.col("lang").alias("_lang"), F.col("phrase").alias("_part")).agg(F.max("a").alias("_f")).where(F.col("_f") >= min_count)
    on = (F.col("lang") == F.col("_lang")) & (F.col("phrase") == F.col("_part")) & (100 * F.col("_f") >= covered * F.col("a"))
    alone = weakest.join(most, on, "left_anti").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of 2 to 5 words in each language of the documents of ``folder``."""
    return collocations(read_table(spark, folder, "documents"))
