"""Spelling variants: words one edit apart, found with Bloom filters of the vocabulary.

A word's possible neighbours are generated and probed against a filter of all
words of their length. Almost all of them fail there, so only real neighbours
and a few false positives are shuffled, to an exact join with the vocabulary.
Deletions are generated for every word; they also give the insertions, seen from
the other side. Of two words that differ in one character, one generates the other.

The filters of a pass never exceed ``filter_bytes``. Lengths that do not fit go
into later passes, and a length that is too large by itself gets a denser filter:
more false positives are joined then, but no neighbour is lost.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import materialize, read_table, run_dir

# Letters A to Z have been lowered when runs are sought; accented capitals stay as they are.
_LETTERS = "a-zÀ-ÿ"
_BITS = 5
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CELLS = 1 << 16  # neighbours at a time, so that they stay in a processor's cache


def corpus_words(docs: DataFrame, shortest: int = 7, drop_one_in: int = 31) -> DataFrame:
    """(word, n): how often each run of letters with ``shortest`` or more characters occurs in all texts.

    One in ``drop_one_in`` runs, chosen by a checksum of document and run, loses
    a character, which plants typing errors at a known rate; 0 leaves all as they
    are. Null texts have no words, and repeated rows count again.
    """
    runs = re.compile(f"[{_LETTERS}]{{{shortest},}}")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for batch in batches:
            for doc, text in zip(batch["doc"], batch["text"]):
                begun = zlib.crc32(f"{doc}:".encode())
                for word in runs.findall((text or "").encode("utf-8", "replace").lower().decode()):
                    if drop_one_in and (h := zlib.crc32(word.encode(), begun)) % drop_one_in == 0:
                        word = word[: h % len(word)] + word[h % len(word) + 1 :]
                    found[word] += 1
            if len(found) > 200_000:
                yield pd.DataFrame(found.items(), columns=["word", "n"])
                found.clear()
        yield pd.DataFrame(found.items(), columns=["word", "n"]).astype({"word": "str", "n": "int64"})

    parts = docs.select(F.col("doc_id").cast("string").alias("doc"), "text").mapInPandas(count, "word string, n bigint")
    return parts.where(F.length("word") >= shortest).groupBy("word").agg(F.sum("n").alias("n"))


def _mixed(hashes: np.ndarray, salt: int) -> np.ndarray:
    hashes = (hashes + np.uint64(salt)) * np.uint64(0xD6E8FEB86659FD93)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _places(hashes: np.ndarray, blocks: int, salt: int) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit block of each hash, and its mixed bits, six of which name a bit there."""
    mixed = _mixed(hashes, salt)
    return (((mixed >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)).view("int64"), mixed


def _bit(mixed: np.ndarray, i: int) -> np.ndarray:
    return (mixed >> np.uint64(6 * i)) & np.uint64(63)


def _in_filter(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Positions of the hashes that the filter may hold; most are refused by the first bit."""
    kept = np.arange(len(hashes))
    for salt in (1, 2):
        at, mixed = _places(hashes, len(bloom), salt)
        found = bloom[at]
        for i in range(_BITS):
            hit = np.flatnonzero((found >> _bit(mixed, i) & np.uint64(1)).astype(bool))
            kept, hashes, found, mixed = kept[hit], hashes[hit], found[hit], mixed[hit]
    return kept


def _by_length(words: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row numbers, characters and character weights of the words of each length, in blocks of bounded size."""
    lengths = words.str.len().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        weights = np.multiply.accumulate(np.full(length, _MULTIPLIER))
        step = max(1, _CELLS // (64 * int(length)))
        for at in range(0, len(rows), step):
            some = rows[at : at + step]
            text = "".join(words.iloc[some]).encode("utf-32-le")
            yield some, np.frombuffer(text, dtype="<u4").reshape(len(some), length).astype("uint64"), weights


def _neighbours(letters: np.ndarray, weights: np.ndarray, alphabet: np.ndarray, filters: dict[int, np.ndarray]) -> Iterator[tuple]:
    """Edits of the words ``letters`` that the filters may hold: word rows, positions, and new characters or 0 for none."""
    count, length = letters.shape
    terms = letters * weights
    whole = terms.sum(axis=1)
    if length - 1 in filters:
        # Without character i, those after it move one place to the front. Of equal neighbours only the first is left out.
        moved = np.zeros_like(terms)
        moved[:, 1:] = letters[:, 1:] * weights[:-1]
        after = moved[:, ::-1].cumsum(axis=1)[:, ::-1] - moved
        first = np.ones(letters.shape, dtype=bool)
        first[:, 1:] = letters[:, 1:] != letters[:, :-1]
        rows, places = np.nonzero(first)
        kept = _in_filter(filters[length - 1], (terms.cumsum(axis=1) - terms + after)[rows, places])
        yield rows[kept], places[kept], np.zeros(len(kept), dtype="uint64")
    step = max(1, _CELLS // (count * len(alphabet)))
    for at in range(0, length if length in filters else 0, step):
        old = letters[:, at : at + step, None]
        changed = whole[:, None, None] + (alphabet - old) * weights[at : at + step, None]
        rows, places, new = np.unravel_index(_in_filter(filters[length], changed.ravel()), changed.shape)
        later = alphabet[new] > old[rows, places, 0]  # the other way round, the other word finds this one
        yield rows[later], places[later] + at, alphabet[new[later]]


def _filters(words: DataFrame, blocks: dict[int, int]) -> dict[int, np.ndarray]:
    """A blocked Bloom filter for each length; every word sets bits in two blocks."""

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, letters, weights in _by_length(batch["word"]):
                for salt in (1, 2):
                    at, mixed = _places((letters * weights).sum(axis=1), blocks[letters.shape[1]], salt)
                    bits = np.bitwise_or.reduce([np.uint64(1) << _bit(mixed, i) for i in range(_BITS)])
                    yield pd.DataFrame({"length": letters.shape[1], "block": at, "bits": bits.view("int64")})

    marks = words.select("word").mapInPandas(mark, "length int, block bigint, bits bigint")
    found = marks.groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    lengths, places, bits = (found[name].to_numpy() for name in ("length", "block", "bits"))
    filters = {length: np.zeros(size, dtype="uint64") for length, size in blocks.items()}
    for length, bloom in filters.items():
        bloom[places[lengths == length]] = bits[lengths == length].view("uint64")
    return filters


def near_words(words: DataFrame, filter_bytes: int = 32 << 20) -> DataFrame:
    """Links (word, near) in both directions between words that differ in one character inserted, deleted or replaced.

    ``words`` has different words in column ``word``. It is read several times,
    so it should be a stored table.
    """
    spark, folder = words.sparkSession, run_dir(words.sparkSession, "near-words")
    sizes = {r["length"]: r["count"] for r in words.groupBy(F.length("word").alias("length")).count().collect()}
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).distinct().where("letter <> ''").collect()
    alphabet = np.array(sorted(ord(r["letter"]) for r in letters), dtype="uint64")
    # 32 bits for each word, as long as one length fits.
    blocks = {length: min(max(count // 2, 1), filter_bytes // 8) for length, count in sizes.items()}
    passes: list[dict[int, int]] = []
    for length in sorted(blocks):
        if not passes or 8 * (sum(passes[-1].values()) + blocks[length]) > filter_bytes:
            passes.append({})
        passes[-1][length] = blocks[length]
    links = spark.createDataFrame([], "word string, near string")
    for number, some in enumerate(passes):
        filters = spark.sparkContext.broadcast(_filters(words.where(F.length("word").isin(*some)), some))

        def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for numbers, letters, weights in _by_length(batch["word"]):
                    for rows, places, new in _neighbours(letters, weights, alphabet, filters.value):
                        known = batch["word"].iloc[numbers[rows]].tolist()
                        edited = [w[:i] + (chr(c) if c else "") + w[i + 1 :] for w, i, c in zip(known, places.tolist(), new.tolist())]
                        yield pd.DataFrame({"word": known, "near": edited}, dtype="str")

        reach = words.where(F.length("word").isin(*some, *(length + 1 for length in some)))
        tasks = max(spark.sparkContext.defaultParallelism, sum(sizes.values()) // 50_000)
        probed = reach.select("word").repartition(tasks).mapInPandas(probe, "word string, near string")
        found = probed.join(words.select(F.col("word").alias("_word")), F.col("near") == F.col("_word")).drop("_word")
        links = links.unionByName(materialize(found, f"{folder}/{number}"))
        filters.destroy()
    return links.unionByName(links.select(F.col("near").alias("word"), F.col("word").alias("near")))


def spelling_forms(words: DataFrame, ratio: int = 10, filter_bytes: int = 32 << 20) -> DataFrame:
    """Per row of ``words`` (word, n, all words different): its usual spelling and the root of its group.

    ``form`` is the most frequent word one edit away (the first in code-point
    order among equals), if it occurs at least ``ratio`` times as often; else
    null. ``root`` follows forms to the last one. Also n_near, the number of
    words one edit away, and form_n. An empty table gives an empty result.
    """
    folder = run_dir(words.sparkSession, "spelling")
    words = materialize(words.select("word", "n"), f"{folder}/words")
    counts = words.select(F.col("word").alias("_word"), F.col("n").alias("near_n"))
    near = near_words(words, filter_bytes).join(counts, F.col("near") == F.col("_word")).groupBy(F.col("word").alias("_of")).agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best")
    )
    best_n = -F.col("best.minus_n")
    usual = best_n >= F.col("n") * ratio
    formed = words.join(near, F.col("word") == F.col("_of"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"), F.when(usual, best_n).alias("form_n")
    )
    formed = materialize(formed, f"{folder}/forms")
    # Each form occurs ``ratio`` times as often as the last, so chains are short; every round doubles the steps taken.
    steps, number = materialize(formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")), f"{folder}/steps-0"), 0
    while True:
        onward = steps.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        ahead = steps.join(onward, F.col("root") == F.col("_word"), "left")
        if ahead.where("_root IS NOT NULL").isEmpty():
            break
        number += 1
        steps = materialize(ahead.select("word", F.coalesce("_root", "root").alias("root")), f"{folder}/steps-{number}")
    roots = steps.select(F.col("word").alias("_word"), "root")
    return formed.join(roots, F.col("word") == F.col("_word"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling forms of all words with 7 or more letters that occur twice or more in the documents of ``folder``."""
    return spelling_forms(corpus_words(read_table(spark, folder, "documents")).where("n >= 2"))
