"""Passages that also occur in an earlier document, removed byte by byte.

Every string of ``passage`` bytes is filed under its anchor, the part of it with
the smallest hash, so equal strings share an anchor wherever they occur. Anchors
found in one text only are dropped early. What surrounds the others is cut out,
lined up at the anchor, and sorted for all documents at once: each round puts the
symbol before the last one in front of every row, which updates the sorted order
(the last column of a Burrows-Wheeler transform of all rows) and the common
prefixes of neighbours. Rows whose common prefix is long enough hold the same
passage, and the smallest document id among them keeps it.

Texts meet their anchors by document. Only short cuttings and hashes are
shuffled by content, and equal cuttings are counted as one before they move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import materialize, read_table, run_dir

_GRAM = 20
_SLICE = 1 << 20
_ROWS = 1000
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def _gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` bytes in a row, put together from hashes of 1, 2, 4, ... bytes."""
    part, length, factor = data.astype("uint64") + np.uint64(1), 1, 0x9E3779B97F4A7C15
    whole, done = None, 0
    while True:
        if size & length:
            whole = part if whole is None else whole[: len(part) - done] * np.uint64(factor) + part[done:]
            done += length
        if done == size:
            break
        part = part[:-length] * np.uint64(factor) + part[length:]
        length, factor = 2 * length, factor * factor % (1 << 64)
    whole = (whole ^ (whole >> _HALF)) * np.uint64(0xD6E8FEB86659FD93)
    return whole ^ (whole >> _HALF)


def anchors(text: bytes, passage: int) -> np.ndarray:
    """Rows (first start, last start, place, hash): the anchor that strings of ``passage`` bytes from these starts share."""
    gram = min(_GRAM, passage)
    found = []
    for at in range(0, len(text) - passage + 1, _SLICE):
        hashes = _gram_hashes(np.frombuffer(text, dtype="uint8")[at : at + _SLICE + passage - 1], gram)
        window = passage - gram + 1
        least = hashes & ~_LOW | np.arange(len(hashes), dtype="uint64")  # of equal hashes, the first place
        reach = 1
        while reach < window:
            step = min(reach, window - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        changes = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        places = (least[changes] & _LOW).astype("int64")
        ends = np.append(changes[1:], len(least)) - 1
        found.append(np.stack([changes + at, ends + at, places + at, hashes[places].view("int64")]))
    return np.concatenate(found, axis=1) if found else np.zeros((4, 0), dtype="int64")


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    return np.concatenate(([True], np.any([c[1:] != c[:-1] for c in columns], axis=0))) if len(columns[0]) else np.zeros(0, dtype=bool)


def _shared_anchors(texts: DataFrame, passage: int, bins: int) -> DataFrame:
    """(doc, key, hashes): the anchors of each text that other texts have too.

    Anchors are compared by a part of their hash, which may add a few. In each
    batch an anchor is sent on once, however many texts have it; those texts are
    told at once, so a passage found everywhere does not fill one task.
    """
    schema = "bin int, known boolean, hashes binary, docs binary, keys binary"

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values(["key", "doc"], kind="stable")
            found = [anchors((t or "").encode("utf-8", "replace"), passage)[3] for t in batch["text"]]
            hashes = np.concatenate([*found, np.zeros(0, dtype="int64")]).view("uint64")
            owner = np.repeat(np.arange(len(found)), [len(x) for x in found])
            docs, keys = batch["doc"].to_numpy("int64"), batch["key"].to_numpy("int64")
            order = np.argsort(hashes, kind="stable")
            hashes, owner = hashes[order], owner[order]
            different = _runs(hashes, keys[owner])
            hashes, owner = hashes[different], owner[different]
            first = _runs(hashes)
            several = np.repeat(*(lambda n: (n > 1, n))(np.diff(np.append(np.flatnonzero(first), len(first)))))
            bin_of = (hashes % np.uint64(bins)).astype("int32")
            sent = np.flatnonzero(first)[np.argsort(bin_of[first], kind="stable")]
            parts = [(int(bin_of[x[0]]), False, x) for x in np.split(sent, np.flatnonzero(_runs(bin_of[sent]))[1:]) if len(x)]
            parts.append((int(hashes[0] % np.uint64(bins)) if len(hashes) else 0, True, np.flatnonzero(several)))
            yield pd.DataFrame(
                [
                    (b, known, (hashes[x] >> _HALF).astype("uint32").tobytes(), docs[owner[x]].tobytes(), keys[owner[x]].tobytes())
                    for b, known, x in parts
                ],
                columns=["bin", "known", "hashes", "docs", "keys"],
            )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        def column(name: str, kind: str, known: bool) -> np.ndarray:
            return np.frombuffer(b"".join(rows[name][rows["known"] == known]), dtype=kind)

        hashes, docs, keys = column("hashes", "uint32", False), column("docs", "int64", False), column("keys", "int64", False)
        order = np.lexsort((docs, keys, hashes))
        order = order[_runs(hashes[order], keys[order])]
        count = np.diff(np.append(np.flatnonzero(_runs(hashes[order])), len(order)))
        order = order[np.repeat(count > 1, count)]
        hashes = np.concatenate([hashes[order], column("hashes", "uint32", True)])
        docs = np.concatenate([docs[order], column("docs", "int64", True)])
        keys = np.concatenate([keys[order], column("keys", "int64", True)])
        return pd.DataFrame({"doc": docs, "key": keys, "hash": hashes.view("int32")})

    shared = texts.mapInPandas(gather, schema).groupBy("bin").applyInPandas(compare, "doc bigint, key bigint, hash int")
    return shared.groupBy("doc", "key").agg(F.collect_list("hash").alias("hashes"))


def _cuttings(texts: DataFrame, shared: DataFrame, passage: int) -> DataFrame:
    """(doc, key, start, place, anchor, bytes): all strings of ``passage`` bytes around each shared anchor, as one piece of text."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                rows, found, pieces = batch.iloc[at : at + _ROWS], [], []
                for packed, hashes in zip(rows["packed"], rows["hashes"]):
                    text = zstandard.decompress(packed)
                    here = anchors(text, passage)
                    here = here[:, np.isin((here[3] >> 32).astype("int32"), hashes)]
                    found.append(here)
                    pieces += [text[a : b + passage] for a, b in zip(here[0].tolist(), here[1].tolist())]
                counts = [here.shape[1] for here in found]
                starts, _, places, marks = np.concatenate(found, axis=1)
                docs, keys = (np.repeat(rows[name].to_numpy("int64"), counts) for name in ("doc", "key"))
                yield pd.DataFrame({"doc": docs, "key": keys, "start": starts, "place": places - starts, "anchor": marks, "bytes": pieces})

    schema = "doc bigint, key bigint, start bigint, place int, anchor bigint, bytes binary"
    return _packed(texts).join(shared, ["doc", "key"]).mapInPandas(cut, schema)


def _packed(texts: DataFrame) -> DataFrame:
    """``texts`` with compressed UTF-8 in place of the text, which halves what a join moves."""

    @F.pandas_udf("binary")
    def pack(column: pd.Series) -> pd.Series:
        return pd.Series([zstandard.compress((t or "").encode("utf-8", "replace"), 1) for t in column], dtype=object)

    return texts.select("doc", "key", pack("text").alias("packed"))


def first_holders(pieces: list[bytes], places: np.ndarray, low: np.ndarray, high: np.ndarray, passage: int) -> pd.DataFrame:
    """Strings of ``passage`` bytes in ``pieces`` that another document holds first.

    Pieces are lined up at ``places`` and belong to documents from ``low`` to
    ``high``. Per run of strings with the same first document: row, ``begin``
    and ``stop`` (first and last start in the piece) and ``holder``, which is
    smaller than ``high``. Each round works on one symbol of every piece.
    """
    sizes = np.array([len(p) for p in pieces])
    data = np.frombuffer(b"".join(pieces), dtype="uint8")
    origin, ends = np.cumsum(sizes) - sizes + places, sizes - places
    by_end = np.argsort(-ends, kind="stable")
    entered = 0
    order, common = np.zeros(0, dtype="int64"), np.zeros(0, dtype="int32")
    found = []
    for column in range(int(ends.max()) - 1, -int(places.max()) - 1, -1):
        # Pieces that end here come first, with nothing in common; those that began after this column are over.
        until = int(np.searchsorted(-ends[by_end], -column))
        order = np.concatenate([by_end[entered:until], order])
        common = np.concatenate([np.zeros(until - entered, dtype="int32"), common])
        entered = until
        going = np.flatnonzero(places[order] >= -column)
        if len(going) == 0:
            order, common = order[:0], common[:0]
            continue
        if len(going) < len(order):
            common = np.minimum.reduceat(common[: going[-1] + 1], np.concatenate(([0], going[:-1] + 1)))
            order = order[going]
        symbols = data[origin[order] + column]
        sort = np.argsort(symbols, kind="stable")
        symbols = symbols[sort]
        spans = np.stack([sort[:-1] + 1, sort[1:] + 1], axis=1).ravel()
        between = np.minimum.reduceat(np.append(common, 0), spans)[::2] if len(sort) > 1 else common[:0]
        common = np.concatenate(([0], np.where(symbols[1:] == symbols[:-1], between + 1, 0))).astype("int32")
        order = order[sort]
        if column <= 0:
            heads = np.flatnonzero(common < passage)
            holder = np.repeat(np.minimum.reduceat(low[order], heads), np.diff(np.append(heads, len(order))))
            told = (holder < high[order]) & (ends[order] - column >= passage)
            found.append(np.stack([order[told], places[order[told]] + column, holder[told]]))
    rows, starts, holders = np.concatenate(found, axis=1) if found else np.zeros((3, 0), dtype="int64")
    by_start = np.lexsort((starts, rows))
    rows, starts, holders = rows[by_start], starts[by_start], holders[by_start]
    heads = np.flatnonzero(_runs(rows, holders, starts - np.arange(len(starts))))
    stops = np.append(heads[1:], len(rows)) - 1
    return pd.DataFrame({"row": rows[heads], "begin": starts[heads], "stop": starts[stops[: len(heads)]], "holder": holders[heads]})


def _held_before(cuttings: DataFrame, passage: int, most: int) -> DataFrame:
    """(anchor, piece, begin, stop, holder) for each different piece of text, as from ``first_holders``.

    Pieces of many anchors are sorted together. Where one anchor has more than
    ``most`` pieces, their strings are grouped one by one instead, which no task has to hold.
    """
    spark = cuttings.sparkSession
    crowded = cuttings.groupBy(F.col("anchor").alias("_anchor")).count().where(F.col("count") > most).select("_anchor")
    crowded = materialize(crowded, run_dir(spark, "crowded-anchors"))

    def different(some: DataFrame) -> DataFrame:
        pieces = some.groupBy("anchor", "place", "bytes").agg(F.min("doc").alias("low"), F.max("doc").alias("high"))
        return pieces.withColumn("piece", F.xxhash64("bytes"))

    def sort_together(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = rows["low"].to_numpy("int64"), rows["high"].to_numpy("int64")
        found = first_holders(rows["bytes"].tolist(), rows["place"].to_numpy("int64"), low, high, passage)
        return pd.concat([rows[["anchor", "piece"]].iloc[found.pop("row")].reset_index(drop=True), found], axis=1)

    schema = "anchor bigint, piece bigint, begin bigint, stop bigint, holder bigint"
    bins = max(spark.sparkContext.defaultParallelism, cuttings.count() // 100_000)
    if crowded.isEmpty():
        return different(cuttings).groupBy(F.pmod("anchor", F.lit(bins))).applyInPandas(sort_together, schema)
    on = F.col("anchor") == F.col("_anchor")
    sorted_ = different(cuttings.join(crowded, on, "left_anti")).groupBy(F.pmod("anchor", F.lit(bins))).applyInPandas(sort_together, schema)
    starts = F.sequence(F.lit(0), F.length("bytes") - passage)
    strings = different(cuttings.join(crowded, on, "left_semi")).select("anchor", "piece", "low", "high", "bytes", F.explode(starts).alias("begin"))
    strings = strings.withColumn("string", F.substring("bytes", F.col("begin") + 1, F.lit(passage))).drop("bytes")
    strings = materialize(strings, run_dir(spark, "crowded-strings"))
    holders = strings.groupBy(F.col("string").alias("_string")).agg(F.min("low").alias("holder"))
    told = strings.join(holders, F.col("string") == F.col("_string")).where("holder < high")
    begin = F.col("begin").cast("long")
    return sorted_.unionByName(told.select("anchor", "piece", begin.alias("begin"), begin.alias("stop"), "holder"))


def without_repeats(docs: DataFrame, passage: int = 50, most: int = 200_000) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_removed, n_spans and ``kept``, what remains of the UTF-8 text.

    A byte is removed if a string of ``passage`` bytes around it also begins in
    a document with a smaller doc_id; strings are compared as they stand in the
    input, and never across documents. ``kept`` can begin or end inside a character.
    Null texts count as empty. Rows without an id stay whole and take nothing
    from others, and rows that share an id take nothing from each other. Other
    columns are ignored; ids are whole numbers.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "repeats")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), F.xxhash64("text").alias("key"), "text")
    sizes = materialize(
        texts.where("doc IS NOT NULL").select("doc", "key", F.octet_length("text").alias("size"), F.sha2("text", 256).alias("digest")).where(F.col("size") >= passage),
        f"{folder}/sizes",
    )
    # Copies of a whole text go first: only the first of them takes part in the search below.
    firsts = sizes.groupBy(F.col("digest").alias("_digest")).agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    copies = sizes.join(firsts, F.col("digest") == F.col("_digest")).where("doc > first")
    copied = copies.select("doc", "key", F.lit(0).cast("long").alias("begin"), F.col("size").cast("long").alias("stop"))

    bins = max(spark.sparkContext.defaultParallelism, (sizes.agg(F.sum("size")).first()[0] or 0) >> 24)
    named = texts.where("doc IS NOT NULL")
    cuttings = materialize(_cuttings(named, _shared_anchors(named, passage, bins), passage), f"{folder}/cuttings")
    held = materialize(_held_before(cuttings, passage, most), f"{folder}/held").withColumnsRenamed({"anchor": "_anchor", "piece": "_piece"})
    places = cuttings.select("doc", "key", "start", "anchor", F.xxhash64("bytes").alias("piece"))
    repeated = places.join(held, (F.col("anchor") == F.col("_anchor")) & (F.col("piece") == F.col("_piece")) & (F.col("holder") < F.col("doc")))
    spans = repeated.select("doc", "key", (F.col("start") + F.col("begin")).alias("begin"), (F.col("start") + F.col("stop") + passage).alias("stop"))
    spans = spans.unionByName(copied).groupBy("doc", "key").agg(F.collect_set(F.struct("begin", "stop")).alias("spans"))
    spans = materialize(spans.select("doc", "key", F.col("spans.begin").alias("begins"), F.col("spans.stop").alias("stops")), f"{folder}/spans")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [_cut(zstandard.decompress(p), b, s) for p, b, s in zip(batch["packed"], batch["begins"], batch["stops"])]
            yield pd.concat([batch[["doc"]].reset_index(drop=True), pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])], axis=1)

    on = ["doc", "key"]
    schema = "doc bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    return _packed(texts).join(spans, on, "left").mapInPandas(cut, schema).withColumnRenamed("doc", "doc_id")


def _cut(text: bytes, begins: np.ndarray | None, stops: np.ndarray | None) -> tuple[int, int, int, bytes]:
    """Size of ``text``, bytes removed, number of gaps, and the rest."""
    if begins is None:
        return len(text), 0, 0, text
    order = np.argsort(begins, kind="stable")
    begins, reach = begins[order], np.maximum.accumulate(stops[order])
    apart = np.concatenate(([True], begins[1:] > reach[:-1]))
    begins, stops = begins[apart], np.append(reach[:-1][apart[1:]], reach[-1])
    kept = b"".join(text[a:b] for a, b in zip([0, *stops.tolist()], [*begins.tolist(), len(text)]))
    return len(text), len(text) - len(kept), len(begins), kept


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document of ``folder`` repeat 50 bytes or more of an earlier one, and a digest of the rest."""
    found = without_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
