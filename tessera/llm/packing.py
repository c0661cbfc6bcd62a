"""Pack tokenised documents into training sequences: concatenate, then cut.

All documents form one long row of tokens that is cut into windows of fixed
length, so nothing is padded but the end. The first pass tokenises each input
partition, numbers its tokens and stores both; the partitions' totals then give
every partition its place in the whole, and the second pass cuts each document
where windows end. Neither texts nor tokens are shuffled.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.session import read_table, run_dir

_ROWS = 500
_REMEMBERED = 600_000
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")


class WordIds(dict):
    """Token ids, as little-endian 32-bit numbers, of each word met so far.

    A tokenizer that drops white space treats every word by itself, so words
    that recur need not be tokenised again. Plain words go to its model directly
    when it lowers case and splits off punctuation. ``encode`` gives the same
    ids as the tokenizer for any text; tokenizers of other kinds get whole texts.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        whole = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.by_word = whole("One two\n three") == whole("One") + whole("two") + whole("three")
        letters = filter(str.islower, map(chr, range(0xDF, 0x100)))
        pieces = {c: self.tokenizer.pre_tokenizer.pre_tokenize_str(c) for c in letters} if self.by_word else {}
        self.spelling = {ord(c): "".join(p for p, _ in piece) for c, piece in pieces.items()}  # as the model knows them
        self.direct = self.by_word and whole("Spärk, É") == self.model_ids("spärk") + whole(",") + self.model_ids("é")

    def model_ids(self, word: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(word.translate(self.spelling))]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _REMEMBERED:
            self.clear()
        plain = _PLAIN.fullmatch(word) if self.direct else None
        if plain and plain[2]:
            found = self[plain[1]] + self[plain[2]]
        elif plain and not word.islower():
            found = self[word.lower()]
        else:
            ids = self.model_ids(word) if plain else self.tokenizer.encode(word, add_special_tokens=False).ids
            found = struct.pack(f"<{len(ids)}I", *ids)
        self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        if not self.by_word:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def _word_ids(path: str) -> WordIds:
    """One table of known words per Python worker, kept from task to task."""
    return WordIds(path)


def tokenize(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Per row of ``docs``: its input partition, the partition's tokens before it, and its own ids with ``end_id``.

    ``tokenizer`` is the path of a tokenizers JSON file that every executor can open.
    """
    end = struct.pack("<I", end_id)

    def numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, before, part = _word_ids(tokenizer), 0, TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                rows = batch.iloc[at : at + _ROWS]
                ids = [known.encode(t or "") + end for t in rows["text"]]
                counts = pd.Series([len(x) // 4 for x in ids], dtype="int64")
                starts = before + counts.cumsum() - counts
                before += int(counts.sum())
                yield pd.DataFrame({"part": part, "before": starts, "doc_id": rows["doc_id"].array, "doc_tokens": counts, "ids": ids})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        numbered, f"part int, before bigint, doc_id {kind}, doc_tokens bigint, ids binary"
    )


def pack(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Pieces of the documents ``docs`` (doc_id, text) in sequences of ``length`` tokens.

    Per piece: doc_id, ``start`` (the document's tokens before it), ``length``,
    ``ids`` (little-endian 32-bit), doc_tokens, sequence_id and ``offset`` in the
    sequence. Every document ends with ``end_id``, so a null or empty text is
    that one token; repeated rows are packed as often as they occur. Only the
    last sequence is shorter than ``length``.
    """
    path = f"{run_dir(docs.sparkSession, 'tokens')}/ids"
    tokenize(docs, tokenizer, end_id).write.option("compression", "zstd").parquet(path)
    tokens = docs.sparkSession.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("_tokens")).select(
        "part", F.coalesce(F.sum("_tokens").over(earlier), F.lit(0)).alias("_offset")
    )
    # One row per input partition.
    placed = tokens.join(F.broadcast(offsets), "part").withColumn("_from", F.col("_offset") + F.col("before"))
    upto = F.col("_from") + F.col("doc_tokens")

    def piece(sequence):
        start = F.greatest(sequence * length, F.col("_from"))
        count = F.least((sequence + 1) * length, upto) - start
        inside = start - F.col("_from")
        return F.struct(
            inside.alias("start"),
            count.alias("length"),
            F.substring("ids", (inside * 4 + 1).cast("int"), (count * 4).cast("int")).alias("ids"),
            sequence.alias("sequence_id"),
            (start - sequence * length).alias("offset"),
        )

    cut = F.transform(F.sequence(F.floor(F.col("_from") / length), F.floor((upto - 1) / length)), piece)
    return placed.select("doc_id", "doc_tokens", F.inline(cut))


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document of ``folder`` lies in sequences of 4096 tokens."""
    return piece_digests(pack(read_table(spark, folder, "documents"), tokenizer or default_tokenizer()))


def default_tokenizer() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their token ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
