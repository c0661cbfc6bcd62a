"""Language identification with error-correcting output codes.

Each language has a codeword of bits. For every bit, one classifier over byte
trigrams tells the languages that have it from those that do not. A text gets
the language whose codeword its classifiers contradict least, each weighted by
how reliable it was in training, so a few wrong bits do no harm; a text that
fits two codewords about equally well is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.samples import labelled_sample
from tessera.session import read_table

UNDETERMINED = "und"
_BUCKETS = 1 << 15
_BLOCK = 1 << 18
# ASCII letters in lower case, other ASCII as a space, and the bytes of all other characters as they are.
_FOLD = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def codebook(languages: int, most_bits: int = 31) -> np.ndarray:
    """A row of +1 and -1 per language; each column splits the languages in another way.

    Few languages get every possible split. Otherwise the splits are drawn at
    random, which keeps the rows far apart.
    """
    if languages < 2:
        return np.ones((languages, 1))
    if (1 << (languages - 1)) - 1 <= most_bits:
        splits = [[-1 if s >> i & 1 else 1 for i in range(languages)] for s in range(1, 1 << (languages - 1))]
        return np.array(splits).T
    bits = max(most_bits, int(10 * np.log2(languages)))
    book = np.random.default_rng(5).permuted(np.tile(np.resize([1, -1], languages), (bits, 1)), axis=1)
    return np.unique(book * book[:, :1], axis=0).T


def _trigrams(data: bytes) -> Iterator[np.ndarray]:
    """Hash buckets of all byte trigrams of a folded text, in blocks."""
    folded = np.frombuffer(b" " + data.translate(_FOLD) + b" ", dtype=np.uint8).astype(np.uint32)
    for at in range(0, len(folded) - 2, _BLOCK):
        part = folded[at : at + _BLOCK + 2]
        yield ((part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761)) >> np.uint32(17)


@dataclass
class LanguageModel:
    """Trained classifiers: ``weights`` has a row per trigram bucket and a column per bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    scale: np.ndarray
    trust: np.ndarray

    def margins(self, text: str) -> np.ndarray:
        """Each bit's mean log odds over the whole text; positive for +1."""
        total, count = np.zeros(self.weights.shape[1]), 0
        for grams in _trigrams(text.encode("utf-8", "surrogatepass")):
            total += self.weights[grams].sum(axis=0)
            count += len(grams)
        return total / max(count, 1)

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Per text and language, how far the classifiers contradict the language's codeword."""
        agreement = (margins / self.scale)[:, None, :] * self.codes
        return (np.logaddexp(0, -4 * agreement) * self.trust).sum(axis=2)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The nearest language and its share of the evidence, from 0 to 1, for each text."""
        if not self.languages or not texts:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        losses = self.losses(np.stack([self.margins(t) for t in texts]))
        evidence = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return [self.languages[i] for i in losses.argmin(axis=1)], 1 / evidence.sum(axis=1)


def train(docs: DataFrame, rows_per_language: int = 500) -> LanguageModel:
    """Learn from ``docs`` (text, lang), at most ``rows_per_language`` texts of each language."""
    sample = labelled_sample(docs, "lang", rows_per_language)
    languages = sorted({row["lang"] for row in sample})
    codes = codebook(len(languages))
    counts = np.zeros((len(languages), _BUCKETS))
    for row in sample:
        for grams in _trigrams(row["text"].encode("utf-8", "surrogatepass")):
            counts[languages.index(row["lang"])] += np.bincount(grams, minlength=_BUCKETS)
    shares = (counts + 0.1) / (counts + 0.1).sum(axis=1, keepdims=True)
    positive, negative = (codes > 0).astype(float), (codes < 0).astype(float)
    mean = lambda side: (side.T @ shares) / np.maximum(side.sum(axis=0), 1)[:, None] + 1e-9
    weights = np.log(mean(positive) / mean(negative)).T.astype(np.float32)
    model = LanguageModel(languages, codes, weights, np.ones(codes.shape[1]), np.ones(codes.shape[1]))
    if len(languages) > 1:
        margins = np.stack([model.margins(row["text"]) for row in sample])
        right = margins * codes[[languages.index(row["lang"]) for row in sample]]
        model.scale = np.abs(margins).mean(axis=0) + 1e-9
        model.trust = 0.05 + np.clip(2 * (right > 0).mean(axis=0) - 1, 0, 1)
        model.trust *= 8 / model.trust.sum()
    return model


def identify(text: Column, model: LanguageModel, least_score: float = 0.6) -> Column:
    """Struct of lang_pred, score and ``ambiguous`` (a score below ``least_score``) for a text column.

    A null text or one without any letter is ``und`` with score 0, and counts as ambiguous.
    """

    @F.pandas_udf("lang_pred string, score double")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, scores = model.predict([t or "" for t in texts])
            yield pd.DataFrame({"lang_pred": names, "score": scores.round(6)})

    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    found = nearest(text)
    name = F.when(lettered, found["lang_pred"]).otherwise(UNDETERMINED)
    score = F.when(lettered, found["score"]).otherwise(0.0)
    return F.struct(name.alias("lang_pred"), score.alias("score"), (score < least_score).alias("ambiguous"))


def in_known_languages(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is clearly in one of the languages that its ``lang`` column names."""
    found = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), identify(F.col("text"), train(docs)).alias("found"))
    return found.where("NOT found.ambiguous").select("doc.*")


def languages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document of ``folder``, learnt without the fifth that is held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", "found.*"
    )
