"""Find credentials in texts: known forms by pattern, unknown ones by how random they look.

Patterns catch assignments (``password = ...``), access key ids and long hex
strings. For everything else, two character Markov models are learnt from
labelled samples, one of random strings and one of ordinary identifiers; a long
token is reported when the first explains it much better than the second
(their log-likelihood ratio). Every step is a column expression, so texts never
leave the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import let, prefix_sums
from tessera.session import read_table

# Known forms: name, pattern, and the least length of the pattern's group that holds the value.
FORMS = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    ("access", r"(AKIA[A-Z0-9]{12,})", 16),
    ("hex", r"([0-9a-f]{32,})", 32),
]
# Tokens that the models score; characters run from "+" to "z".
TOKEN = r"([A-Za-z0-9+/_=-]{20,})"
_FIRST, _CHARS = ord("+"), ord("z") - ord("+") + 1

_SPANS = "array<struct<start:bigint,rank:int,end:bigint,value:string>>"


def find(text: Column, pattern: str, rank: int, least: int = 1) -> Column:
    """Matches of ``pattern`` whose first group has ``least`` characters, as structs of start, rank, end, value.

    Positions count code points and the end is exclusive. The text between the
    matches, from a split by the same pattern, gives their places.
    """

    def place(parts: Column) -> Column:
        gaps, matches, values = parts["gaps"], parts["matches"], parts["values"]
        lengths = F.transform(matches, lambda m, i: (F.char_length(F.get(gaps, i)) + F.char_length(m)).cast("long"))
        at = lambda ends: F.transform(
            matches,
            lambda m, i: let(
                F.get(ends, i) + F.char_length(F.get(gaps, i)),
                lambda start: F.struct(
                    start.alias("start"), F.lit(rank).alias("rank"), (start + F.char_length(m)).alias("end"), F.get(values, i).alias("value")
                ),
            ),
        )
        return F.filter(let(prefix_sums(lengths), at), lambda s: F.char_length(s["value"]) >= least)

    parts = F.struct(
        F.split(text, pattern).alias("gaps"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("matches"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(1)).alias("values"),
    )
    return F.when(text.rlike(pattern), let(parts, place)).otherwise(F.array()).cast(_SPANS)


def _codes(token: Column) -> Column:
    return F.transform(F.split(token, ""), lambda c: F.ascii(c) - _FIRST)


def labelled_samples(docs: DataFrame) -> DataFrame:
    """Samples (value, random) from all documents, since secrets may be rare.

    What the known forms find counts as random; other words of twelve
    characters or more count as ordinary identifiers.
    """
    texts = docs.select(F.coalesce(F.col("text"), F.lit("")).alias("text"))
    secret = F.concat(*(find(F.col("text"), p, i, n) for i, (_, p, n) in enumerate(FORMS)))
    word = F.regexp_extract_all("text", F.lit(r"(?<![A-Za-z0-9+/_=-])([A-Za-z_-]{12,})(?![A-Za-z0-9+/_=-])"), F.lit(1))
    return texts.select(F.explode(F.transform(secret, lambda s: s["value"])).alias("value"), F.lit(True).alias("random")).unionByName(
        texts.select(F.explode(word).alias("value"), F.lit(False).alias("random"))
    )


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every pair of neighbouring characters, random against ordinary, row by row.

    Where a model has seen little of a character, it falls back on how common
    the next one is among its samples, and without samples it is uniform.
    """
    pairs = let(_codes(F.col("value")), lambda c: F.zip_with(c, F.slice(c, 2, F.greatest(F.size(c) - 1, F.lit(0))), lambda a, b: F.struct(a.alias("a"), b.alias("b"))))
    counted = samples.where(F.char_length("value") > 1).select("random", F.explode(pairs).alias("p")).select("random", "p.a", "p.b")
    inside = F.col("a").between(0, _CHARS - 1) & F.col("b").between(0, _CHARS - 1)
    seen = {True: {}, False: {}}
    for row in counted.where(inside).groupBy("random", "a", "b").count().collect():  # at most two cells per pair of characters
        seen[row["random"]][row["a"], row["b"]] = row["count"]
    chars = range(_CHARS)
    rows = {kind: [sum(cells.get((a, b), 0) for b in chars) for a in chars] for kind, cells in seen.items()}
    ends = {kind: [sum(cells.get((a, b), 0) for a in chars) + 0.5 for b in chars] for kind, cells in seen.items()}
    share = {kind: [n / sum(counts) for n in counts] for kind, counts in ends.items()}
    chance = lambda kind, a, b: (seen[kind].get((a, b), 0) + 5 * share[kind][b]) / (rows[kind][a] + 5)
    return [round(math.log(chance(True, a, b) / chance(False, a, b)), 4) for a in range(_CHARS) for b in range(_CHARS)]


def randomness(token: Column, model: list[float]) -> Column:
    """How much better the model of random strings explains ``token``, in nats."""
    table = F.split(F.lit(",".join(map(str, model))), ",").cast("array<double>")
    step = lambda codes: F.aggregate(
        F.sequence(F.lit(1), F.size(codes) - 1),
        F.lit(0.0),
        lambda total, i: total + F.coalesce(F.get(table, F.get(codes, i - 1) * _CHARS + F.get(codes, i)), F.lit(0.0)),
    )
    return F.when(F.char_length(token) > 1, let(_codes(token), step)).otherwise(0.0)


def find_secrets(docs: DataFrame, model: list[float], least_ratio: float = 12.0) -> DataFrame:
    """doc_id with ``known`` and ``random``, the spans found by form and by the models, per row of ``docs``.

    Spans are structs of start, rank (place of the form in ``FORMS``), end and
    value. A null text is empty and has none; repeated rows are searched alike;
    other columns are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    known = F.sort_array(F.concat(*(find(text, p, i, n) for i, (_, p, n) in enumerate(FORMS))))
    random = F.filter(find(text, TOKEN, len(FORMS)), lambda s: randomness(s["value"], model) >= least_ratio)
    return docs.select("doc_id", known.alias("known"), random.alias("random"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``folder``: how many secrets of each known form it holds and where all of them lie."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(docs, train(labelled_samples(docs)))
    kinds = F.array(*(F.lit(name) for name, _, _ in FORMS), F.lit("random"))
    label = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")
    count = lambda i: F.size(F.filter("known", lambda s: s["rank"] == i)).cast("long")
    return found.select(
        "doc_id",
        *(count(i).alias(f"n_{name}") for i, (name, _, _) in enumerate(FORMS)),
        F.sha2(F.encode(label(F.col("known")), "UTF-8"), 256).alias("base_sha256"),
        label(F.sort_array(F.concat("known", "random"))).alias("spans"),
    )
