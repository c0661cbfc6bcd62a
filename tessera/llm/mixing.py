"""Mix sources to target weights with Pareto order sampling.

Each source gets a share of the corpus's words by its weight, up to a few times
its own size. Within a source, longer documents are expected more often. The
expected number of copies splits into whole copies, which are certain, and a
remainder, which is the chance of one more. Documents are then ranked by the
odds of a random number divided by the odds of that chance, and the first in
rank are taken until the source's target is met: samples of fixed size with
unequal chances, and the same ones on every run, because the random numbers are
hashes of the document ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.text import words
from tessera.operators.ordering import running_totals
from tessera.session import materialize, read_table, run_dir

# Documents may fill the last words before a target when so many of them would fit.
_SHORT = 4


def _length_class(size: Column) -> Column:
    """0 for an empty document, then one more for every doubling of its words."""
    return F.when(size > 0, F.floor(F.log2(size)) + 1).otherwise(0).cast("int")


def source_targets(sources: DataFrame, weights: Sequence[int], most: float) -> DataFrame:
    """Per source (source, source_size) its target: a share by weight, and ``most`` times its size at most.

    Weights go round the sources in code point order, null last. What sources
    at their limit cannot take is shared among the others by weight. With the
    sources sorted by limit per weight, those at their limit come first, so
    running totals give the share of the rest at once.
    """
    numbered = running_totals(sources.withColumn("_none", F.col("source").isNull()), ["_none", "source"], {"_n": F.lit(1)})
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod("_n", F.lit(len(weights))).cast("int")).cast("long")
    limited = numbered.withColumn("_weight", weight).withColumn("_limit", most * F.col("source_size") / F.col("_weight"))
    filled = running_totals(limited, ["_limit", "_none", "source"], {"_full": F.col("source_size"), "_used": F.col("_weight")})
    total = F.broadcast(filled.agg(F.sum("source_size").alias("_total"), F.sum("_weight").alias("_weights")))  # one row
    levels = filled.join(total).withColumn(
        "_level", (F.col("_total") - most * F.col("_full")) / (F.col("_weights") - F.col("_used"))
    )
    level = levels.where("_level <= _limit").agg(F.min_by("_level", "_limit").alias("_share"))  # one row
    share = F.least(most * F.col("source_size"), F.coalesce(F.col("_share"), F.lit(0.0)) * F.col("_weight"))
    return filled.join(F.broadcast(level)).select("source", "source_size", share.alias("target"))


def _copies_by_length(classes: DataFrame, most: float) -> DataFrame:
    """Expected copies for each source and length class, so that the source's words come to its target.

    They grow with the length class up to ``most``. The classes of a source are
    a few dozen at the most, so their windows are small.
    """
    longest = Window.partitionBy("source").orderBy(F.desc("length_class"))
    whole = Window.partitionBy("source")
    wish = F.col("length_class") + 1.0
    spread = classes.withColumn("_full", F.sum("words").over(longest) - F.col("words")).withColumn(
        "_rest", F.sum(wish * F.col("words")).over(whole) - F.sum(wish * F.col("words")).over(longest) + wish * F.col("words")
    )
    rate = F.when(F.col("_rest") > 0, (F.col("target") - most * F.col("_full")) / F.col("_rest"))
    # The longest class that stays below the limit sets the rate for itself and all shorter ones.
    fits = spread.withColumn("_rate", rate).withColumn("_fits", F.col("_rate") * wish <= most)
    chosen = F.max_by("_rate", F.when(F.col("_fits"), F.col("length_class"))).over(whole)
    return fits.withColumn("expected", F.coalesce(F.least(chosen * wish, F.lit(most)), F.lit(most))).drop("_full", "_rest", "_rate", "_fits")


def _rank(doc_id: str, chance: Column, seed: int) -> Column:
    """Random odds over inclusion odds, with the id to break ties; null without a chance."""
    random = (F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = random / (1 - random) * (1 - chance) / chance
    return F.when(chance > 0, F.struct(odds.alias("odds"), F.col(doc_id).alias("id")))


def _matched(docs: DataFrame, plan: DataFrame) -> DataFrame:
    there = plan.withColumnsRenamed({"source": "_source", "length_class": "_class"})
    return docs.join(there, F.col("source").eqNullSafe(F.col("_source")) & (_length_class(F.col("size")) == F.col("_class")))


def plan_mixture(sized: DataFrame, weights: Sequence[int] = (5, 2, 1), most: float = 3.0, seed: int = 7) -> DataFrame:
    """What to take, for each source and length class of ``sized`` (doc_id, source, size in words).

    Returns source, length_class, source_size, target, ``certain`` whole
    copies, the ``chance`` of one more, ``cut``, the last rank taken, ``gap``, the
    words then left, and ``fill_cut``, the last rank of the short documents that fill them.
    """
    spark = sized.sparkSession
    folder = run_dir(spark, "mixture")
    classes = materialize(
        sized.groupBy("source", _length_class(F.col("size")).alias("length_class")).agg(F.sum("size").alias("words")), f"{folder}/classes"
    )
    targets = source_targets(classes.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    targets = targets.withColumnRenamed("source", "_source")
    expected = _copies_by_length(classes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), most)
    shares = expected.select(
        "source", "length_class", "source_size", "target",
        F.floor("expected").alias("certain"),
        (F.col("expected") - F.floor("expected")).alias("chance"),
        (F.col("target") - F.sum(F.floor("expected") * F.col("words")).over(Window.partitionBy("source"))).alias("left"),
    )
    shares = materialize(shares, f"{folder}/shares")
    ranked = _matched(sized, shares).select("source", F.col("source").isNull().alias("_none"), "size", "left", _rank("doc_id", F.col("chance"), seed).alias("rank"))
    ranked = ranked.where("rank IS NOT NULL")
    first = materialize(_cut(ranked, "before + size <= left"), f"{folder}/first")
    # The document that crosses the target stays out, and short ones from further on fill the words it leaves.
    later = ranked.join(first, F.col("source").eqNullSafe(F.col("_source")))
    later = later.where("rank > cut OR cut IS NULL").withColumn("left", F.col("gap")).where(f"size * {_SHORT} <= left")
    fill = _cut(later.select(*ranked.columns), "before + size / 2 <= left").select(
        F.col("_source").alias("_filled"), F.col("cut").alias("fill_cut")
    )
    plan = shares.join(first, F.col("source").eqNullSafe(F.col("_source")), "left").join(
        fill, F.col("source").eqNullSafe(F.col("_filled")), "left"
    )
    return materialize(plan.drop("_source", "_filled", "left"), f"{folder}/plan")


def _cut(ranked: DataFrame, fits: str) -> DataFrame:
    """Per source: the last rank for which ``fits`` holds, and the words then still left.

    ``before`` is the words of the source's documents that come first in rank.
    """
    walked = running_totals(ranked, ["_none", "source", "rank"], {"before": F.col("size")})
    starts = materialize(
        walked.groupBy(F.col("source").alias("_start")).agg(F.min("before").alias("start")), run_dir(ranked.sparkSession, "starts")
    )
    own = walked.join(starts, F.col("source").eqNullSafe(F.col("_start"))).withColumn("before", F.col("before") - F.col("start"))
    taken = F.expr(fits)
    return own.groupBy(F.col("source").alias("_source")).agg(
        F.max(F.when(taken, F.col("rank"))).alias("cut"),
        (F.first("left") - F.coalesce(F.max(F.when(taken, F.col("before") + F.col("size"))), F.lit(0))).alias("gap"),
    )


def with_copies(docs: DataFrame, plan: DataFrame, seed: int = 7) -> DataFrame:
    """Add source_size, target and ``copies`` to ``docs`` (doc_id, source, size) by a plan of the same seed."""
    rank = _rank("doc_id", F.col("chance"), seed)
    fills = (F.col("size") * _SHORT <= F.col("gap")) & (rank <= F.col("fill_cut"))
    extra = F.coalesce(rank <= F.col("cut"), F.lit(False)) | F.coalesce(fills, F.lit(False))
    return _matched(docs, plan).withColumn("copies", F.col("certain") + extra.cast("long")).drop(
        "_source", "_class", "certain", "chance", "cut", "gap", "fill_cut"
    )


def word_count(text: str = "text") -> Column:
    return F.size(words(F.col(text))).cast("long")


def mix(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, source and others), each as often as the mixture takes it.

    A null text has no words, a null source is a source of its own, rows that
    share an id and length are taken alike, and an empty table stays empty.
    """
    sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")), run_dir(docs.sparkSession, "sizes"))
    plan = plan_mixture(sizes, weights, most)
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")
    sized = docs.select("doc_id", "source", word_count().alias("size"), row)
    return with_copies(sized, plan).where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def mixture_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document of ``folder`` a mixture of its sources by 5, 2 and 1 takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count().alias("size"))
    sized = materialize(docs, run_dir(spark, "sizes"))
    return with_copies(sized, plan_mixture(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
