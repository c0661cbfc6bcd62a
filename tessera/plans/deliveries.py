"""What sources deliver, and how it changes from one delivery to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import materialize, read_table, run_dir

_DELIVERY = ["source", "delivered_at"]


def delivery_profile(documents: DataFrame) -> DataFrame:
    """(source, delivered_at, measure, number, name, n): how many documents of a delivery have each value.

    Measures are ``words`` (separated by spaces, tabs and line ends), ``quality``
    and ``language`` (case ignored). Missing values have no rows. The texts are
    read once, and what is left does not grow with the number of documents that share a value.
    """
    words = F.regexp_count("text", F.lit(r"[^ \t\r\n]+")).cast("long")
    value = lambda measure, number, name: F.struct(F.lit(measure).alias("measure"), number.alias("number"), name.alias("name"))
    none, unnamed = F.lit(None).cast("long"), F.lit(None).cast("string")
    values = F.array(
        value("words", words, unnamed), value("quality", F.col("quality").cast("long"), unnamed), value("language", none, F.lower("lang"))
    )
    found = documents.select(*_DELIVERY, F.inline(values)).where("number IS NOT NULL OR name IS NOT NULL")
    return found.groupBy(*_DELIVERY, "measure", "number", "name").agg(F.count(F.lit(1)).alias("n"))


def corpus_drift(documents: DataFrame) -> DataFrame:
    """Per delivery, how far its documents moved since the same source's last one.

    ``words_moved`` and ``quality_moved`` are the areas between the two
    cumulative distributions: 5 if every value grew by 5. ``languages_moved``
    is the share of documents that would have to change their language. Each is
    null for a source's first delivery, and where one of the two has no value.
    """
    spark, folder = documents.sparkSession, run_dir(documents.sparkSession, "drift")
    profile = materialize(delivery_profile(documents), f"{folder}/profile")
    # One row per delivery, so the window over a source is short.
    following = documents.select(*_DELIVERY).distinct().withColumn("next_at", F.lead("delivered_at").over(Window.partitionBy("source").orderBy("delivered_at")))
    following = materialize(following, f"{folder}/deliveries")
    sizes = profile.groupBy(*_DELIVERY, "measure").agg(F.sum("n").alias("size"))
    shares = profile.join(sizes, [*_DELIVERY, "measure"]).join(following, _DELIVERY)
    # Every value counts for its own delivery and against the next one of its source.
    side = lambda at, now, before: F.struct(F.col(at).alias("at"), now.alias("now"), before.alias("before"), F.col("size"))
    count, none = F.col("n"), F.lit(0).cast("long")
    sides = shares.select("source", "measure", "number", "name", F.inline(F.array(side("delivered_at", count, none), side("next_at", none, count)))).where("at IS NOT NULL")
    met = sides.groupBy("source", "at", "measure", "number", "name").agg(
        F.sum("now").alias("now"), F.sum("before").alias("before"),
        F.max(F.when(F.col("now") > 0, F.col("size"))).alias("now_size"), F.max(F.when(F.col("before") > 0, F.col("size"))).alias("before_size"),
    )
    group = Window.partitionBy("source", "at", "measure")
    upto = group.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    running = met.withColumns(
        {
            "now_size": F.max("now_size").over(group),
            "before_size": F.max("before_size").over(group),
            "now_upto": F.sum("now").over(upto),
            "before_upto": F.sum("before").over(upto),
            "step": F.lead("number").over(group.orderBy("number")) - F.col("number"),
        }
    )
    apart = lambda now, before: F.abs(F.col(now) / F.col("now_size") - F.col(before) / F.col("before_size"))
    area = F.coalesce(apart("now_upto", "before_upto") * F.col("step"), F.when(F.col("now_size").isNotNull() & F.col("before_size").isNotNull(), 0.0))
    moved = running.groupBy("source", "at").agg(
        F.sum(F.when(F.col("measure") == "words", area)).alias("words_moved"),
        (F.sum(F.when(F.col("measure") == "language", apart("now", "before"))) / 2).alias("languages_moved"),
        F.sum(F.when(F.col("measure") == "quality", area)).alias("quality_moved"),
    )
    deliveries = following.select(F.col("source").alias("_source"), F.col("delivered_at").alias("_at"))
    joined = deliveries.join(moved, (F.col("source") == F.col("_source")) & (F.col("at") == F.col("_at")), "left")
    return joined.select(F.col("_source").alias("source"), F.col("_at").alias("delivered_at"), "words_moved", "languages_moved", "quality_moved")


def corpus_drift_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """How far lengths, languages and quality of the delivered documents moved, per source and delivery."""
    return corpus_drift(read_table(spark, folder, "document_deliveries"))


# Reference SQL (DuckDB): both distributions compared at every whole number.

CORPUS_DRIFT_BY_SOURCE_SQL = r"""
WITH d AS (SELECT source, delivered_at, len(regexp_extract_all(text, '[^ \t\r\n]+')) AS words, quality, lower(lang) AS lang FROM document_deliveries),
s AS (SELECT source, delivered_at, lag(delivered_at) OVER (PARTITION BY source ORDER BY delivered_at) AS last_at
      FROM (SELECT DISTINCT source, delivered_at FROM d)),
v AS (SELECT source, delivered_at, 'w' AS kind, words AS v FROM d WHERE words IS NOT NULL
      UNION ALL SELECT source, delivered_at, 'q', quality FROM d WHERE quality IS NOT NULL),
p AS (SELECT s.source, s.delivered_at, kind, v, v.delivered_at = s.delivered_at AS is_now
      FROM s JOIN v ON v.source = s.source AND v.delivered_at IN (s.delivered_at, s.last_at)),
c AS (SELECT source, delivered_at, kind, v, count(*) FILTER (is_now) AS a, count(*) FILTER (NOT is_now) AS b FROM p GROUP BY ALL),
g AS (SELECT source, delivered_at, kind, a, b, unnest(generate_series(low, high)) AS v
      FROM (SELECT source, delivered_at, kind, min(v) AS low, max(v) AS high, sum(a) AS a, sum(b) AS b FROM c GROUP BY ALL) WHERE a > 0 AND b > 0),
m AS (SELECT source, delivered_at, kind, sum(apart) AS moved FROM (
        SELECT g.source, g.delivered_at, g.kind, abs(sum(coalesce(c.a, 0)) OVER o / g.a - sum(coalesce(c.b, 0)) OVER o / g.b) AS apart
        FROM g LEFT JOIN c USING (source, delivered_at, kind, v) WINDOW o AS (PARTITION BY g.source, g.delivered_at, g.kind ORDER BY v)) GROUP BY ALL),
l AS (SELECT source, delivered_at, lang, count(*) / sum(count(*)) OVER (PARTITION BY source, delivered_at) AS share
      FROM d WHERE lang IS NOT NULL GROUP BY source, delivered_at, lang),
k AS (SELECT s.source, s.delivered_at, sum(abs(coalesce(a.share, 0) - coalesce(b.share, 0))) / 2 AS moved
      FROM s, (SELECT DISTINCT lang FROM l) x
      LEFT JOIN l a ON a.source = s.source AND a.delivered_at = s.delivered_at AND a.lang = x.lang
      LEFT JOIN l b ON b.source = s.source AND b.delivered_at = s.last_at AND b.lang = x.lang
      WHERE (s.source, s.delivered_at) IN (SELECT (source, delivered_at) FROM l) AND (s.source, s.last_at) IN (SELECT (source, delivered_at) FROM l)
      GROUP BY ALL)
SELECT s.source, s.delivered_at, w.moved AS words_moved, k.moved AS languages_moved, q.moved AS quality_moved
FROM s LEFT JOIN m w ON w.source = s.source AND w.delivered_at = s.delivered_at AND w.kind = 'w'
LEFT JOIN m q ON q.source = s.source AND q.delivered_at = s.delivered_at AND q.kind = 'q'
LEFT JOIN k ON k.source = s.source AND k.delivered_at = s.delivered_at
"""
