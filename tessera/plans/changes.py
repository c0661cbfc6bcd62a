"""A lasting log of what changed in the question files from one good fetch to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.cleaning import int_from_text
from tessera.operators import downloads as dl
from tessera.plans.landing import QUESTION_FILE_COLUMNS
from tessera.session import materialize, read_table, run_dir
from tessera.sinks.tables import ensure_table
from tessera.sources.files import csv_rows

CHANGE_LOG = T.StructType(
    [T.StructField("fetch_id", T.LongType()), T.StructField("Id", T.LongType()), T.StructField("change", T.StringType())]
)


def file_changes(contents: DataFrame, fetches: DataFrame) -> DataFrame:
    """(fetch_id, Id, change): rows ``added``, ``removed`` or ``changed`` by each of ``fetches`` (fetch_id, previous).

    ``contents`` (fetch_id, Id, rows) holds what each fetched file says about an
    Id, in a form that can be compared. A fetch without a previous one is compared with an empty file.
    """
    new = F.col("rows"), F.lit(None).cast(contents.schema["rows"].dataType)
    of = lambda key, now, before: contents.withColumnRenamed("fetch_id", "_fetch").join(fetches, F.col("_fetch") == F.col(key)).select(
        "fetch_id", "Id", now.alias("now"), before.alias("before")
    )
    sides = of("fetch_id", *new).unionByName(of("previous", *reversed(new)))
    met = sides.groupBy("fetch_id", "Id").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    change = F.when(F.col("before").isNull(), "added").when(F.col("now").isNull(), "removed").when(F.col("now") != F.col("before"), "changed")
    return met.select("fetch_id", "Id", change.alias("change")).where("change IS NOT NULL")


def question_change_log(spark: SparkSession, folder: str, log: str | None = None) -> DataFrame:
    """Questions added, removed or altered by each good fetch since the same file was last fetched well.

    The log is a Parquet folder that outlives the run; by default it is a new
    one. Each fetch is logged once, in one append with all others of the run,
    and only the files of new fetches and of those just before them are read
    again. A row without an Id marks a fetch as logged even if it changed
    nothing. Fetches are expected in the order of their time: one that turns up
    after a later fetch of its file was logged does not alter what is logged.

    A question may have several rows in a file; order, repeats and the order
    of columns do not matter, and a missing column equals an empty field.
    """
    work = run_dir(spark, "question-changes")
    log = log or f"{work}/log"
    ensure_table(spark, log, CHANGE_LOG)
    fetches = read_table(spark, folder, "refresh_fetches")
    files = read_table(spark, folder, "file_manifest").where("file_name = 'Questions.csv'").select("file_id").distinct()
    good = fetches.where(dl.usable()).select("fetch_id", "file_id", "fetched_at").join(files, "file_id", "left_semi")
    # Ids only: a file is fetched a bounded number of times, so its window is short.
    order = Window.partitionBy("file_id").orderBy("fetched_at", "fetch_id")
    known = spark.read.parquet(log).select("fetch_id").distinct()
    new = good.withColumn("previous", F.lag("fetch_id").over(order)).join(known, "fetch_id", "left_anti")
    new = materialize(new.select("fetch_id", "previous"), f"{work}/fetches")
    needed = new.select(F.explode(F.array("fetch_id", "previous")).alias("fetch_id")).where("fetch_id IS NOT NULL").distinct()
    needed = materialize(needed, f"{work}/needed")
    rows = csv_rows(fetches.join(needed, "fetch_id", "left_semi"), QUESTION_FILE_COLUMNS, id_col="fetch_id")
    whole = F.sha2(F.to_json(F.struct(*(F.coalesce(c, F.lit("")).alias(c) for c in QUESTION_FILE_COLUMNS))), 256)
    contents = rows.select("fetch_id", int_from_text("Id", "bigint").alias("Id"), whole.alias("row")).where("Id IS NOT NULL")
    contents = contents.groupBy("fetch_id", "Id").agg(F.array_sort(F.collect_set("row")).alias("rows"))
    changes = file_changes(materialize(contents, f"{work}/contents"), new)
    logged = changes.unionByName(new.select("fetch_id"), allowMissingColumns=True)
    logged.write.mode("append").parquet(log)
    return spark.read.parquet(log).where("Id IS NOT NULL")
