"""Running positions and totals match plain windows, also when one key holds most rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.ordering import running_position, running_totals


def _plain(df):
    w = Window.partitionBy("k").orderBy("t", "id")
    return df.select(
        "id",
        F.row_number().over(w).alias("position"),
        (F.max(F.col("ok").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)) == 1).alias("seen"),
    )


@pytest.mark.parametrize("keys", [["hot"], ["hot", "hot", "a", None], [None], ["a", "b", "c"]])
def test_matches_plain_window(spark, keys):
    rows = [(i, keys[i % len(keys)], i * 7 % 5, i % 11 == 3) for i in range(40)]
    df = spark.createDataFrame(rows, "id int, k string, t int, ok boolean")
    got = running_position(df, "k", ["t", "id"], flag=F.col("ok"), partitions=4)
    assert sorted(got.select("id", "position", "seen").collect()) == sorted(_plain(df).collect())


def test_million_rows_of_one_key_get_distinct_positions(spark, scratch):
    path = f"{scratch}/rows"
    spark.range(1_200_000).select(
        "id", F.lit("hot").alias("k"), (F.xxhash64("id") % 1000).cast("int").alias("t")
    ).write.parquet(path)
    got = running_position(spark.read.parquet(path), "k", ["t", "id"], partitions=8)
    n, distinct, low, high = got.agg(
        F.count("*"), F.countDistinct("position"), F.min("position"), F.max("position")
    ).first()
    assert (n, distinct, low, high) == (1_200_000, 1_200_000, 1, 1_200_000)


def test_running_totals_sum_all_earlier_rows(spark):
    sizes = [(i * 37 % 101, i % 7 if i % 5 else None) for i in range(101)]
    df = spark.createDataFrame(sizes, "id int, size int")
    got = running_totals(df, ["id"], {"rows": F.lit(1), "before": F.col("size")}, partitions=5).collect()
    total = 0
    for n, row in enumerate(sorted(got)):
        assert (row["id"], row["rows"], row["before"]) == (n, n, total)
        total += row["size"] or 0


def test_running_totals_of_an_empty_table(spark):
    assert running_totals(spark.range(0), ["id"], {"before": F.lit(1)}).collect() == []
