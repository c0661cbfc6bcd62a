"""Where jobs write: the session's checkpoint folder, a new folder per run."""

from tessera.session import checkpoint_root, materialize, run_dir, table_path


def test_checkpoint_root_comes_from_the_session(spark):
    assert checkpoint_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_run_dirs_are_new_each_time(spark):
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(checkpoint_root(spark) + "/job-")


def test_table_path_and_materialize(spark, scratch):
    assert table_path("/data/qa/", "questions") == "/data/qa/questions.parquet"
    df = spark.createDataFrame([(1, "a"), (2, None)], "id int, v string")
    back = materialize(df, f"{scratch}/t")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
