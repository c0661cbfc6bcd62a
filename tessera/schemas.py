"""Schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# Question posts as exported: numbers typed, everything else text.
QUESTIONS_RAW = T.StructType(
    [
        T.StructField("Id", T.LongType()),
        T.StructField("OwnerUserId", T.StringType()),
        T.StructField("CreationDate", T.StringType()),
        T.StructField("ClosedDate", T.StringType()),
        T.StructField("Score", T.IntegerType()),
        T.StructField("Title", T.StringType()),
        T.StructField("Body", T.StringType()),
    ]
)

# Answer posts as exported; ParentId is the question answered.
ANSWERS_RAW = T.StructType(
    [
        T.StructField("Id", T.LongType()),
        T.StructField("OwnerUserId", T.StringType()),
        T.StructField("CreationDate", T.StringType()),
        T.StructField("ParentId", T.LongType()),
        T.StructField("Score", T.IntegerType()),
        T.StructField("Body", T.StringType()),
    ]
)

# The users table: six required text columns, in this order; email is the key.
USER_COLUMNS = ["firstname", "lastname", "country", "username", "password", "email"]
USERS_KEY = "email"
USERS = T.StructType([T.StructField(c, T.StringType(), nullable=False) for c in USER_COLUMNS])
USERS_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in USER_COLUMNS])

# Exported answer counts; the header keeps the name the published output uses.
COUNT_EXPORT_NAME = "Number of answers"
ANSWER_COUNTS_EXPORT = T.StructType(
    [T.StructField("Id", T.LongType()), T.StructField(COUNT_EXPORT_NAME, T.LongType())]
)

# Landed responses of the user API, one row per landed response.
USER_PAYLOADS = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

# Runs of the scheduled jobs; logical_date is a local date-time without zone.
DAG_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("dag_id", T.StringType()),
        T.StructField("run_type", T.StringType()),
        T.StructField("logical_date", T.TimestampNTZType()),
        T.StructField("state", T.StringType()),
        T.StructField("pushed_value", T.IntegerType()),
    ]
)
