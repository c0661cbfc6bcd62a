"""Jobs that turn user-API responses into rows of the users table.

Responses land in ``user_payloads`` (one row per landed response; a response
may land twice as an exact copy). Each job reads them once per distinct
``response_id``, parses the body, takes the first user record and validates
the six required columns and the ``email`` key against ``stored_users``,
the table's current contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.payloads import first_record, flatten_record, parse_payloads, payload_records
from tessera.operators.quality import check_key, null_columns
from tessera.schemas import USER_COLUMNS, USERS, USERS_KEY, USERS_TEXT
from tessera.session import materialize, read_table, run_dir
from tessera.sinks.csv import write_csv
from tessera.sinks.tables import (
    AppendRejected,
    Table,
    append_table,
    current_rows,
    ensure_table,
    read_target,
    rejection_counts,
    replace_rows,
    table_exists,
    write_target,
)
from tessera.sources.csv import read_delimited
from tessera.sources.http import check_sources, fetch_text

# Public random-user API the responses come from.
USER_API = "https://randomuser.me"


class SourceUnavailable(RuntimeError):
    """No endpoint of the source answered, so nothing is extracted."""


def distinct_responses(payloads: DataFrame) -> DataFrame:
    """One row per ``response_id``: a response that landed twice lands as an exact copy.

    ``distinct`` over (response_id, body) is a hash aggregate that drops
    copies within each task before the shuffle.
    """
    return payloads.select("response_id", "body").distinct()


def parsed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct responses with ``is_json``, ``result_count`` and ``records``."""
    payloads = read_table(spark, folder, "user_payloads")
    return parse_payloads(distinct_responses(payloads), "body")


def flatten_users(parsed: DataFrame) -> DataFrame:
    """``response_id`` and the six user columns of the first record of each JSON response."""
    return parsed.where("is_json").select("response_id", *flatten_record(first_record("records")))


def store_flat_responses(parsed: DataFrame, path: str) -> DataFrame:
    """Every response with ``is_json`` and its user columns, written to ``path`` so that each body is parsed once."""
    return materialize(parsed.select("response_id", "is_json", *flatten_record(first_record("records"))), path)


def checked_users(flat: DataFrame, stored: DataFrame) -> DataFrame:
    """Flattened users with ``null_columns``, ``duplicate_in_batch`` and ``exists_in_target``."""
    with_nulls = flat.withColumn("null_columns", null_columns(USER_COLUMNS))
    return check_key(with_nulls, USERS_KEY, stored.select(USERS_KEY))


def _accepted(checked: DataFrame) -> DataFrame:
    return checked.where((F.size("null_columns") == 0) & ~F.col("duplicate_in_batch") & ~F.col("exists_in_target"))


def _rejected(parsed: DataFrame, checked: DataFrame) -> DataFrame:
    bad_rows = checked.where(
        (F.size("null_columns") > 0) | F.col("duplicate_in_batch") | F.col("exists_in_target")
    ).withColumn("parse_error", F.lit(False))
    unparsed = parsed.where(~F.col("is_json")).select(
        "response_id",
        *[F.lit(None).cast("string").alias(c) for c in USER_COLUMNS],
        F.lit(True).alias("parse_error"),
        F.array().cast("array<string>").alias("null_columns"),
        F.lit(False).alias("duplicate_in_batch"),
        F.lit(False).alias("exists_in_target"),
    )
    cols = ["response_id", *USER_COLUMNS, "parse_error", "null_columns", "duplicate_in_batch", "exists_in_target"]
    return bad_rows.select(*cols).unionByName(unparsed.select(*cols))


def flatten_user_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Flat user rows: the first record of every distinct response whose body is a JSON object."""
    return flatten_users(parsed_responses(spark, folder))


def payload_json_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct response: whether the body is a JSON object and how many results it has."""
    parsed = parsed_responses(spark, folder)
    return parsed.select("response_id", "is_json", F.col("result_count").cast("int").alias("result_count"))


def payload_all_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every user record of each JSON response with its 0-based position."""
    parsed = parsed_responses(spark, folder).where("is_json")
    return payload_records(parsed, ["response_id"])


def user_not_null_check(spark: SparkSession, folder: str) -> DataFrame:
    """Names of the required user columns that are null, per flattened response."""
    flat = flatten_user_payloads(spark, folder)
    return flat.select("response_id", null_columns(USER_COLUMNS).alias("null_columns"))


def user_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened users whose email repeats in the batch or is already stored."""
    flat = materialize(flatten_user_payloads(spark, folder).select("response_id", "email"), run_dir(spark, "emails"))
    stored = read_table(spark, folder, "stored_users").select(USERS_KEY)
    return check_key(flat, USERS_KEY, stored).select("response_id", "email", "duplicate_in_batch", "exists_in_target")


def email_case_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened users whose email matches a stored email only when case is ignored.

    Keys compare exactly, so such users are loaded as new rows; this report
    lists them with each stored spelling for review. Stored emails are
    reduced to one row per spelling before the join on the lower-cased email.
    """
    flat = flatten_user_payloads(spark, folder).where(F.col("email").isNotNull()).select("response_id", "email")
    stored = read_table(spark, folder, "stored_users").select(F.col("email").alias("stored_email")).distinct()
    joined = flat.join(stored, F.lower(flat["email"]) == F.lower(stored["stored_email"]), "inner")
    return joined.where(F.col("email") != F.col("stored_email"))


def country_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Country spellings of stored and incoming users under one trimmed, case-folded key.

    One row per (key, spelling) with the number of users carrying it, to size
    a normalisation table. Users without a country form the null key.
    """
    stored = read_table(spark, folder, "stored_users").select("country")
    incoming = flatten_user_payloads(spark, folder).select("country")
    spellings = stored.unionByName(incoming)
    return spellings.groupBy(
        F.lower(F.trim("country")).alias("country_key"), F.col("country").alias("spelling")
    ).agg(F.count(F.lit(1)).alias("users"))


def user_ingest_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct response the user load refuses, with its reasons."""
    flat = store_flat_responses(parsed_responses(spark, folder), run_dir(spark, "quarantine"))
    stored = read_table(spark, folder, "stored_users")
    return _rejected(flat, checked_users(flat.where("is_json").drop("is_json"), stored))


def recorded_sources(payloads: DataFrame) -> DataFrame:
    """Availability of each endpoint as recorded by landed responses: available when one answered 200."""
    return payloads.groupBy("endpoint").agg(F.bool_or(F.col("status") == 200).alias("available"))


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet rows at ``path``, or no rows when the folder was never written."""
    if table_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


def ingest_users(
    spark: SparkSession,
    parsed: DataFrame,
    target: Table,
    work: str,
    on_error: str = "quarantine",
) -> tuple[DataFrame, DataFrame]:
    """Validate flattened users against the table at ``target`` and append the accepted ones.

    Every response is classified once and written under ``work/outcome=...``
    in a single pass: the rejected rows stay there as the quarantine, and the
    accepted rows are appended from their stored copy, so the append cannot
    change what was validated. With ``on_error="fail"`` any refused response
    stops the load before the table is touched (``AppendRejected``).
    Returns (accepted, rejected) as read back.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    existing = read_target(spark, target)
    parsed = store_flat_responses(parsed, f"{work}/parsed")
    checked = checked_users(parsed.where("is_json").drop("is_json"), existing)
    accepted_rows = _accepted(checked).select(
        "response_id", *USER_COLUMNS, F.lit(False).alias("parse_error"), "null_columns",
        "duplicate_in_batch", "exists_in_target", F.lit("accepted").alias("outcome"),
    )
    rejected_rows = _rejected(parsed, checked).withColumn("outcome", F.lit("rejected"))
    classified = f"{work}/classified"
    accepted_rows.unionByName(rejected_rows).write.mode("overwrite").partitionBy("outcome").parquet(classified)
    accepted = _read_or_empty(spark, f"{classified}/outcome=accepted", accepted_rows.schema).select("response_id", *USER_COLUMNS)
    rejected = _read_or_empty(spark, f"{classified}/outcome=rejected", rejected_rows.drop("outcome").schema)
    if on_error == "fail" and rejected.take(1):
        raise AppendRejected(rejection_counts(rejected.withColumn("null_columns", F.coalesce("null_columns", F.array()))))
    # The accepted rows were checked against this table in the same run (one
    # writer per table), so they are appended as they are, without a second
    # join against the whole table.
    write_target(accepted.select(*USER_COLUMNS), target, "append")
    return accepted, rejected


def user_ingest(
    spark: SparkSession, folder: str, target: Table | None = None, on_error: str = "quarantine"
) -> DataFrame:
    """Whole user job: create the table if absent, check the source, parse, validate, append.

    ``target`` is the users table (a Parquet path or a ``JdbcTable``); by default a working copy under the
    checkpoint root that starts from the folder's ``stored_users``. Refused
    responses are quarantined next to the run (or, with ``on_error="fail"``,
    stop the load). Returns the accepted rows, which are the rows appended.
    """
    work = run_dir(spark, "user-ingest")
    payloads = read_table(spark, folder, "user_payloads")
    if target is None:
        target = f"{work}/users"
        if ensure_table(spark, target, USERS):
            read_table(spark, folder, "stored_users").select(*USER_COLUMNS).write.mode("append").parquet(target)
    else:
        ensure_table(spark, target, USERS)
    if not recorded_sources(payloads).where("available").take(1):
        raise SourceUnavailable("no endpoint of the user source answered")
    accepted, _ = ingest_users(spark, parsed_responses(spark, folder), target, work, on_error)
    return accepted.select(*USER_COLUMNS)


def newest_details(users: DataFrame) -> DataFrame:
    """Per email of ``users``, all columns of its newest row by ``requested_at`` and ``response_id``; rows without both are the oldest."""
    newest = F.max_by(F.struct(*users.columns), F.struct("requested_at", "response_id"))
    return users.groupBy(F.col(USERS_KEY).alias("_email")).agg(newest.alias("user")).select("user.*")


def upsert_users(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Add new users to the users table and give known ones the details of their newest response.

    Responses with a missing value are passed over. The table is a folder kept
    from run to run (by default a new one), which starts as ``stored_users`` and
    is replaced as a whole. It remembers which response each user came from, so
    one that lands in a later run never undoes newer details, and running again
    with the same responses changes nothing. Emails compare exactly.
    """
    work = run_dir(spark, "upsert")
    table = table or f"{work}/users"
    payloads = read_table(spark, folder, "user_payloads").select("response_id", "requested_at", "body").distinct()
    parsed = parse_payloads(payloads, "body").where("is_json")
    responses = parsed.select(*flatten_record(first_record("records")), "requested_at", "response_id").dropna()
    users = current_rows(spark, table)
    if users is None:
        users = read_table(spark, folder, "stored_users").select(*USER_COLUMNS)
    replace_rows(newest_details(users.unionByName(responses, allowMissingColumns=True)), table)
    return current_rows(spark, table).select(*USER_COLUMNS)


def unify_countries(users: DataFrame, aliases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``users`` with the canonical country of ``aliases`` (spelling, country), and the spellings that have none.

    Spellings compare exactly. A user without an alias keeps the country as
    stored; the second table counts such users per spelling. The aliases are
    stored with one row per spelling, so no user is doubled; small enough they
    are broadcast, otherwise Spark can split a country with very many users.
    """
    names = aliases.groupBy(F.col("spelling").alias("_spelling")).agg(F.min("country").alias("_country"))
    names = materialize(names, run_dir(users.sparkSession, "country-names"))
    named = users.join(names, F.col("country") == F.col("_spelling"), "left")
    unknown = named.where("_spelling IS NULL").groupBy(F.col("country").alias("spelling")).agg(F.count(F.lit(1)).alias("users"))
    return named.withColumn("country", F.coalesce("_country", "country")).select(*users.columns), unknown


def unify_user_countries(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the new users, then write the users table anew with one canonical name per country.

    The new table is ``out/users``; ``out/unknown-spellings`` lists the spellings
    that still need an alias, with their number of users. ``out`` must not hold
    these tables yet; by default it is a new folder of this run.
    """
    work = run_dir(spark, "countries")
    out = out or f"{work}/unified"
    read_table(spark, folder, "stored_users").select(*USER_COLUMNS).write.parquet(f"{work}/users")
    user_ingest(spark, folder, f"{work}/users")
    users, unknown = unify_countries(spark.read.parquet(f"{work}/users"), read_table(spark, folder, "country_aliases"))
    users.write.parquet(f"{out}/users")
    unknown.write.parquet(f"{out}/unknown-spellings")
    return spark.read.parquet(f"{out}/users")


def stage_users(flat: DataFrame, path: str) -> None:
    """Write users as a headerless comma-separated staging file, replacing an earlier one.

    Null is written as ``\\N`` and empty text as ``""``, so a positional
    reader keeps them apart; one file, because a bulk loader reads one.
    """
    write_csv(flat.select(*USER_COLUMNS), path, header=False, single_file=True)


def read_staged_users(spark: SparkSession, path: str) -> DataFrame:
    """Read a staging file by position, failing on any line without exactly six fields."""
    return read_delimited(spark, path, USERS_TEXT, validate=True)


def stage_users_csv(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Stage the flattened users as a headerless CSV and return the rows read back by position."""
    path = path or f"{run_dir(spark, 'user-staging')}/users"
    stage_users(flatten_user_payloads(spark, folder), path)
    return read_staged_users(spark, path)


def load_staged_users(spark: SparkSession, staging: str, target: Table) -> int:
    """Bulk-load a staging file into the users table at ``target``, all or nothing.

    Every field of every line is read before anything is written; then the
    batch must have no nulls and only new, unrepeated emails. Raises
    ``AppendRejected`` (target untouched) otherwise; returns rows loaded.
    """
    ensure_table(spark, target, USERS)
    return append_table(spark, read_staged_users(spark, staging), target, USER_COLUMNS, USERS_KEY)


def api_requests(spark: SparkSession, folder: str, base_url: str = USER_API) -> DataFrame:
    """One request per distinct landed response: its id and the URL it was fetched from."""
    payloads = read_table(spark, folder, "user_payloads").select("response_id", "endpoint")
    return payloads.dropDuplicates(["response_id"]).select(
        "response_id", F.concat(F.lit(base_url), F.col("endpoint")).alias("url")
    )


def fetch_responses(requests: DataFrame, path: str, tasks: int = 4, threads: int = 8) -> DataFrame:
    """GET each of ``requests`` (response_id, url) once and store status, body or error at ``path``.

    At most ``tasks * threads`` requests are under way at once. Reading the
    result again sends none.
    """
    return materialize(fetch_text(requests, "url", threads=threads, max_tasks=tasks), path)


def api_fetch_users(spark: SparkSession, folder: str, tasks: int = 4, threads: int = 8) -> DataFrame:
    """GET each request again and return status, body or error per request."""
    return fetch_responses(api_requests(spark, folder), run_dir(spark, "api-responses"), tasks, threads)


def fetch_and_load_users(
    requests: DataFrame,
    target: Table,
    recorded: DataFrame | None = None,
    on_error: str = "quarantine",
    tasks: int = 4,
    threads: int = 8,
) -> tuple[DataFrame, DataFrame]:
    """From request to users table: send ``requests`` (response_id, url) once, keep the answers, load their users.

    With ``recorded`` (response_id, status, body) the answers are taken from
    there instead of the network. The table at ``target`` is created when
    absent. Returns the ``outcome`` of every request (``failed`` without an
    answer or with a status of 400 or more, ``loaded`` with the user's email, or
    ``rejected``) and the rejected rows with their reasons. Raises
    ``SourceUnavailable`` when no request got a 200.
    """
    spark = requests.sparkSession
    work = run_dir(spark, "user-fetch")
    requests = requests.dropDuplicates(["response_id"])
    if recorded is None:
        answers = fetch_responses(requests, f"{work}/responses", tasks, threads)
    else:
        known = recorded.select("response_id", "status", "body").distinct()
        answers = materialize(requests.join(known, "response_id", "left"), f"{work}/responses")
    if not answers.where("status = 200").take(1):
        raise SourceUnavailable("no endpoint of the user source answered")
    ensure_table(spark, target, USERS)
    answered = F.coalesce(F.col("status") < 400, F.lit(False))
    parsed = parse_payloads(distinct_responses(answers.where(answered)), "body")
    accepted, rejected = ingest_users(spark, parsed, target, work, on_error)
    told = lambda rows, outcome, email: rows.select("response_id", F.lit(outcome).alias("outcome"), email.cast("string").alias("email"))
    outcomes = (
        told(accepted, "loaded", F.col("email"))
        .unionByName(told(rejected, "rejected", F.lit(None)))
        .unionByName(told(answers.where(~answered), "failed", F.lit(None)))
    )
    return outcomes, rejected


def source_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Check in one pass which endpoints of the user source answer."""
    payloads = read_table(spark, folder, "user_payloads")
    sources = payloads.select("endpoint").distinct().select(
        "endpoint", F.concat(F.lit(USER_API), F.col("endpoint")).alias("url")
    )
    return check_sources(sources, "url")


# Reference SQL (DuckDB) for the user jobs, over the raw tables.

CHECKED_USERS_CTE = """
WITH dist AS (SELECT DISTINCT response_id, body FROM user_payloads),
parsed AS (
  SELECT response_id, body FROM dist
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'),
flat AS (
  SELECT response_id,
    json_extract_string(body, '$.results[0].name.first') AS firstname,
    json_extract_string(body, '$.results[0].name.last') AS lastname,
    json_extract_string(body, '$.results[0].location.country') AS country,
    json_extract_string(body, '$.results[0].login.username') AS username,
    json_extract_string(body, '$.results[0].login.password') AS password,
    json_extract_string(body, '$.results[0].email') AS email
  FROM parsed),
checked AS (
  SELECT *,
    list_filter([CASE WHEN firstname IS NULL THEN 'firstname' END, CASE WHEN lastname IS NULL THEN 'lastname' END,
                 CASE WHEN country IS NULL THEN 'country' END, CASE WHEN username IS NULL THEN 'username' END,
                 CASE WHEN password IS NULL THEN 'password' END, CASE WHEN email IS NULL THEN 'email' END],
                lambda x: x IS NOT NULL) AS null_columns,
    COALESCE(email IS NOT NULL AND count(*) OVER (PARTITION BY email) > 1, false) AS duplicate_in_batch,
    COALESCE(email IN (SELECT email FROM stored_users), false) AS exists_in_target
  FROM flat)
"""

FLATTEN_USER_PAYLOADS_SQL = CHECKED_USERS_CTE + "SELECT * FROM flat"

PAYLOAD_JSON_PARSE_SQL = """
WITH dist AS (SELECT DISTINCT response_id, body FROM user_payloads),
typed AS (
  SELECT response_id, body,
    COALESCE(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS is_json
  FROM dist)
SELECT response_id, is_json,
  CASE WHEN is_json AND json_type(body, '$.results') = 'ARRAY'
       THEN CAST(json_array_length(body, '$.results') AS INTEGER) END AS result_count
FROM typed
"""

PAYLOAD_ALL_RECORDS_SQL = CHECKED_USERS_CTE + """,
arrays AS (SELECT response_id, body FROM parsed WHERE json_type(body, '$.results') = 'ARRAY'),
elems AS (
  SELECT response_id, body, unnest(range(CAST(json_array_length(body, '$.results') AS BIGINT))) AS pos
  FROM arrays)
SELECT response_id, CAST(pos AS INTEGER) AS position,
  json_extract_string(body, '$.results[' || pos || '].name.first') AS firstname,
  json_extract_string(body, '$.results[' || pos || '].name.last') AS lastname,
  json_extract_string(body, '$.results[' || pos || '].location.country') AS country,
  json_extract_string(body, '$.results[' || pos || '].login.username') AS username,
  json_extract_string(body, '$.results[' || pos || '].login.password') AS password,
  json_extract_string(body, '$.results[' || pos || '].email') AS email
FROM elems
"""

USER_NOT_NULL_CHECK_SQL = CHECKED_USERS_CTE + "SELECT response_id, null_columns FROM checked"

USER_KEY_CHECK_SQL = CHECKED_USERS_CTE + "SELECT response_id, email, duplicate_in_batch, exists_in_target FROM checked"

USER_INGEST_SQL = CHECKED_USERS_CTE + """
SELECT firstname, lastname, country, username, password, email FROM checked
WHERE len(null_columns) = 0 AND NOT duplicate_in_batch AND NOT exists_in_target
"""

USER_INGEST_QUARANTINE_SQL = CHECKED_USERS_CTE + """
SELECT response_id, firstname, lastname, country, username, password, email, false AS parse_error,
       null_columns, duplicate_in_batch, exists_in_target
FROM checked WHERE len(null_columns) > 0 OR duplicate_in_batch OR exists_in_target
UNION ALL
SELECT response_id, NULL, NULL, NULL, NULL, NULL, NULL, true, CAST([] AS VARCHAR[]), false, false
FROM dist WHERE response_id NOT IN (SELECT response_id FROM parsed)
"""

STAGE_USERS_CSV_SQL = CHECKED_USERS_CTE + "SELECT firstname, lastname, country, username, password, email FROM flat"

EMAIL_CASE_COLLISIONS_SQL = CHECKED_USERS_CTE + """
SELECT f.response_id, f.email, s.email AS stored_email
FROM flat f JOIN (SELECT DISTINCT email FROM stored_users) s ON lower(f.email) = lower(s.email)
WHERE f.email <> s.email
"""

COUNTRY_SPELLINGS_SQL = CHECKED_USERS_CTE + """
SELECT lower(trim(country)) AS country_key, country AS spelling, CAST(count(*) AS BIGINT) AS users
FROM (SELECT country FROM stored_users UNION ALL SELECT country FROM flat)
GROUP BY 1, 2
"""

UNIFY_USER_COUNTRIES_SQL = CHECKED_USERS_CTE + """,
users AS (
  SELECT firstname, lastname, country, username, password, email FROM stored_users
  UNION ALL
  SELECT firstname, lastname, country, username, password, email FROM checked
  WHERE len(null_columns) = 0 AND NOT duplicate_in_batch AND NOT exists_in_target)
SELECT firstname, lastname, COALESCE(a.country, u.country) AS country, username, password, email
FROM users u LEFT JOIN (SELECT DISTINCT spelling, country FROM country_aliases) a ON u.country = a.spelling
"""

UPSERT_USERS_SQL = CHECKED_USERS_CTE + """, usable AS (
  SELECT firstname, lastname, country, username, password, email, requested_at, response_id
  FROM checked JOIN (SELECT DISTINCT response_id, requested_at FROM user_payloads) USING (response_id) WHERE len(null_columns) = 0)
SELECT firstname, lastname, country, username, password, email FROM (
  SELECT * FROM usable UNION ALL SELECT firstname, lastname, country, username, password, email, NULL, NULL FROM stored_users)
QUALIFY row_number() OVER (PARTITION BY email ORDER BY requested_at DESC NULLS LAST, response_id DESC NULLS LAST) = 1
"""
