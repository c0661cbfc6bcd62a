"""JSON payloads of the user API: parse bodies, pick records, flatten to user columns.

A body is parsed once as a JSON object of variant values; the record fields are
then picked from its ``results`` array. An element that is no object gives a
record of nulls. Bodies that
are null, truncated or not a JSON object are flagged, never fatal, unless the
caller asks for ``on_error="fail"``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Output column -> JSON path inside one element of ``results``.
USER_PATHS = {
    "firstname": ("name", "first"),
    "lastname": ("name", "last"),
    "country": ("location", "country"),
    "username": ("login", "username"),
    "password": ("login", "password"),
    "email": ("email",),
}

# Only the fields read are declared, so nothing else of a record is materialised.
RECORD_SCHEMA = (
    "struct<name: struct<first: string, last: string>, "
    "location: struct<country: string>, "
    "login: struct<username: string, password: string>, "
    "email: string>"
)

# The body is read as the only element of an array, so text behind the object makes the whole unreadable.
_ALONE = "array<map<string,variant>>"


def parse_payloads(df: DataFrame, body: str = "body", on_error: str = "set_aside") -> DataFrame:
    """Add ``is_json``, ``result_count`` and ``records`` parsed from the JSON column ``body``.

    ``is_json`` is true when the body is a JSON object. ``result_count`` is the
    length of its top-level ``results`` array, null when that is missing or not
    an array. ``records`` is that array with the user fields, null likewise.
    With ``on_error="fail"`` an unparseable body raises instead; the error
    names the column only, never the payload.
    """
    if on_error not in ("set_aside", "fail"):
        raise ValueError("on_error must be 'set_aside' or 'fail'")
    alone = F.from_json(F.concat(F.lit("["), F.col(body), F.lit("]")), _ALONE, {"allowSingleQuotes": "false"})
    staged = df.withColumn("_top", alone)
    top = F.get("_top", 0)
    results = F.try_variant_get(F.try_element_at(top, F.lit("results")), "$", "array<variant>")
    is_object = F.coalesce((F.size("_top") == 1) & top.isNotNull(), F.lit(False))
    is_json = is_object
    if on_error == "fail":
        is_json = F.when(is_json, F.lit(True)).otherwise(
            F.raise_error(F.lit(f"column {body} holds a value that is not a JSON object"))
        )
    parsed = F.struct(
        is_json.alias("is_json"),
        F.when(is_object & results.isNotNull(), F.size(results)).alias("result_count"),
        F.when(is_object, F.transform(results, lambda r: F.try_variant_get(r, "$", RECORD_SCHEMA))).alias("records"),
    )
    # The body is parsed once in its own projection, and the results feed a
    # one-row generator: a later filter on them (such as keeping JSON bodies
    # only) stays above the generator instead of being pushed down next to
    # the scan, where it would parse every body a second time.
    return staged.select(*df.columns, F.inline(F.array(parsed)))


def first_record(records: str | Column = "records") -> Column:
    """Element 0 of the records array; null when the array is empty or missing."""
    arr = F.col(records) if isinstance(records, str) else records
    return F.get(arr, 0)


def flatten_record(record: Column) -> list[Column]:
    """The six user columns of one record, null when any step of a path is missing."""
    out = []
    for name, path in USER_PATHS.items():
        value = record
        for step in path:
            value = value.getField(step)
        out.append(value.alias(name))
    return out


def records(df: DataFrame, array_col: str = "records", take: str = "first", name: str = "record") -> DataFrame:
    """Records of an array column: the first one per row (null when empty), or all with their ``position``."""
    others = [c for c in df.columns if c != array_col]
    if take == "first":
        return df.select(*others, first_record(array_col).alias(name))
    if take == "all":
        return df.select(*others, F.posexplode(array_col).alias("position", name))
    raise ValueError("take must be 'first' or 'all'")


def flatten(df: DataFrame, paths: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    """Pick nested fields by dotted path as flat columns: ``{"firstname": "name.first", ...}``.

    A missing or null step of a path gives null. ``keep`` columns come first.
    """
    picked = []
    for name, path in paths.items():
        value = F.col(path.split(".")[0])
        for step in path.split(".")[1:]:
            value = value.getField(step)
        picked.append(value.alias(name))
    return df.select(*(keep or []), *picked)


def payload_records(df: DataFrame, keep: list[str], records: str = "records") -> DataFrame:
    """One row per element of the records array with its 0-based ``position``."""
    exploded = df.select(*keep, F.posexplode(records).alias("position", "_record"))
    return exploded.select(
        *keep, F.col("position").cast("int").alias("position"), *flatten_record(F.col("_record"))
    )
