"""Cleaning of raw post tables: missing-value markers, loose integers and dates.

Casts never fail: text that is not a value of the target type becomes null,
with ANSI mode left on for everything else.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MISSING_MARKER = "NA"
STORE_ID = "_id"

# Optionally signed run of digits, the only text read as an integer. "$" would also match before a last newline.
_WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
# A calendar date at the start of the text, followed by the end, a 'T' or a space.
_DATE_PREFIX = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]|\z)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_sentinel(df: DataFrame, cols: Iterable[str], sentinel: str = MISSING_MARKER) -> DataFrame:
    """Replace the exact text ``sentinel`` with null in the named text columns.

    Only an exact match is replaced (``na``, `` NA`` and empty text stay).
    Named columns that are not strings are left untouched rather than
    compared with text, which would fail under ANSI mode.
    """
    types = dict(df.dtypes)
    targets = [c for c in cols if types.get(c) == "string"]
    return df.withColumns({c: F.nullif(F.col(c), F.lit(sentinel)) for c in targets})


def int_from_text(c: str | Column, kind: str = "int") -> Column:
    """Text as an integer of type ``kind`` after trimming outer spaces; null when not a whole number in range."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(_WHOLE_NUMBER), trimmed.try_cast(kind))


def date_from_text(c: str | Column) -> Column:
    """The calendar date written at the start of the text.

    The written day is kept as is: an offset such as ``-08:00`` or the session
    time zone never shifts it, because the text is never read as a timestamp.
    Impossible dates, other layouts, empty text and ``NA`` give null.
    """
    day = F.regexp_extract(_col(c), _DATE_PREFIX, 1)
    return F.try_to_date(day, "yyyy-MM-dd")


_CASTS = {"int": int_from_text, "date": date_from_text}


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast text columns to ``int`` or ``date`` with the never-failing rules above."""
    unknown = set(types.values()) - set(_CASTS)
    if unknown:
        raise ValueError(f"unsupported target types: {sorted(unknown)}")
    return df.withColumns({c: _CASTS[t](c) for c, t in types.items()})


def drop_store_id(df: DataFrame) -> DataFrame:
    """Drop the document store's row id when present."""
    return df.drop(STORE_ID)


def clean_questions(df: DataFrame) -> DataFrame:
    """Typed questions: owner as int, both dates as dates; other columns unchanged."""
    df = null_sentinel(drop_store_id(df), ["OwnerUserId"])
    df = cast_columns(df, {"OwnerUserId": "int", "CreationDate": "date", "ClosedDate": "date"})
    return df.select("Id", "OwnerUserId", "CreationDate", "ClosedDate", "Score", "Title", "Body")


def clean_answers(df: DataFrame) -> DataFrame:
    """Typed answers: owner as int, creation date as date; other columns unchanged."""
    df = null_sentinel(drop_store_id(df), ["OwnerUserId"])
    df = cast_columns(df, {"OwnerUserId": "int", "CreationDate": "date"})
    return df.select("Id", "OwnerUserId", "CreationDate", "ParentId", "Score", "Body")
