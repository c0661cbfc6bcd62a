"""Column expressions; each returns a Column and stays inside whole-stage codegen."""

from tessera.functions.cleaning import (
    cast_columns,
    clean_answers,
    clean_questions,
    date_from_text,
    drop_store_id,
    int_from_text,
    null_sentinel,
)
from tessera.functions.dates import weekday_index, weekday_name
from tessera.functions.payloads import (
    first_record,
    flatten,
    flatten_record,
    parse_payloads,
    payload_records,
    records,
)

__all__ = [
    "cast_columns",
    "clean_answers",
    "clean_questions",
    "date_from_text",
    "drop_store_id",
    "first_record",
    "flatten",
    "flatten_record",
    "int_from_text",
    "null_sentinel",
    "parse_payloads",
    "payload_records",
    "records",
    "weekday_index",
    "weekday_name",
]
