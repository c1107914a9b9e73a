"""Column expressions shared by the readers and models."""

from landfall.functions.hashing import row_hash, scd_id
from landfall.functions.text import (
    NULL_TOKENS,
    normalize_name,
    normalize_name_col,
    null_if_token,
    split_doc_id,
)
from landfall.functions.timestamps import parse_ts_auto, parse_ts_format, parse_ts_strict

__all__ = [
    "NULL_TOKENS",
    "normalize_name",
    "normalize_name_col",
    "null_if_token",
    "parse_ts_auto",
    "parse_ts_format",
    "parse_ts_strict",
    "row_hash",
    "scd_id",
    "split_doc_id",
]
