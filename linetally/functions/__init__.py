"""Column expressions shared by the operators (pure functions of Columns)."""

from linetally.functions.text import (
    WORD_SEPARATORS,
    code_points,
    java_hash_shard,
    parse_int32,
    recency_key,
    rename_literal,
    rename_wildcard,
    split_fields,
    split_words,
    utc_date,
)

__all__ = [
    "WORD_SEPARATORS",
    "code_points",
    "java_hash_shard",
    "parse_int32",
    "recency_key",
    "rename_literal",
    "rename_wildcard",
    "split_fields",
    "split_words",
    "utc_date",
]
