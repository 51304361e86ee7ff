"""Column expressions shared by the jobs; all are built-in Spark SQL, no Python UDFs."""

from sluice.functions.text import (
    first_code_unit_bucket,
    han_bigrams,
    han_runs,
    int_percent,
    split_fields,
    trim_control,
    utf16_length,
    word_terms,
)

__all__ = [
    "first_code_unit_bucket",
    "han_bigrams",
    "han_runs",
    "int_percent",
    "split_fields",
    "trim_control",
    "utf16_length",
    "word_terms",
]
