"""Column expressions shared by the jobs: tokenizers, key hashes and the Student-t tail.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins, so it runs
inside whole-stage code generation with no Python in the data path.
"""

from statloom.functions.hashing import bucket_threshold, h60, key_bucket
from statloom.functions.text import (
    LETTER,
    TOKEN,
    WHITESPACE,
    letters,
    review_tokens,
    substring_count,
    value_counts,
    whitespace_tokens,
)

__all__ = [
    "LETTER",
    "TOKEN",
    "WHITESPACE",
    "bucket_threshold",
    "h60",
    "key_bucket",
    "letters",
    "review_tokens",
    "substring_count",
    "value_counts",
    "whitespace_tokens",
]
