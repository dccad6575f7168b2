"""Column functions: text splitting and trimming, number parsing and IPv4 folding.

All are compositions of built-in Spark expressions, so they run inside the
JVM and need no Python worker.
"""

from adlens.functions.ip import ipv4_to_long, is_dotted_quad
from adlens.functions.text import (
    field_at,
    int32_or_fail,
    int32_or_null,
    is_int32_text,
    split_tokens,
    token_count,
    trim_control,
)

__all__ = [
    "field_at",
    "int32_or_fail",
    "int32_or_null",
    "ipv4_to_long",
    "is_dotted_quad",
    "is_int32_text",
    "split_tokens",
    "token_count",
    "trim_control",
]
