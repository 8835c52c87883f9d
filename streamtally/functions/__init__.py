"""Column expressions shared by the operators."""

from streamtally.functions.text import (
    decode_utf8,
    split_fields,
    strip_control,
    word_tokens,
    is_int_literal,
)

__all__ = ["decode_utf8", "split_fields", "strip_control", "word_tokens", "is_int_literal"]
