"""Column expressions shared by the operators."""

from masterymap.functions.numbers import truncate_to_int, truncate_path
from masterymap.functions.paths import leaf_point, level_point
from masterymap.functions.text import (
    compose_key,
    decimal_text_to_double,
    double_text,
    int_text,
    long_text,
)

__all__ = [
    "compose_key",
    "decimal_text_to_double",
    "double_text",
    "int_text",
    "leaf_point",
    "level_point",
    "long_text",
    "truncate_path",
    "truncate_to_int",
]
