"""Column expressions shared by the operators."""

from cohortlens.functions.columns import (
    code_int,
    micros,
    micros_between,
    plain_number,
    seconds_between,
    trimmed,
    whole_number,
)

__all__ = [
    "code_int", "micros", "micros_between", "plain_number", "seconds_between",
    "trimmed", "whole_number",
]
