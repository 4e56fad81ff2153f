"""Column expressions shared by the jobs."""

from lakeshore.functions.columns import (
    double_text, join_fields, ratio, split_list, to_bigint, to_int, whole_number,
)

__all__ = [
    "double_text", "join_fields", "ratio",
    "split_list", "to_bigint", "to_int",
    "whole_number",
]
