"""Column expressions shared by the operators (all Spark built-ins)."""

from touchpoint.functions.columns import (
    clean_tag,
    exact_ratio,
    is_paid,
    lag_micros,
    page_path,
)

__all__ = ["clean_tag", "exact_ratio", "is_paid", "lag_micros", "page_path"]
