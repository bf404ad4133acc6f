"""Numeric validation and cleaning. Spark orders NaN above infinity, so NaN passes ``x > 0``."""

from __future__ import annotations

from pyspark.sql import Column

from wickline.functions.sql_text import column_expr


def is_finite(name: str) -> Column:
    """Return true unless the value is NaN or infinite; null for null input."""
    return column_expr(name, "abs({x}) < double('inf')")


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return column_expr(name, "IF(abs({x}) < double('inf'), {x}, NULL)")


def nan_to_null(name: str) -> Column:
    """Replace NaN with null, preserving infinite values."""
    return column_expr(name, "IF(isnan({x}), NULL, {x})")


def is_price(name: str) -> Column:
    """Return true if the value is finite and positive; false for null input."""
    return column_expr(name, "{x} IS NOT NULL AND {x} > 0 AND {x} < double('inf')")


def is_valid_amount(name: str) -> Column:
    """Return true if the value is finite and non-negative; false for null input."""
    return column_expr(name, "{x} IS NOT NULL AND {x} >= 0 AND {x} < double('inf')")


def truncate_to_long(name: str) -> Column:
    """Truncate toward zero to a 64-bit integer; return null if non-finite or out of range."""
    return column_expr(
        name, "IF({x} >= -pow(2, 63) AND {x} < pow(2, 63), bigint({x}), NULL)"
    )
