"""Helpers for building column expressions from SQL strings.

A SQL expression takes one JVM call to build, whereas Column operators can take dozens. The
overhead matters when expressions are rebuilt for many columns in every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quote_columns(*names: str) -> str:
    """Return the column names as a comma-separated list of quoted SQL identifiers."""
    return ", ".join(f"`{name.replace('`', '``')}`" for name in names)


def column_expr(name: str, template: str) -> Column:
    """Build an expression from a SQL template, replacing ``{x}`` with the column ``name``."""
    return expr(template.format(x=quote_columns(name)))
