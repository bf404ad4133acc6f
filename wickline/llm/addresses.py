"""URL parsing expressions. Missing components are returned as empty strings, never null."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    substring_index,
    translate,
)


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def first_match(text: Column, pattern: str) -> Column:
    """Extract the first capture group from the first match of ``pattern``."""
    return coalesce(regexp_extract(text, pattern, 1), lit(""))


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?``, ``#`` or the end."""
    return ascii_lower(first_match(url, "://([^/?#]*)"))


def url_path(url: Column) -> Column:
    """Extract the path, from after the host up to ``?``, ``#`` or the end."""
    return first_match(url, "://[^/?#]*([^?#]*)")


def host_suffix(host: Column, num_labels: int) -> Column:
    """Return the last ``num_labels`` labels of a hostname, excluding user info and port."""
    hostname = substring_index(substring_index(host, "@", -1), ":", 1)
    return substring_index(hostname, ".", -num_labels)
