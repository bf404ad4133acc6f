"""JSON parsing and serialization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    expr,
    from_json,
    inline,
    lit,
    regexp_replace,
    struct,
    to_json,
    when,
    xxhash64,
)

# Nonstandard infinity tokens to reject. Spark's parser accepts them, quoted or unquoted.
NONSTANDARD_INFINITY_TOKENS = ("INF", "+INF", "-INF", "+Infinity")
_JSON_STRING_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"'


def with_json_fields(df: DataFrame, json_col: Column, schema: str) -> DataFrame:
    """Parse the JSON object in ``json_col`` and add a column for each field of ``schema``.

    A type mismatch nulls only the affected field. If the input is not exactly one JSON object,
    every field is null. NaN, Infinity and -Infinity are accepted as JSON numbers.
    """
    # from_json ignores anything after the first value. Wrapping the input in an array that ends
    # with a sentinel detects trailing content. The sentinel is the input's own hash, so the input
    # cannot forge it.
    sentinel = xxhash64(json_col)
    suffix = concat(lit(',{"_seal":'), sentinel.cast("string"), lit("}]}"))
    items = from_json(
        concat(lit('{"_items":['), json_col, suffix),
        f"_items array<struct<{schema}, _seal bigint>>",
        {"allowSingleQuotes": "false"},
    )
    has_inf_token = json_col.contains("INF") | json_col.contains("+Inf")
    has_unquoted_inf = has_inf_token & regexp_replace(
        json_col, _JSON_STRING_PATTERN, ""
    ).rlike(r"INF|\+Inf")
    # The generator blocks predicate pushdown, so filters cannot cause the JSON to be parsed twice.
    parsed_df = df.withColumn("_seal", when(~has_unquoted_inf, sentinel)).select(
        "*", inline(array(items))
    )
    is_single_value = "size(_items) = 2 AND get(_items, 1)._seal = _seal"
    validated_df = parsed_df.withColumn(
        "_content", expr(f"IF({is_single_value}, _items[0], NULL)")
    )
    return validated_df.selectExpr(
        "* EXCEPT (_content, _items, _seal)", "_content.*"
    ).drop("_seal")


def to_json_bytes(*fields: str) -> Column:
    """Serialize ``fields`` as a UTF-8 JSON object, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"}).cast("binary")
