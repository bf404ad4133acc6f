"""Jobs that run each operator with its production settings on a directory of Parquet tables."""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    regexp_extract,
    sha2,
    size,
    transform,
)

from wickline.llm import privacy, warc
from wickline.llm.decontamination import contamination_report
from wickline.llm.embedding_join import cluster_by_embedding
from wickline.llm.jaccard_join import cluster_by_jaccard
from wickline.llm.language import fit_language_model, identify_languages
from wickline.llm.mixing import assign_cyclic_weights, plan_mix
from wickline.llm.quality import fit_quality_model, score_quality
from wickline.llm.token_counts import with_token_counts
from wickline.llm.url_filter import RULE_SCHEMA, filter_urls
from wickline.sources.datasets import table_path
from wickline.workspace import resolve_output_folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Weights assigned to sources round-robin, and limits on the mix size and per-source repetition.
WEIGHT_CYCLE = (3, 1, 2)
MIX_SETTINGS = {"budget": 1.5, "max_repeats": 2.0}

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
# Hostname keywords that mark a host as a distrust seed: gambling, pornography, drugs and spam.
BLOCKED_HOST_WORDS = (
    "bets",
    "casino",
    "poker",
    "adult",
    "porn",
    "xxx",
    "pills",
    "viagra",
    "spam",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def document_site() -> tuple[Column, Column]:
    """Return ``source`` and ``lang`` as proxies for host and path, since documents have no URL."""
    return col("source"), col("lang")


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write pages to WARC with duplicate payloads as revisits, then read the records back."""
    output_dir = resolve_output_folder(spark, output, "warc").path
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    warc.write_warc(
        read_table(spark, data_dir, "pages"), output_dir, now, min_revisit_bytes=1000
    )

    def extract_page_id(column: str) -> Column:
        return regexp_extract(column, f"^{warc.PAGE_URN}(.*)", 1).try_cast("bigint")

    return warc.read_warc(spark, output_dir).select(
        extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the data mix."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(
        docs, assign_cyclic_weights(docs, WEIGHT_CYCLE), **MIX_SETTINGS
    ).drop("doc_key")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language using a text model trained on the documents."""
    model = fit_language_model(read_table(spark, data_dir, "documents"))
    return identify_languages(read_table(spark, data_dir, "pages"), model)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII counts by kind, a hash of those spans, and all spans to redact."""

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return privacy.with_sensitive_spans(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc.doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in privacy.PATTERNS
        ),
        sha2(serialize_spans(filter_spans(*privacy.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("spans")).alias("spans"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return with_token_counts(read_table(spark, data_dir, "documents"), path).selectExpr(
        "doc_id",
        "bigint(nvl(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {TOKEN_LIMIT} AS over_limit",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label at cosine similarity >= 0.98."""
    return cluster_by_embedding(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated, and by which benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark, width=5, threshold=0.75)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality and flag documents to keep, using a model trained on the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model, *document_site()).drop("doc_key")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict for each page's URL, with its matched rule and scores."""
    rules = spark.createDataFrame(URL_RULES, RULE_SCHEMA)
    return filter_urls(read_table(spark, data_dir, "pages"), rules, BLOCKED_HOST_WORDS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at Jaccard similarity >= 0.75 on five-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_by_jaccard(docs, width=5, threshold=0.75).drop("doc_key")
