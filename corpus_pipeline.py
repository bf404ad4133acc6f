"""Build a training mix from raw documents: filter, deduplicate, decontaminate, sanitise and mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the Parquet
tables ``documents``, ``labels`` and ``benchmark``. Every stage preserves its input columns,
including extra ones, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wickline.llm.decontamination import decontaminate
from wickline.llm.jaccard_join import drop_near_duplicates
from wickline.llm.mixing import assign_cyclic_weights, mix_sources
from wickline.llm.privacy import sanitise
from wickline.llm.quality import drop_low_quality, fit_quality_model
from wickline.llm.queries import MIX_SETTINGS, WEIGHT_CYCLE, document_site, read_table
from wickline.workspace import allocate_scratch_folder, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects, including those with null text or no words."""
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, model, *document_site())


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping a single row with the lowest ID in each cluster."""
    return drop_near_duplicates(docs, width=5, threshold=0.75)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item. Null texts and clean duplicate rows are kept."""
    return decontaminate(
        docs, read_table(spark, sf_dir, "benchmark"), width=5, threshold=0.75
    )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and terms that disclose it, then recompute ``n_chars``. No rows are dropped."""
    return sanitise(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to meet each source's target. ``copy`` numbers a document's copies.

    Texts with no words are dropped, duplicate rows count once, and null is its own source.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, WEIGHT_CYCLE), **MIX_SETTINGS)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each stage's output is written as Parquet and read back.

    Once a stage's output is written, its scratch tables and the previous stage's output are
    deleted, so the shared folder holds the output of at most two stages.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = allocate_scratch_folder(spark)
    previous_output = None
    for name, stage in STAGES:
        with scratch_scope():
            docs = (output_dir / name).store(stage(spark, docs, sf_dir))
        if previous_output is not None:
            previous_output.remove()
        previous_output = output_dir / name
    return docs
