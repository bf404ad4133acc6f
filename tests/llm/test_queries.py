"""Test the queries against their reference SQL and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import run_sql
from tests.support import to_arrow_table, assert_same_rows
from wickline.llm import queries, queries_sql
from wickline.sources.datasets import table_path

QUERIES_WITH_SQL = [
    "warc_round_trip",
    "embedding_duplicates",
    "near_duplicates",
    "benchmark_leaks",
]
OTHER_QUERIES = (
    "source_mix page_languages personal_data token_counts document_quality url_verdicts"
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    expected = run_sql(data_dir, getattr(queries_sql, name.upper()))
    result = getattr(queries, name)(spark, data_dir)
    assert result.columns == list(expected[0])
    assert_same_rows(result, expected)


def test_empty_tables_produce_empty_results(spark, tmp_path):
    for name, schema in queries.SCHEMAS.items():
        pq.write_table(to_arrow_table([], schema), table_path(tmp_path, name))
    jobs = [
        corpus_pipeline.run,
        *(getattr(queries, name) for name in QUERIES_WITH_SQL + OTHER_QUERIES.split()),
    ]
    with ThreadPoolExecutor(6) as pool:
        results = list(pool.map(lambda job: job(spark, str(tmp_path)).collect(), jobs))
    assert results == [[]] * len(jobs)
