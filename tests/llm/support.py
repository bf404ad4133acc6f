"""Helpers for building small test corpora and computing connected components by brute force."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import frame
from wickline.llm.queries import SCHEMAS
from wickline.sources.datasets import table_path

# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "id doc doc_key hash words size host path spans term copies weight origin bucket score "
    "fingerprint verdict payload digest kept quality"
).split()


def table(spark, name, rows):
    """Create a DataFrame for a corpus table from tuples, which may omit trailing columns."""
    columns = StructType.fromDDL(SCHEMAS[name]).names
    return frame(spark, [dict(zip(columns, row)) for row in rows], SCHEMAS[name])


def with_conflicting_columns(df):
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def read_table_rows(data_dir, name):
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def run_sql(data_dir, query):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(query)).to_pylist()


class TextGenerator(random.Random):
    """Generate random synthetic text."""

    def words(self, count, letters="abcdefghijklmnop"):
        return [
            "".join(self.choices(letters, k=self.randint(2, 7))) for _ in range(count)
        ]

    def text(self, count, letters="abcdefghijklmnop"):
        return " ".join(self.words(count, letters))

    def edited(self, text, n_edits):
        words = text.split()
        for _ in range(n_edits):
            words[self.randrange(len(words))] = self.text(self.randint(0, 2))
        return " ".join(words)


def compute_expected_components(ids, edges):
    """Return each node's component ID (the lowest reachable ID) and degree."""
    component = {id_: id_ for id_ in ids}
    while unmerged_edges := [(a, b) for a, b in edges if component[a] != component[b]]:
        for a, b in unmerged_edges:
            component[a] = component[b] = min(component[a], component[b])
    degree = Counter(id_ for edge in edges for id_ in edge)
    return {
        id_: {"component_id": component[id_], "n_links": degree[id_]} for id_ in ids
    }
