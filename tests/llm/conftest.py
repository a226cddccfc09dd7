"""Fixtures for the corpus operators."""

import duckdb
import pytest


@pytest.fixture(scope="session")
def corpus_sql(input_dir):
    """Provide a function that runs a DuckDB query on the corpus tables and returns the rows as dicts."""
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "pages"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{input_dir}/{name}.parquet'")
    return lambda query: connection.sql(query).to_arrow_table().to_pylist()
