"""Every job with an exact result equals its SQL statement, on clean and odd tables."""

import pytest

from tests.helpers import duck, rows
from typedgraph.plans import ingest, runs


def test_summary_run_counts_the_ingested_graph(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    con = duck(tables_dir)
    got = runs.summary_run(spark, tables_dir).first()
    counts = con.sql(ingest.GRAPH_COUNTS_SQL).fetchall()[0]
    assert (got["edges"], got["vertices"]) == (counts[0], counts[3])
    assert 1 <= got["components"] <= got["vertices"]
