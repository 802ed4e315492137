"""Estimating jobs stay within their stated error bounds."""

import pytest

from tests.helpers import duck
from typedgraph.plans import ingest, saved


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_code_estimates_within_two_percent(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    got = {r["column_name"]: r["distinct_codes"] for r in ingest.approx_distinct_codes(spark, tables_dir).collect()}
    con = duck(tables_dir)
    for name in ("treats_raw.disease", "treats_raw.drug", "interacts_raw.drug1", "interacts_raw.drug2"):
        table, column = name.split(".")
        exact = con.sql(f"SELECT count(DISTINCT {column}) FROM {table} WHERE {column} <> ''").fetchall()[0][0]
        assert abs(got[name] - exact) <= 0.02 * exact


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_degree_quantiles_within_rank_bound(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    degrees = sorted(r["degree"] for r in saved.vertex_degrees(spark, tables_dir).collect())
    n = len(degrees)
    for r in saved.approx_degree_quantiles(spark, tables_dir).collect():
        if r["q"] == 1.0:
            assert r["degree"] == degrees[-1]
            continue
        # Some occurrence of the value has a rank within 0.001 * n of q * n.
        ranks = [i + 1 for i, d in enumerate(degrees) if d == r["degree"]]
        assert ranks and min(abs(k - r["q"] * n) for k in ranks) <= 0.001 * n + 1
