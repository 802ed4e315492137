"""Helpers shared by the tests: DuckDB views over a tables folder, row comparison."""

import duckdb

TABLES = ["treats_raw", "interacts_raw", "graph_vertices", "graph_edges", "vertex_updates", "edge_updates", "seed_list", "landed_lines"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _plain(v):
    if isinstance(v, list):
        return tuple(v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows(df) -> list[tuple]:
    return sorted((tuple(_plain(x) for x in r) for r in df.collect()), key=_order)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_plain(x) for x in r) for r in con.sql(sql).fetchall()), key=_order)


def _order(r):
    return tuple((x is None, str(x)) for x in r)
