"""Readers and writers: edge lists, saved graphs (CSV, Parquet), GraphML, graph store."""
