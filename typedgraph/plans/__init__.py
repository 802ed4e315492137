"""Jobs over a folder of graph tables, each returning a DataFrame."""
