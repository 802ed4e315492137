"""Analytics on a typed disease / drug graph, built on Spark DataFrames.

``typedgraph.model.Graph`` pairs a vertex and an edge DataFrame; the
``operators`` work on graphs and frames, ``sources`` read and write the file
and store formats, ``plans`` run whole jobs over a folder of tables, and
``streaming`` keeps results current as edge-list files land.
"""

from typedgraph.model import Graph

__all__ = ["Graph"]
