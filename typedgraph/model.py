"""The typed property graph: a pair of DataFrames.

``vertices``: one row per vertex, ``id bigint, type string, code string``;
type is 'Disease', 'Drug', or null for a vertex known only as an edge end.

``edges``: a bag, ``src bigint, dst bigint, attr int``; parallel edges and
self-loops are kept, and direction is meaningful.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Graph:
    vertices: DataFrame
    edges: DataFrame

    def of_type(self, vtype: str) -> DataFrame:
        """``id, code`` of the vertices whose type equals ``vtype`` exactly."""
        from pyspark.sql import functions as F

        return self.vertices.where(F.col("type") == F.lit(vtype)).select("id", "code")
