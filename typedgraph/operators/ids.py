"""Id assignment: dense positions in a sort order, and stable hash ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from typedgraph.functions.columns import hash_vertex_id
from typedgraph.storage import checkpoint_root


def dense_index(df: DataFrame, order_by: list[str], id_col: str = "id") -> DataFrame:
    """Add ``id_col`` = 0-based position of each row in ``order_by`` order.

    Rows are range-partitioned on the sort keys and checkpointed, which fixes
    the content of every partition.  Each task then only needs the row count
    of the partitions before it: a table of one row per partition, whose size
    is bounded by the partition count, is broadcast to compute the offsets.
    No step puts all rows in one partition.
    """
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by).checkpoint(eager=True)
    positioned = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    )
    counts = positioned.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the unpartitioned window runs over that table only.
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).select("_pid", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    out = positioned.join(F.broadcast(offsets), "_pid").withColumn(id_col, F.col("_offset") + F.col("_pos"))
    cols = [id_col] + [c for c in df.columns if c != id_col]
    return out.select(*cols)


#: Equal rows that are numbered as one and written out together.
REPEATS_PER_RUN = 10_000


def dense_index_of_bag(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Add ``id_col`` = 0-based position of each row in the order of all columns; rows may repeat any number of times.

    Equal rows are counted, and each count is cut into runs of bounded length.
    The runs are sorted and numbered by running totals, then written out
    again.  So a row that makes up much of the table spreads over many tasks,
    and a task that runs again gives the same ids.
    """
    checkpoint_root(df.sparkSession)
    columns = df.columns
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    runs = counted.withColumn("_from", F.explode(F.expr(f"sequence(0L, _n - 1, {REPEATS_PER_RUN}L)")))
    runs = runs.select(*columns, "_from", F.least(F.lit(REPEATS_PER_RUN), F.col("_n") - F.col("_from")).alias("_size"))
    keys = [*columns, "_from"]
    ranged = runs.repartitionByRange(*keys).sortWithinPartitions(*keys).checkpoint(eager=True)
    placed = ranged.withColumn("_pid", F.spark_partition_id())
    # One row per partition: the unpartitioned window runs over that table only.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_pid").agg(F.sum("_size").alias("_size"))
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_pid").orderBy(*keys).rowsBetween(Window.unboundedPreceding, 0)
    ends = placed.withColumn("_end", F.sum("_size").over(within)).join(F.broadcast(offsets), "_pid")
    ids = F.expr("sequence(_offset + _end - _size, _offset + _end - 1)")
    return ends.select(F.explode(ids).alias(id_col), *columns)


def with_hash_ids(vertices: DataFrame, id_col: str = "id") -> DataFrame:
    """One row per distinct ``(type, code)`` with its md5-based id.

    Grouping by the id both removes repeated vertices and detects two
    different vertices sharing an id; such a collision fails the job when
    the rows are computed, instead of returning rows.
    """
    grouped = (
        vertices.select(hash_vertex_id("type", "code").alias(id_col), F.struct("type", "code").alias("_v"))
        .groupBy(id_col)
        .agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    )
    checked = F.when(F.col("_lo") == F.col("_hi"), F.col(id_col)).otherwise(
        F.raise_error(
            F.concat(
                F.lit("vertex id collision on "),
                F.col(id_col).cast("string"),
                F.lit(": "),
                F.col("_lo.type"),
                F.lit(":"),
                F.col("_lo.code"),
                F.lit(" and "),
                F.col("_hi.type"),
                F.lit(":"),
                F.col("_hi.code"),
            )
        )
    )
    return grouped.select(checked.alias(id_col), F.col("_lo.type").alias("type"), F.col("_lo.code").alias("code"))
