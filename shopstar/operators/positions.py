"""Dense positions over a global sort order, without a single-partition window.

The frame is range-partitioned and sorted, then ``monotonically_increasing_id`` gives
each row its partition index and its place inside the partition. The sorted frame is
checkpointed to the shared checkpoint folder so that ids and partition counts come
from one materialisation (range boundaries are sampled, and a recomputation after
executor loss could otherwise move rows between partitions). Per-partition counts are
a table with one row per partition; their running sum gives each partition's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstar.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position", start: int = 0) -> DataFrame:
    """Add ``name``: ``start`` plus the zero-based position of the row in ``order``.

    Equal rows under ``order`` get distinct positions in an unspecified order.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), 33)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: this window is bounded by the partition count, not the data.
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_rows").over(running), F.lit(0)))
    offsets = offsets.drop("_rows")
    joined = ordered.join(F.broadcast(offsets), part == F.col("_part"), "inner")
    position = F.lit(start) + F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    return joined.withColumn(name, position.cast("bigint")).drop("_mid", "_part", "_offset")
