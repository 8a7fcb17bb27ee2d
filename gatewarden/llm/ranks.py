"""Numbering the rows of a large table in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewarden.llm.tables import stored


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """Add `rank`: 1, 2, 3 and so on in the given order.

    Ranges of rows are sorted in separate tasks; only their sizes go to the driver.
    """
    place = F.monotonically_increasing_id()  # the partition, then the row within it
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", place))
    part, within = F.shiftright("_place", 33), F.col("_place").bitwiseAND((1 << 33) - 1)
    before, starts = 0, [(-1, 0)]
    for number, size in sorted(placed.groupBy(part).count().collect()):
        starts.append((number, before))
        before += size
    starts = rows.sparkSession.createDataFrame(starts, "_part long, _before long")
    numbered = placed.join(F.broadcast(starts), part == F.col("_part"))
    return numbered.withColumn("rank", F.col("_before") + within + 1).drop("_place", "_part", "_before")
