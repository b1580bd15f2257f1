"""Dense 1-based arrival numbering without a single-partition sort.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one
task. Here a row's number is the sum of four counts: the rows of earlier days,
those of earlier segments (files) of its day, those of earlier blocks of its
segment, and its rank inside its block of positions. Each is a running count
within the next larger unit, so only one row per day is ever ordered in a
single task, and a very large file is split like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 8192


def _before(counts: DataFrame, within: list[str], order: list[str]) -> DataFrame:
    """Adds ``_before``, the sum of ``_n`` over the earlier rows of the same unit."""
    earlier = Window.partitionBy(*within).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    running = F.sum("_n").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    return counts.withColumn("_before", F.coalesce(running, F.lit(0)))


def dense_sequence(df: DataFrame, segment_cols: list[str], pos_col: str, out: str = "seq") -> DataFrame:
    """Add ``out``: the 1-based rank of each row by (segment_cols..., pos_col).

    (segment_cols, pos_col) must identify a row, as (landed_at, file_name,
    pos) does for a landed feed. The first segment column is a time.
    """
    blocked = df.withColumn("_block", F.floor(F.col(pos_col) / F.lit(BLOCK)).cast("bigint"))
    day = F.to_date(segment_cols[0]).alias("_day")
    blocks = blocked.groupBy(day, *segment_cols, "_block").agg(F.count(F.lit(1)).alias("_n"))
    files = blocks.groupBy("_day", *segment_cols).agg(F.sum("_n").alias("_n"))
    days = files.groupBy("_day").agg(F.sum("_n").alias("_n"))

    def offsets(counts: DataFrame, outer: DataFrame, within: list[str], order: list[str]) -> DataFrame:
        """Rows before each unit, counted from the start of the table."""
        own = _before(counts, within, order)
        same = [own[c].eqNullSafe(outer[c]) for c in within]
        total = (own["_before"] + outer["_before"]).alias("_before")
        return own.join(outer, same).select(*[own[c] for c in [*within, *order]], total)

    of_files = offsets(files, _before(days, [], ["_day"]), ["_day"], segment_cols)
    of_blocks = offsets(blocks, of_files, ["_day", *segment_cols], ["_block"])
    keys = [*segment_cols, "_block"]
    in_block = F.row_number().over(Window.partitionBy(*keys).orderBy(pos_col))
    ranked = blocked.withColumn("_rank", in_block)
    return ranked.join(of_blocks, [ranked[c].eqNullSafe(of_blocks[c]) for c in keys]).select(
        *[ranked[c] for c in df.columns], (of_blocks["_before"] + ranked["_rank"]).cast("bigint").alias(out)
    )
