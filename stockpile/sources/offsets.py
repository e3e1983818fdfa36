"""How far a log has been read, partition by partition.

Every partition of a topic numbers its own records, so progress is one offset for
each: ``{"0": 1200, "1": 350}``. Partition numbers are text, as in JSON. A key's
records lie in one partition, so a job that reads partitions by rising offsets
meets them in order, whichever files hold them and whenever those were written.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Offsets = dict[str, int]
EARLIEST = -2  # as Kafka's sources write it


def _of_partition(offsets: Offsets, otherwise: int) -> Column:
    if not offsets:
        return F.lit(otherwise)
    pairs = [F.lit(value) for partition, offset in offsets.items() for value in (int(partition), offset)]
    return F.coalesce(F.create_map(*pairs)[F.col("log_partition")], F.lit(otherwise))


def records_after(records: DataFrame, seen: Offsets) -> DataFrame:
    """Records beyond the offsets ``seen``; all of a partition that is not among them.

    The first condition is implied by the second. It reaches the scan, which
    then skips files that every partition has left behind.
    """
    if not seen:
        return records
    new_partition = ~F.col("log_partition").isin(*map(int, seen))
    return records.where((F.col("log_offset") > min(seen.values())) | new_partition).where(F.col("log_offset") > _of_partition(seen, -1))


def records_through(records: DataFrame, end: Offsets) -> DataFrame:
    """Records up to and including the offsets ``end``; none of a partition that is not among them."""
    return records.where(F.col("log_offset") <= max(end.values(), default=-1)).where(F.col("log_offset") <= _of_partition(end, -1))


def next_offsets(records: DataFrame, at_most: int | None = None) -> Offsets:
    """Where the records of each partition end, or where the first ``at_most`` offsets from its first record on do.

    Offsets are counted, not records, so the range of a log with gaps holds fewer. One row per partition is collected.
    """
    ends = records.groupBy("log_partition").agg(F.min("log_offset").alias("first"), F.max("log_offset").alias("last")).collect()
    return {str(r.log_partition): r.last if at_most is None else min(r.first + at_most - 1, r.last) for r in ends}


def furthest(one: Offsets, other: Offsets) -> Offsets:
    """The larger offset of each partition."""
    return {p: max(one.get(p, -1), other.get(p, -1)) for p in sorted(one.keys() | other.keys(), key=int)}


def resume_options(topic: str, seen: Offsets, partitions: int) -> dict[str, str]:
    """Options that make a Kafka source start behind ``seen`` instead of reading a whole topic of ``partitions`` again."""
    starts = {str(p): seen[str(p)] + 1 if str(p) in seen else EARLIEST for p in range(partitions)}
    return {"subscribe": topic, "startingOffsets": json.dumps({topic: starts})}
