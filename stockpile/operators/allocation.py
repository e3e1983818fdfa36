"""Sharing out supplies among demands in a fixed order.

If the demands of a group are laid end to end, and its supplies as well, a
demand is served by the supplies that it overlaps. So serving one after the
other, each in full before the next, is two running totals and a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpile.functions.sizing import broadcast_if_small
from stockpile.session import checkpointed


def with_stretch(rows: DataFrame, group: str, order: list[Column], units: str, name: str) -> DataFrame:
    """Add ``<name>_from`` and ``<name>_to``: where a row's units begin and end among those of its group.

    Rows are sorted across the cluster, and a total is that within the partition plus those of earlier partitions, so
    no group has to fit in one task. ``order`` must leave no ties.
    """
    placed = checkpointed(rows.orderBy(group, *order).withColumn("part", F.spark_partition_id()))
    here = Window.partitionBy(group, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(group, "part").agg(F.sum(units).alias("total"))
    parts = parts.select(group, "part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    ends = placed.withColumn(f"{name}_to", F.sum(units).over(here)).join(broadcast_if_small(parts), [group, "part"])
    ends = ends.withColumn(f"{name}_to", F.col(f"{name}_to") + F.col("before"))
    return ends.withColumn(f"{name}_from", F.col(f"{name}_to") - F.col(units)).drop("part", "before")


def allocate(demands: DataFrame, supplies: DataFrame, group: str) -> DataFrame:
    """The ``units`` that each supply gives to each demand of its group, both as ``with_stretch`` placed them.

    ``demands`` have the columns ``demand_from`` and ``demand_to``, ``supplies`` have ``supply_from`` and ``supply_to``.
    """
    overlap = F.least("demand_to", "supply_to") - F.greatest("demand_from", "supply_from")
    return demands.join(supplies, group).withColumn("units", overlap).where("units > 0").drop("demand_from", "demand_to", "supply_from", "supply_to")
