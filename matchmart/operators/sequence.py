"""Number rows within groups without sending a whole group to one task.

``row_number()`` over ``Window.partitionBy(group)`` sorts every group inside a
single task, so one group holding a third of the data becomes one straggler
task.  Here each group is cut into slices that follow the order, such as the
months of a schedule.  Every slice numbers its own rows, and the number of rows
in the slices before it, from a small table of counts, is added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SLICE = "_slice"
_EARLIER = "_earlier_rows"


def number_within_groups(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], slice_of: Column, name: str
) -> DataFrame:
    """Add ``name``: 1-based position of each row inside its group, by ``order``.

    ``slice_of`` is a number that never falls along ``order`` and, like the
    groups, is never NULL.  ``order`` must make rows unique within a group.  The
    result equals ``row_number()`` over the same window.
    """
    sliced = df.withColumn(_SLICE, slice_of)
    keys = [*groups, _SLICE]
    before = Window.partitionBy(*groups).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sliced.groupBy(*keys).count()
    earlier = sizes.select(*keys, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(_EARLIER))
    numbered = sliced.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return (
        numbered.join(earlier, keys)
        .withColumn(name, (F.col(name) + F.col(_EARLIER)).cast("int"))
        .drop(_SLICE, _EARLIER)
    )
