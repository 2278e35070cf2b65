"""User-supplied folds of each key's values, tick after tick.

``state = fold(state, value)`` is applied per key in tick order, where ``value``
is the key's values of one tick combined map-side (by default summed), so a hot
key hands the fold one value per tick rather than one per record. The fold is
plain Python and runs over sorted Arrow batches of keys and ticks.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Ship this module's functions to Python workers by value, so executors need no
# installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def running_sum(state: int | None, value: int) -> int:
    """The default fold: add the tick's value to the state."""
    return (state or 0) + int(value)


def fold_per_key(
    rows: DataFrame,
    key: str,
    value_col: str | None = None,
    fold: Callable[[object, object], object] = running_sum,
    state_type: str = "bigint",
    tick_col: str = "tick",
    combine: str = "sum",
    before: DataFrame | None = None,
) -> DataFrame:
    """``(tick, key, state)`` after every tick in which the key has new values.

    ``value_col`` None counts rows (each row is a value of 1). The per-tick values
    are hash-partitioned by key and sorted by (key, tick); one pass over each
    sorted partition folds every key in order, carrying a key's state across
    Arrow batches, so the Python cost is one call per batch, not per key. ``before``
    has the states ``(key, state)`` to go on from; keys without new values are not returned.
    """
    value = F.lit(1) if value_col is None else F.col(value_col)
    per_tick = rows.groupBy(key, tick_col).agg(getattr(F, combine)(value).alias("_v"))
    # A key's earlier state comes before its ticks, as a row without one.
    per_tick = per_tick.select(key, F.col(tick_col).cast("bigint").alias(tick_col), "_v", F.lit(None).cast(state_type).alias("_s"))
    if before is not None:
        earlier = before.select(key, F.lit(None).cast("bigint").alias(tick_col), F.lit(None).alias("_v"), F.col("state").alias("_s"))
        per_tick = per_tick.unionByName(earlier)
    ordered = per_tick.repartition(key).sortWithinPartitions(key, F.col(tick_col).asc_nulls_first())

    schema = T.StructType([
        T.StructField(tick_col, T.LongType()), T.StructField(key, T.StringType()), T.StructField("state", ordered.schema["_s"].dataType)
    ])

    def fold_partition(batches):
        current, state, types = None, None, to_arrow_schema(schema)
        for batch in batches:
            rows = []
            for k, tick, value, earlier in zip(*(batch.column(c).to_pylist() for c in (key, tick_col, "_v", "_s"))):
                if k != current:
                    current, state = k, None
                if tick is None:
                    state = earlier
                    continue
                state = fold(state, value)
                rows.append({tick_col: tick, key: k, "state": state})
            yield pa.RecordBatch.from_pylist(rows, types)

    return ordered.mapInArrow(fold_partition, schema)
