"""Running a function over the texts of a table in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema


def map_texts(rows: DataFrame, make: Callable[[], Callable], schema: str, text: str = "text", group: int = 0) -> DataFrame:
    """``rows`` with the column ``text`` (null where it is null) replaced by the columns of ``schema``.

    ``make`` is called once per task and returns the function that takes a text
    and gives the values of these columns. With ``group`` the function takes a list of so many
    texts at most, and gives a list. No whole partition is held in memory.
    """
    kept = [f for f in rows.schema.fields if f.name != text]
    added = rows.sparkSession.createDataFrame([], schema).schema
    out = type(added)([*kept, *added.fields])
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = to_arrow_schema(added)
        each = make()
        for batch in batches:
            if group:
                values = (v for i in range(0, batch.num_rows, group) for v in each(batch.column(text).slice(i, group).to_pylist()))
            else:
                values = (each(t.as_py()) for t in batch.column(text))
            found = list(zip(*values)) or [()] * len(types)
            columns = [pa.array(values, field.type) for values, field in zip(found, types)]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *columns], [*names, *types.names])

    return rows.select(*names, text).mapInArrow(run, out)
