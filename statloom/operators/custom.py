"""User-supplied functions as table operators.

* ``expand_rows``: a function from one record to zero or more output rows (a table
  function), run batch-wise with ``mapInPandas`` so records travel to Python in Arrow
  batches.
* ``reduce_groups``: a combine function from some rows of a key to one row, like a MapReduce
  combiner, and a finish function for the fully combined row. Rows are combined inside every
  Arrow batch before the shuffle, then in slices, then per key, so no call ever sees more
  than a batch or the slices' results, however hot the key is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def expand_rows(
    df: DataFrame,
    fn: Callable[[dict], Iterable[Sequence]],
    schema: T.StructType | str,
) -> DataFrame:
    """Apply ``fn(record) -> iterable of rows`` to every record; rows follow ``schema``."""
    out_schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    names = out_schema.fieldNames()

    def run(batches):
        for pdf in batches:
            rows = [tuple(r) for rec in pdf.to_dict("records") for r in fn(rec)]
            yield pd.DataFrame.from_records(rows, columns=names)

    return df.mapInPandas(run, out_schema)


# Combined batches of one key meet in this many slices before the last step.
SLICES = 256


def reduce_groups(
    df: DataFrame,
    keys: Sequence[str],
    combine: Callable[[tuple, pd.DataFrame], dict],
    finish: Callable[[tuple, dict], dict | None] | None = None,
) -> DataFrame:
    """Reduce the rows of each key to at most one row.

    ``combine(key, values)`` turns any number of rows (a pandas DataFrame with the non-key
    columns) into one, a dict of those columns. It is applied to its own results again, in
    any grouping, at every size of input; a reducer that needs all values at once, such as a
    median, does not fit. ``finish(key, row)`` may change the last row or return None to drop
    the key. NULL is a key like any other.
    """
    keys = list(keys)
    columns, schema = df.columns, df.schema
    values = [c for c in columns if c not in keys]

    def combined(pdf: pd.DataFrame) -> list[dict]:
        key = tuple(None if pd.isna(k) else k for k in pdf[keys].iloc[0])
        return [dict(zip(keys, key, strict=True)) | combine(key, pdf[values].reset_index(drop=True))]

    def batches(parts):
        for pdf in parts:
            rows = [r for _, own in pdf.groupby(keys, dropna=False, sort=False) for r in combined(own)]
            yield pd.DataFrame(rows, columns=columns)

    def last(pdf: pd.DataFrame) -> pd.DataFrame:
        row = combined(pdf)[0]
        if finish:
            key = tuple(row[k] for k in keys)
            done = finish(key, {c: row[c] for c in values})
            return pd.DataFrame([] if done is None else [dict(zip(keys, key, strict=True)) | done], columns=columns)
        return pd.DataFrame([row], columns=columns)

    local = df.mapInPandas(batches, schema).withColumn("_slice", F.spark_partition_id() % SLICES)
    sliced = local.groupBy(*keys, "_slice").applyInPandas(lambda pdf: pd.DataFrame(combined(pdf), columns=columns), schema)
    return sliced.groupBy(*keys).applyInPandas(last, schema)
