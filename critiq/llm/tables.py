"""Shared steps of the corpus operators: columns made in Python, joined sets."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from critiq.session import stored


def with_results(
    table: DataFrame,
    column: str,
    results: str,
    start: Callable[[], Callable[[list], Sequence[Sequence]]],
) -> DataFrame:
    """``table`` with columns computed in Python from the values of ``column``.

    ``start`` runs once per task and returns a function that turns a list of
    values into one list per result column. Other columns pass through as Arrow
    data. A result replaces an input column of the same name.
    """
    fields = T._parse_datatype_string(results).fields
    names = {f.name.lower() for f in fields}
    kept = [f for f in table.schema.fields if f.name.lower() not in names]
    types = [_arrow(f.dataType) for f in fields]

    def run(batches):
        work = start()
        for batch in batches:
            made = work(batch.column(column).to_pylist())
            arrays = [batch.column(f.name) for f in kept]
            arrays += [pa.array(values, kind) for values, kind in zip(made, types)]
            yield pa.RecordBatch.from_arrays(arrays, [f.name for f in (*kept, *fields)])

    return table.mapInArrow(run, T.StructType([*kept, *fields]))


def with_places(table: DataFrame) -> DataFrame:
    """Each row as the struct ``row``, with the file it stands in and its ``place`` there.

    These stay the same however a later scan deals files out to tasks, unlike numbers given while reading. A
    table that is not read from files is written to the shared folder first.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in table.columns]).alias("row")
    where = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")]
    try:
        return table.select(row, *where)
    except AnalysisException:
        return stored(table, "rows").select(row, *where)


def _arrow(kind: T.DataType) -> pa.DataType:
    if isinstance(kind, T.ArrayType):
        return pa.list_(_arrow(kind.elementType))
    if isinstance(kind, T.StructType):
        return pa.struct([(f.name, _arrow(f.dataType)) for f in kind.fields])
    plain = {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_()}
    return plain[kind.simpleString()]


def merge_linked(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the sets of ``a[k]`` and ``b[k]`` for every ``k``.

    ``labels[i]`` is the smallest position in the set of ``i``.
    """
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low < high
        if not apart.any():
            return labels
        np.minimum.at(labels, high[apart], low[apart])
        while not np.array_equal(further := labels[labels], labels):
            labels = further
