"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A word: a run of characters other than space and the controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def stratum(column: str = "source") -> Column:
    """A group key that is never null: ``=name``, or the empty text for a null name."""
    return F.coalesce(F.concat(F.lit("="), F.col(column)), F.lit(""))


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's content; identical rows share it and get the same decision."""
    return F.xxhash64(*[F.struct(F.col(c).isNull(), F.col(c)) for c in columns])


def words(text: str = "text") -> Column:
    """The words of a text, with A-Z in lower case; null and blank texts have none."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(lower, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def whole_row(docs: DataFrame, *without: str) -> Column:
    """All columns but those named, as one column ``row`` that no other name can clash with."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in without]).alias("row")


def row_and(df: DataFrame, rest: str) -> T.StructType:
    """The schema of the column ``row`` of ``df`` and the columns declared in ``rest``."""
    return T.StructType([df.schema["row"], *T.StructType.fromDDL(rest)])


def let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no group is cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        start = int(np.searchsorted(keys, keys[-1], "left"))
        if start or (held and held[-1].column(key)[-1].as_py() != keys[-1]):
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held = []
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)
