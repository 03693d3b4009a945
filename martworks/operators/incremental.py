"""Incremental loads: upserts by key, watermark merges and period overwrites.

Each merge is a pure function ``(target, source) -> new contents``; writers that
persist the result live in :mod:`martworks.sources.store`.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.operators.relational import after_watermark, first_per_key, high_watermark


def upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Overwrite target rows whose key is in ``source`` and insert new keys.

    ``source`` must hold one row per key. Keys absent from the source stay.
    """
    if target is None:
        return source
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def upsert_latest(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
                  order: Sequence[tuple[str, str]] = (("updated_at", "desc"),)) -> DataFrame:
    """Keep the first source row per key by ``order`` and upsert it into ``target``.

    There is no recency test: a replayed old batch overwrites newer rows.
    """
    return upsert(target, first_per_key(source, keys, order), keys)


def merge_since(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
                watermark_col: str, inclusive: bool = True,
                order: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Merge the source rows at (``inclusive``) or after the target's greatest ``watermark_col``.

    With no target, or an empty one, the whole source is taken. With ``order``
    the filtered source is first reduced to one row per key.
    """
    mark = None if target is None else high_watermark(target, watermark_col)
    fresh = after_watermark(source, watermark_col, mark, inclusive)
    if order:
        fresh = first_per_key(fresh, keys, order)
    if target is None or mark is None:
        return fresh if target is None else upsert(target, fresh, keys)
    return upsert(target, fresh, keys)


def append_after(target: DataFrame | None, source: DataFrame, column: str) -> DataFrame:
    """Rows of ``source`` strictly after the last ``column`` value stored in ``target``."""
    mark = None if target is None else high_watermark(target, column)
    return after_watermark(source, column, mark, inclusive=False)


def latest_per_key_across_batches(batches: DataFrame, keys: Sequence[str], batch_col: str,
                                  time_col: str = "updated_at", keep: Sequence[str] | None = None) -> DataFrame:
    """Result of merging every batch in ascending ``batch_col`` order, in one pass.

    Applying batches one after another, each deduplicated to its newest
    ``time_col`` per key and upserted, leaves per key the row of its last batch
    with the greatest ``time_col`` there. That is a single grouped selection, so a
    backfill over many batches costs one shuffle instead of one merge per batch.
    ``keep`` names the columns to return besides the keys, by default all.
    """
    return first_per_key(batches, keys, [(batch_col, "desc"), (time_col, "desc")], keep)


def stamp(df: DataFrame, **values) -> DataFrame:
    """Add literal run context columns (run date, period, load time ...)."""
    return df.withColumns({k: (v if hasattr(v, "alias") else F.lit(v)) for k, v in values.items()})
