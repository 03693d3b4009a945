"""Language identification with hyperdimensional profiles of letter trigrams."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.session import ship_package
from martworks.tables import read_table

#: Dimensions of a profile, and letter classes: no letter, a to z, and other letters by code point.
DIMENSIONS, SYMBOLS = 512, 48


@lru_cache(maxsize=1)
def _letter_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Random +1/-1 vectors of pairs of letters, each rotated by its place, and of single letters."""
    letters = np.random.default_rng(7).choice(np.array([-1, 1], dtype=np.int8), (SYMBOLS, DIMENSIONS))
    pairs = np.roll(letters, 2, axis=1)[:, None, :] * np.roll(letters, 1, axis=1)[None, :, :]
    return pairs.reshape(-1, DIMENSIONS), letters


@lru_cache(maxsize=1)
def _letter_classes() -> np.ndarray:
    """The class of every code point."""
    classes = np.zeros(0x110000, dtype=np.int32)
    letters = np.array([c for c in range(0x110000) if chr(c).isalpha()])
    classes[letters] = 27 + letters % (SYMBOLS - 27)
    classes[97:123] = np.arange(1, 27)
    return classes


def profile(text: str | None) -> np.ndarray | None:
    """The unit vector of a text's letter trigrams; None without letters."""
    symbols = _letter_classes()[np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype=np.uint32)]
    symbols = np.concatenate([[0], symbols, [0]])
    if not symbols.any():
        return None
    symbols = symbols[np.append(True, (symbols[1:] | symbols[:-1]) > 0)]
    grams, counts = np.unique((symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:], return_counts=True)
    pairs, letters = _letter_vectors()
    bundle = counts.astype(np.float32) @ (pairs[grams // SYMBOLS] * letters[grams % SYMBOLS]).astype(np.float32)
    return bundle / max(float(np.linalg.norm(bundle)), 1e-9)


def _sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of the profiles of each language in this partition, in thousandths."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch.column("text"), batch.column("lang")):
            vector = profile(text.as_py())
            if vector is not None:
                sums.setdefault(lang.as_py(), np.zeros(DIMENSIONS, dtype=np.int64))
                sums[lang.as_py()] += np.rint(vector * 1000).astype(np.int64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.int64()))],
        ["lang", "sums"])


def learn_languages(docs: DataFrame) -> dict[str, list[float]]:
    """A unit prototype per value of ``lang``, bundled from the profiles of its documents.

    Rows without a language or without letters are left out. The result has one vector of
    :data:`DIMENSIONS` numbers per language, whatever the number of documents.
    """
    ship_package(docs.sparkSession)
    sums = (docs.filter("lang is not null").select("text", "lang").mapInArrow(_sum_profiles, "lang string, sums array<long>")
            .select("lang", F.posexplode("sums").alias("at", "v")).groupBy("lang", "at").agg(F.sum("v").alias("v"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "v"))).alias("v")).orderBy("lang").collect())
    vectors = {r["lang"]: np.array([x["v"] for x in r["v"]], dtype=float) for r in sums}
    return {k: (v / max(np.linalg.norm(v), 1e-9)).tolist() for k, v in vectors.items()}


def _predict(prototypes: dict[str, list[float]]) -> Callable:
    names = list(prototypes)
    matrix = np.array([prototypes[n] for n in names], dtype=np.float32).reshape(len(names), DIMENSIONS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text"):
                vector = profile(text.as_py()) if names else None
                cosines = matrix @ vector if vector is not None else None
                found.append(("und", 0.0) if cosines is None else
                             (names[int(cosines.argmax())], min(1.0, max(0.0, float(cosines.max())))))
            keep = [c for c in batch.schema.names]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], [*keep, "lang_pred", "score"])

    return run


def identify_language(docs: DataFrame, prototypes: dict[str, list[float]]) -> DataFrame:
    """Add ``lang_pred``, the language with the nearest prototype, and ``score``, their cosine from 0 to 1.

    A text that is null or has no letter gets ``und`` and 0, as does every text when no
    language was learned. Only ``text`` decides. Columns named ``lang_pred`` or ``score``
    are replaced; all others are kept.
    """
    ship_package(docs.sparkSession)
    rows = docs.drop("lang_pred", "score")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(_predict(prototypes), f"{schema}, lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that takes no part in learning."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def run_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out().alias("held_out"))
    prototypes = learn_languages(docs.filter("not held_out"))
    found = identify_language(docs.select("doc_id", "held_out", "text"), prototypes)
    return found.select("doc_id", "held_out", "lang_pred", "score")
