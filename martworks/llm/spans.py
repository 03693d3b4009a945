"""Positions of pattern matches in texts, as native column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,end:int,kind:string,value:string>>"


def match_spans(text: Column, pattern: str, kind: str, keep: Callable[[Column], Column] | None = None,
                value_group: int = 0) -> Column:
    """The leftmost non-overlapping matches of ``pattern`` as (start, end, kind, value).

    Positions count code points from 0, end exclusive. ``value`` is the text of group
    ``value_group``; matches whose value fails ``keep`` are dropped, and the search
    is not taken up again inside them. Spark has no function for match positions, so
    they follow from the lengths of the matches and of the pieces between them.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)) if value_group else matches
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"), values.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(state: Column, item: Column) -> Column:
        begin = state["at"] + F.length(item["gap"])
        end = begin + F.length(item["match"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"),
                                item["value"].alias("value")))
        kept = item["match"].isNotNull()
        if keep is not None:
            kept = kept & keep(item["value"])
        return F.struct(F.coalesce(end, begin).alias("at"),
                        F.when(kept, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.when(F.size(matches) > 0, F.aggregate(pairs, start, add)["spans"]).otherwise(F.array().cast(SPAN))


def span_text(spans: Column, kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` by start, then by the order of ``kinds``, comma-joined."""
    rank = F.create_map(*[x for i, k in enumerate(kinds) for x in (F.lit(k), F.lit(i))])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.element_at(rank, s["kind"]).alias("rank"), s["end"].alias("end"),
        s["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in capitals, as in ``<EMAIL>``.

    Overlapping spans are replaced together, by the kind of the first.
    """
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return (F.when(s["end"] <= state["at"], state)
                .when(s["start"] < state["at"], F.struct(s["end"].alias("at"), state["parts"].alias("parts")))
                .otherwise(F.struct(s["end"].alias("at"), F.concat(
                    state["parts"], F.array(gap, F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">")))).alias("parts"))))

    done = F.aggregate(F.array_sort(spans), start, add)
    return F.when(F.size(spans) == 0, text).otherwise(
        F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))
