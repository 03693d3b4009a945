"""Text clean-up expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

EM_DASH = "—"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c) -> Column:
    """Strip Unicode white space (tabs, newlines, no-break spaces) at both ends.

    Spark's ``trim`` removes only ASCII spaces, so a regular expression with
    Unicode character classes is used instead.
    """
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def blank_to_null(c) -> Column:
    """Trim Unicode white space; an empty result or a lone em dash becomes NULL.

    A plain hyphen is kept.
    """
    t = trim_unicode(c)
    return F.when(t.isin("", EM_DASH), F.lit(None).cast("string")).otherwise(t)


def normalize_phone(c) -> Column:
    """Bring an Indonesian phone number to ``+62`` form.

    A value starting with ``(`` only loses hyphens and spaces. Any other value
    loses hyphens, spaces and parentheses, then: ``+62...`` is kept, ``08...``
    becomes ``+628...``, ``62...`` gets a leading ``+``, anything else is kept.
    NULL stays NULL.
    """
    raw = _col(c)
    bracketed = F.regexp_replace(raw, r"[- ]", "")
    digits = F.regexp_replace(raw, r"[- ()]", "")
    return (
        F.when(raw.isNull(), F.lit(None).cast("string"))
        .when(raw.startswith("("), bracketed)
        .when(digits.startswith("+62"), digits)
        .when(digits.startswith("08"), F.concat(F.lit("+62"), F.substring(digits, 2, 1 << 30)))
        .when(digits.startswith("62"), F.concat(F.lit("+"), digits))
        .otherwise(digits)
    )


_CAPITAL = re.compile(r"(?<!^)(?=[A-Z])")


def snake_case(name: str) -> str:
    """``disburseAmountTotal`` -> ``disburse_amount_total``; ``userID`` -> ``user_i_d``."""
    return _CAPITAL.sub("_", name).lower()


def snake_case_expr(c) -> Column:
    """The same renaming as :func:`snake_case`, as a column expression (for map keys)."""
    return F.lower(F.regexp_replace(_col(c), r"(?<!^)([A-Z])", "_$1"))


def is_json_object(text: Column) -> Column:
    """Whether ``text`` is one JSON object and nothing else (never NULL)."""
    # One object is a one-element array once it is put in brackets, whatever keys it repeats.
    alone = (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1) & text.rlike(r"\}\s*$")
    return F.coalesce(alone, F.lit(False)) & F.json_object_keys(text).isNotNull()
