"""Date and period expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from martworks.functions.text import EM_DASH, trim_unicode

# Age bands of the customer marts, youngest first; 65 and unknown fall in the last.
AGE_GROUPS = ["Under 18", "18-24", "25-34", "35-44", "45-54", "55-64", "Above 65"]
# Tenure bands by days since joining; unknown join dates count as loyal.
CUSTOMER_STATUSES = ["new", "recent", "active", "loyal"]

# Indonesian month names as written on decision pages (both spellings of November).
MONTHS_ID = {
    "januari": 1, "februari": 2, "maret": 3, "april": 4, "mei": 5, "juni": 6,
    "juli": 7, "agustus": 8, "september": 9, "oktober": 10, "nopember": 11,
    "november": 11, "desember": 12,
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date(d) -> Column:
    if isinstance(d, (_dt.date, str)):
        return F.lit(str(d)).cast("date")
    return d


def age_group(birth_date, as_of) -> Column:
    """Age band from the difference of calendar years (birthdays ignored)."""
    age = F.year(_date(as_of)) - F.year(_col(birth_date))
    return (
        F.when(age < 18, "Under 18")
        .when(age.between(18, 24), "18-24")
        .when(age.between(25, 34), "25-34")
        .when(age.between(35, 44), "35-44")
        .when(age.between(45, 54), "45-54")
        .when(age.between(55, 64), "55-64")
        .otherwise("Above 65")
    )


def tenure_status(join_date, as_of) -> Column:
    """Tenure band from days since joining: new < 30 <= recent < 90 <= active < 365 <= loyal."""
    days = F.datediff(_date(as_of), _col(join_date))
    return (
        F.when(days < 30, "new")
        .when(days < 90, "recent")
        .when(days < 365, "active")
        .otherwise("loyal")
    )


def parse_local_date(c) -> Column:
    """Parse ``day month year`` with an Indonesian month name into a date.

    NULL, an em dash, anything other than three tokens separated by Unicode white
    space, an unknown month or an impossible day gives NULL.
    """
    s = trim_unicode(_col(c))
    parts = F.split(s, r"(?U)\s+")
    month_map = F.create_map(*[x for k, v in MONTHS_ID.items() for x in (F.lit(k), F.lit(v))])
    month = F.try_element_at(month_map, F.lower(F.get(parts, 1)))
    text = F.concat_ws("-", F.get(parts, 2), month.cast("string"), F.get(parts, 0))
    ok = (F.size(parts) == 3) & (s != EM_DASH) & month.isNotNull() & text.rlike(r"^\d{1,4}-\d{1,2}-\d{1,2}$")
    return F.when(ok, F.try_to_date(text, "y-M-d"))


def month_key(c) -> Column:
    """Date to ``yyyy-MM``."""
    return F.date_format(_col(c), "yyyy-MM")


def previous_period(run_date) -> Column:
    """First day of the month before ``run_date``'s month."""
    return F.trunc(F.add_months(_date(run_date), -1), "month")


def business_date(ts, tz: str = "UTC") -> Column:
    """Calendar date, in zone ``tz``, of a UTC wall-clock timestamp."""
    c = _col(ts)
    if tz.upper() == "UTC":
        return F.to_date(c)
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), c.cast("timestamp_ntz")))
