"""Order-date parsing and calendar labels.

Landed order dates are free text.  The accepted shapes are a four-digit year,
optionally a one- or two-digit month, optionally a one- or two-digit day, and
optionally a space or ``T`` followed by anything (a time part), after trimming
spaces.  Missing month or day means the first.  Impossible dates and any other
text give NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted order-date text: yyyy, yyyy-M or yyyy-M-d, then optionally a space or
# 'T' and anything.
ORDER_DATE_PATTERN = r"^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?$"


def parse_order_date(text: Column | str) -> Column:
    """Parse landed order-date text to DATE, NULL for anything not a real day."""
    c = F.col(text) if isinstance(text, str) else text
    t = F.trim(c)
    pat = "(?s)" + ORDER_DATE_PATTERN
    year = F.regexp_extract(t, pat, 1)
    month = F.regexp_extract(t, pat, 2)
    day = F.regexp_extract(t, pat, 3)
    iso = F.concat_ws("-", year,
                      F.lpad(F.when(month == "", F.lit("1")).otherwise(month), 2, "0"),
                      F.lpad(F.when(day == "", F.lit("1")).otherwise(day), 2, "0"))
    return F.when(t.rlike(pat), F.try_to_date(iso, "yyyy-MM-dd"))


def month_year_label(date: Column | str) -> Column:
    """English three-letter month, hyphen, four-digit year, e.g. ``Jan-2023``."""
    c = F.col(date) if isinstance(date, str) else date
    return F.date_format(c, "MMM-yyyy")


def month_start(date: Column | str) -> Column:
    c = F.col(date) if isinstance(date, str) else date
    return F.trunc(c, "month")
