"""Text normalisation used to compare names, emails and addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading/trailing white space as Unicode defines it (Java regex \s with UNICODE_CHARACTER_CLASS).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_lower(c: Column | str) -> Column:
    """Remove surrounding white space and lower-case (Unicode), keeping inner text."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, _EDGE_SPACE, ""))


def strip_lower_or_null(c: Column | str) -> Column:
    """As :func:`strip_lower`, with an empty result turned into NULL."""
    v = strip_lower(c)
    return F.when(v != "", v)


def digit_shape(c: Column | str) -> Column:
    """Replace every ASCII digit by ``9``, keeping all other characters."""
    col = F.col(c) if isinstance(c, str) else c
    return F.translate(col, "0123456789", "9999999999")
