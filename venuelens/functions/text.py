"""Lenient text parsers for the delivered listing fields.

Raw listing text is dirty: ratings such as ``4.1/5``, ``4.1 /5``, ``NEW`` or
``-``; costs with thousands separators and stray spaces; yes/no answers in
mixed case.  These helpers turn that text into typed values and give null for
anything that is not a plain number, so a bad value never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional point and digits.
# Anything else (inf, NaN, 1_000, 4f, 1e3) is not a number.
PLAIN_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, CR, LF)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def plain_number_text(c) -> Column:
    """The trimmed text when it is a plain number, else null."""
    s = strip(c)
    return F.when(s.rlike(PLAIN_NUMBER), s)


def parse_number(c, dtype: str = "double") -> Column:
    """Trimmed text read as a plain number of ``dtype``; otherwise null."""
    return plain_number_text(c).try_cast(dtype)


def parse_rating(rate) -> Column:
    """Rating: the text before the first ``/``, trimmed, as a double."""
    return parse_number(F.substring_index(_col(rate), "/", 1))


def parse_rating_suffix(rate, dtype: str = "double") -> Column:
    """Rating with every ``/5`` removed, trimmed, as a number."""
    return parse_number(F.replace(_col(rate), F.lit("/5"), F.lit("")), dtype)


def parse_rating_prefix(rate, dtype: str = "double") -> Column:
    """Rating from the first three characters (``4.1/5`` -> 4.1, ``3.`` -> 3)."""
    return parse_number(F.substring(_col(rate), 1, 3), dtype)


def parse_cost(cost, dtype: str = "double") -> Column:
    """Cost for two: thousands separators removed, trimmed, as a number."""
    return parse_number(F.replace(_col(cost), F.lit(","), F.lit("")), dtype)


def parse_cost_decimal(cost) -> Column:
    """Cost as an exact decimal, for averages that must round exactly."""
    return parse_cost(cost, "decimal(24,6)")


def coerce_count(c) -> Column:
    """A count column as a long, decimals cut off (``12.7`` is 12); null and what is
    no plain number are 0."""
    exact = "decimal(38,6)"
    number = F.when(F.typeof(_col(c)) == "string", parse_number(_col(c).cast("string"), exact)).otherwise(
        _col(c).try_cast(exact))
    return F.coalesce(number.try_cast("long"), F.lit(0).cast("long"))


def yes_flag(c) -> Column:
    """1 when the trimmed, lower-cased text is ``yes``; else 0 (null too)."""
    return F.when(F.lower(strip(c)) == "yes", 1).otherwise(0)


def presence_flag(c) -> Column:
    """1 when the value is present."""
    return _col(c).isNotNull().cast("int")


def token_count(c, drop_empty: bool = False) -> Column:
    """Number of comma-separated pieces.

    By default empty pieces count and a null text counts as one piece
    (``'a,'`` gives 2).  With ``drop_empty`` only non-blank pieces count and
    null gives 0.
    """
    pieces = F.split(F.coalesce(_col(c), F.lit("")), ",", -1)
    if drop_empty:
        pieces = F.filter(pieces, lambda x: strip(x) != "")
    return F.size(pieces).cast("int")


def first_token(c) -> Column:
    """The first comma piece, trimmed (a listing's primary format)."""
    return strip(F.substring_index(_col(c), ",", 1))


def cuisine_tokens(c, sep: str = ",", drop_empty: bool = True) -> Column:
    """The pieces of a comma list, each trimmed, in order.

    ``sep`` is matched literally.  Null text gives an empty list.
    """
    import re
    pieces = F.transform(F.split(F.coalesce(_col(c), F.lit("")), re.escape(sep), -1), strip)
    if drop_empty:
        pieces = F.filter(pieces, lambda x: x != "")
    return pieces
