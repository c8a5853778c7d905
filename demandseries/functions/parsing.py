"""Parsing of the text fields of raw order lines.

The order system exports every field as text. The rules here decide what counts
as a quantity, a need date and a series key:

* quantity: the text without surrounding white space read as a plain decimal number (optional sign,
  digits, optional fraction): ``" 12 "`` -> 12, ``"12.5"`` -> 12.5. Any other
  text (``"12pcs"``, ``"(120)"``, ``""``, ``"n/a"``, exponents) is not a
  quantity: ``parse_quantity`` gives NULL and the clean line counts it as 0.
  Accounting-style parentheses can instead be read as a negative amount or as
  the plain amount with ``parentheses="negative"`` / ``"absolute"``.
* need date: after trimming, ``yyyy/M/d`` (month and day with one or two
  digits) or ``yyyy-MM-dd``, checked against the calendar (``2014/2/30`` is
  rejected). Anything else is NULL.
* key parts: used exactly as written (no trimming, case kept).
* series key: ``product-warehouse-category``; NULL if any part is NULL, so all
  such lines fall into one NULL series.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Need-date layouts accepted after trimming: the text shape, then the pattern
# that reads it.
DATE_LAYOUTS = ((r"^\d{4}/\d{1,2}/\d{1,2}$", "yyyy/M/d"),
                (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"))

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_NUMBER = r"^[+-]?\d+(\.\d+)?$"

# A quantity written in accounting parentheses, e.g. "(120)".
PARENTHESES_NUMBER = r"^\(\s*([+-]?(\d+\.?\d*|\.\d+))\s*\)$"

# What is removed around a date or quantity before it is read.
WHITE_SPACE = " \t\n\r\f\v"

# A need date in one of the layouts or a plain number, with the white space around it.
NEED_DATE = rf"^[{WHITE_SPACE}]*({'|'.join(shape.strip('^$') for shape, _ in DATE_LAYOUTS)})[{WHITE_SPACE}]*$"
PADDED_NUMBER = rf"^[{WHITE_SPACE}]*{PLAIN_NUMBER.strip('^$')}[{WHITE_SPACE}]*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_quantity(text, parentheses: str = "null") -> Column:
    """Quantity text -> double (NULL when the text holds no leading number)."""
    if parentheses not in ("null", "negative", "absolute"):
        raise ValueError("parentheses must be 'null', 'negative' or 'absolute'")
    t = _col(text)
    value = F.when(t.rlike(PADDED_NUMBER), t).try_cast("double")  # a cast skips the white space
    if parentheses == "null":
        return value
    inner = F.regexp_extract(F.btrim(t, F.lit(WHITE_SPACE)), PARENTHESES_NUMBER, 1)
    amount = F.when(inner != "", inner).try_cast("double")
    if parentheses == "negative":
        amount = -amount
    return F.coalesce(value, amount)


def parse_need_date(text) -> Column:
    """Need-date text -> date; NULL for junk and impossible calendar dates."""
    t = _col(text)
    # A cast skips the white space around a date. It reads both layouts once they share a separator.
    return F.when(t.rlike(NEED_DATE), F.replace(t, F.lit("/"), F.lit("-"))).try_cast("date")


def series_key(*parts) -> Column:
    """``a-b-c`` key of a series; NULL if any part is NULL."""
    cols = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit("-"))
        cols.append(_col(p))
    return F.concat(*cols)
