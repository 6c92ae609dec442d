"""Parsing of the exporters' dotted stamp text, as column expressions.

The pick exports write stamps as ``Y-M-D-h.m.s.f``, for example
``2020-03-17-09.05.41.120388``.  The last field is an integer count of
microseconds, so ``.5`` means 5 microseconds, not half a second; a format
pattern such as ``SSSSSS`` would read it wrongly, so the text is split and
the fields are range-checked and assembled instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F




_DATE_PART = r"^[0-9]+-[0-9]+-[0-9]+-[^-]*\z"
_FULL_STAMP = r"^[0-9]+-[0-9]+-[0-9]+-[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+\z"


def parse_dotted_timestamp(text: Column | str) -> Column:
    """Parse ``Y-M-D-h.m.s.f`` text into ``timestamp_ntz``; anything invalid is NULL.

    Rules: exactly four ``-`` parts; all fields plain digits (padding
    optional); if the time part does not have exactly four ``.`` fields (even
    when empty) the stamp is midnight of the date; year 1-9999, month 1-12, a
    real day of that month, hour 0-23, minute and second 0-59, microseconds
    0-999999.  ISO text, junk and out-of-range values give NULL.

    Two regular expressions validate the shape and one split yields the
    fields, which keeps the expression small enough for whole-stage codegen
    when both stamps are parsed and filtered in one stage.
    """
    s = F.col(text) if isinstance(text, str) else text
    fields = F.split(s, r"[-.]", -1)
    # with a valid date part, the time part has exactly four fields iff there are seven in all
    timed = F.size(fields) == 7
    y, mo, d, h, mi, se, fr = (F.get(fields, i).try_cast("int") for i in range(7))
    ok = s.rlike(_DATE_PART) & F.when(timed, s.rlike(_FULL_STAMP)).otherwise(F.lit(True))
    seconds = se.cast("decimal(8,0)") + fr.cast("decimal(8,0)") / F.lit(1_000_000)
    ok = ok & y.between(1, 9999) & F.when(
        timed, h.between(0, 23) & mi.between(0, 59) & se.between(0, 59) & fr.between(0, 999_999)
    ).otherwise(F.lit(True))
    zero = F.lit(0)
    stamp = F.try_make_timestamp_ntz(
        y, mo, d,
        F.when(timed, h).otherwise(zero),
        F.when(timed, mi).otherwise(zero),
        F.when(timed, seconds).otherwise(zero.cast("decimal(8,6)")),
    )
    return F.when(ok, stamp)


def stamp_is_bad(text: Column | str) -> Column:
    """True where stamp text is present but does not parse."""
    s = F.col(text) if isinstance(text, str) else text
    return s.isNotNull() & parse_dotted_timestamp(s).isNull()
