"""Row-level expressions, all JVM-side so they stay inside whole-stage codegen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_list(c: Column | str, items: Sequence[str]) -> Column:
    """True when the value equals an item exactly; null input gives false, never null."""
    if not items:
        return F.lit(False)
    return F.coalesce(_col(c).isin(list(items)), F.lit(False))


def equals(c: Column | str, value) -> Column:
    """Null-safe equality that is false on null."""
    return _col(c).eqNullSafe(F.lit(value))


def contains_any(c: Column | str, markers: Sequence[str]) -> Column:
    """True when the non-null text contains one of the markers (case-sensitive)."""
    c = _col(c)
    cond = F.lit(False)
    for m in markers:
        cond = cond | c.contains(m)
    return c.isNotNull() & cond


def page_type(path: Column | str, markers: Sequence[str]) -> Column:
    """'car_card' for a product page, 'other' otherwise; null paths stay null."""
    path = _col(path)
    return F.when(path.isNull(), F.lit(None)).when(contains_any(path, markers), "car_card").otherwise("other")


def visit_hour(t: Column | str, default: int = 12) -> Column:
    """Hour of an ``H:M:S`` time with 1- or 2-digit parts and valid ranges; else the default.

    '14:30:00' gives 14 and '9:5:0' gives 9; '25:00:00', '23:59:60', '' and
    unparseable text give the default, as does null.
    """
    t = _col(t)
    pattern = r"^(\d{1,2}):(\d{1,2}):(\d{1,2})$"
    h = F.regexp_extract(t, pattern, 1)
    m = F.regexp_extract(t, pattern, 2)
    s = F.regexp_extract(t, pattern, 3)
    ok = t.rlike(pattern) & (h.cast("int") <= 23) & (m.cast("int") <= 59) & (s.cast("int") <= 59)
    return F.when(F.coalesce(ok, F.lit(False)), h.cast("int")).otherwise(F.lit(default)).cast("int")


def weekday_monday0(d: Column | str) -> Column:
    """Day of the week with Monday 0 and Sunday 6."""
    return F.weekday(_col(d))


def device_code(c: Column | str) -> Column:
    """Ordinal of the device: desktop 0, mobile 1, tablet 2, anything else null."""
    c = _col(c)
    return (
        F.when(c == "desktop", F.lit(0))
        .when(c == "mobile", F.lit(1))
        .when(c == "tablet", F.lit(2))
        .otherwise(F.lit(None).cast("int"))
    )


def percent(num: Column | str, den: Column | str) -> Column:
    """100 × num / den as a double, null when den is 0 or null."""
    return F.try_divide(_col(num).cast("double") * F.lit(100.0), _col(den).cast("double"))


def fraction(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def round_half_even(x: Column | str, digits: int = 2) -> Column:
    """Round by scaling, rounding half to even, and scaling back (0.125 → 0.12)."""
    scale = float(10**digits)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)


def encode_by_vocabulary(value: Column | str, vocabulary: Sequence[str]) -> Column:
    """Code of a category in an ordered vocabulary.

    The lower-cased value matches the first entry that contains it or that it
    contains, so '' gets 0 and 'cp' matches 'cpc'. Null or no match gives the
    vocabulary length.
    """
    v = F.lower(_col(value))
    expr = None
    for i, item in enumerate(vocabulary):
        item_l = F.lit(item.lower())
        cond = v.contains(item_l) | item_l.contains(v)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    n = F.lit(len(vocabulary))
    if expr is None:
        return n.cast("int")
    return F.when(v.isNull(), n).otherwise(expr.otherwise(n)).cast("int")


def bool_to_int(c: Column | str) -> Column:
    return _col(c).cast("int")
