"""Statistical expressions over aggregated cells, in double precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _d(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def chi2_yates(a, b, c, d) -> Column:
    """Yates-corrected chi-square of a 2×2 table; null when any margin is 0.

    chi2 = N · max(|ad − bc| − N/2, 0)² / ((a+b)(c+d)(a+c)(b+d)), in doubles so
    that large tables do not overflow.
    """
    a, b, c, d = _d(a), _d(b), _d(c), _d(d)
    n = a + b + c + d
    diff = F.greatest(F.abs(a * d - b * c) - n / F.lit(2.0), F.lit(0.0))
    den = (a + b) * (c + d) * (a + c) * (b + d)
    return F.when(den > 0, n * diff * diff / den).otherwise(F.lit(None).cast("double"))


def chi2_upper_tail(chi2: Column) -> Column:
    """P(X > chi2) for one degree of freedom: erfc(sqrt(chi2 / 2)); null stays null."""
    return F.when(chi2.isNull(), F.lit(None).cast("double")).otherwise(
        _java_erfc(F.sqrt(chi2 / F.lit(2.0)))
    )


def _java_erfc(x: Column) -> Column:
    """The complementary error function of the JVM's bundled Commons Math."""
    return F.call_function(
        "java_method",
        F.lit("org.apache.commons.math3.special.Erf"),
        F.lit("erfc"),
        x.cast("double"),
    ).cast("double")


def cramers_v(chi2: Column, n: Column) -> Column:
    """Effect size sqrt(chi2 / N)."""
    return F.sqrt(F.try_divide(chi2, _d(n)))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation over rows where both are non-null; null if either is constant."""
    x, y = _d(x), _d(y)
    return F.try_divide(
        F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    )
