"""One-decimal rounding of doubles, as the display and unit conversions need it.

The rule: take the exact binary value of ``x``, round it to the nearest tenth,
send exact binary ties to the even digit, and return the double nearest to that
tenth. Spark's ``round``/``bround`` work on the shortest decimal spelling
instead (so ``round(0.15, 1)`` is 0.2, while the exact binary value of 0.15 is
just below the half and rounds to 0.1), hence this formula in plain column
arithmetic:

* ``10x`` is computed as ``8x + 2x``: both products are exact, so the error of
  the one rounded addition can be recovered exactly (Fast2Sum).
* If the rounded ``y = 10x`` lands exactly on a half and the error is non-zero,
  the true value lies on the side of the error; otherwise ``rint`` (half to
  even) is right.
* Dividing the integer by 10 is a single correctly rounded operation, which
  gives the double nearest to the tenth.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Beyond this magnitude every double is already a whole number of tenths.
_EXACT_LIMIT = 1e15


def round_tenths(x: Column) -> Column:
    """Round to one decimal on the exact binary value, exact ties to even."""
    eight = x * F.lit(8.0)
    two = x * F.lit(2.0)
    y = eight + two
    err = two - (y - eight)
    nearest = F.rint(y)
    on_half = F.abs(y - nearest) == F.lit(0.5)
    n = F.when(on_half & (err > 0), y + F.lit(0.5)) \
         .when(on_half & (err < 0), y - F.lit(0.5)) \
         .otherwise(nearest)
    return F.when(x.isNull(), F.lit(None).cast("double")) \
            .when(F.isnan(x) | (F.abs(x) >= F.lit(_EXACT_LIMIT)), x) \
            .otherwise(n / F.lit(10.0))


def format_tenths(x: Column) -> Column:
    """Text of :func:`round_tenths` with exactly one decimal; NULL stays NULL."""
    return F.when(x.isNull(), F.lit(None).cast("string")) \
            .otherwise(F.format_string("%.1f", round_tenths(x)))
