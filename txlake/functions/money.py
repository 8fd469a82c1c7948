"""Rounding of money on a double's exact binary value.

``round(x, 2)`` in Spark rounds the shortest decimal text of ``x`` (so 1.005
becomes 1.01), and a cast to decimal goes through the same text. Money here is
rounded half away from zero on the exact binary value the double holds, so
1.005 (stored as 1.00499999999999989...) becomes 1.0 while 0.125 becomes 0.13.

The exact value is ``a = m * 2^(e-52)`` with an integer mantissa ``m``; then
``round(a * 10^p) = floor((2 * 10^p * m + 2^s) / 2^(s+1))`` with ``s = 52 - e``,
computed in 64-bit integers. Powers of two from ``pow`` are exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_52 = float(2**52)
_TWO_53 = float(2**53)


def round_half_away(col: Column | str, places: int = 2) -> Column:
    """Round a double half away from zero at ``places`` decimals, exactly; NaN and infinities pass."""
    if not 0 <= places <= 2:
        raise ValueError("places must be between 0 and 2")
    x = F.col(col) if isinstance(col, str) else col
    a = F.abs(x)
    scale = 10**places
    e0 = F.floor(F.log2(a))
    m0 = a * F.pow(F.lit(2.0), F.lit(52) - e0)
    e = e0 + F.when(m0 >= _TWO_53, 1).otherwise(0) - F.when(m0 < _TWO_52, 1).otherwise(0)
    s = (F.lit(52) - e).cast("int")
    m = (a * F.pow(F.lit(2.0), s.cast("double"))).cast("long")
    num = F.lit(2 * scale).cast("long") * m + F.call_function("shiftleft", F.lit(1).cast("long"), s)
    n = F.call_function("shiftright", num, s + 1)
    rounded = F.signum(x) * (n.cast("double") / F.lit(float(scale)))
    # Below this bound the result is 0; at or above 2^52 the value has no fraction.
    tiny = a < F.lit(0.4 / scale)
    return (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when(F.isnan(x) | (a == float("inf")), x)
        .when(tiny, F.lit(0.0) * F.signum(x))
        .when(a >= _TWO_52, x)
        .otherwise(rounded)
    )
