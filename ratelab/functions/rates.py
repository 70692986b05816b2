"""Rate arithmetic as column expressions.

Rates are percents. The real rate deflates a nominal rate by inflation with the
Fisher relation and stays decimal; only the compounding of many periods goes
through doubles (``exp`` of a sum of ``ln``), so results round the same way on
every engine that follows the same steps. A result too large for its type is null, in its own
row only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratelab.functions.typing import PERCENT_TYPE
from ratelab.functions.util import as_col

# Rounding steps of the real rate: quotient to 15 places, real rate to 10,
# growth factor to 9. Decimal casts round half away from zero.
QUOTIENT_TYPE = "decimal(30,15)"
REAL_RATE_TYPE = "decimal(38,10)"
FACTOR_TYPE = "decimal(38,9)"


def fisher_real_rate(nominal_pct, inflation_pct) -> Column:
    """``((1 + n/100) / (1 + i/100) - 1) * 100`` at 10 places; null when i is -100."""
    n, i = as_col(nominal_pct), as_col(inflation_pct)
    quotient = F.try_divide(F.lit(1) + n / F.lit(100), F.lit(1) + i / F.lit(100))
    q = quotient.try_cast(QUOTIENT_TYPE)
    return ((q - F.lit(1)) * F.lit(100)).try_cast(REAL_RATE_TYPE)


def growth_factor(rate_pct) -> Column:
    """``1 + r/100`` rounded to 9 places."""
    r = as_col(rate_pct).try_cast("decimal(28,10)")
    return (F.lit(1) + r / F.lit(100)).try_cast(FACTOR_TYPE)


def log_factor(rate_pct) -> Column:
    """Natural log of the growth factor, as a double; null when the factor is <= 0.

    A sum over these skips non-positive factors, so a total loss of -100% or
    worse adds nothing to a compounded window instead of failing it.
    """
    return F.log(growth_factor(rate_pct).cast("double"))


def percent_from_log_sum(log_sum) -> Column:
    """``(exp(s) - 1) * 100`` as DECIMAL(18,8); null when no term was summed."""
    return ((F.exp(as_col(log_sum)) - F.lit(1.0)) * F.lit(100.0)).try_cast(PERCENT_TYPE)


def plain_factor(rate_pct) -> Column:
    """``1 + v/100`` in double precision, for products reported as doubles."""
    return F.lit(1.0) + as_col(rate_pct).cast("double") / F.lit(100.0)


def percent_from_product(product) -> Column:
    """``(p - 1) * 100`` in double precision."""
    return (as_col(product) - F.lit(1.0)) * F.lit(100.0)
