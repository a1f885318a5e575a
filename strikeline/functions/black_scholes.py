"""Black-Scholes pricing for European options.

The formulas take the module that supplies ``log``, ``exp``, ``sqrt``, ``abs`` and ``sign``: by default
``pyspark.sql.functions``, which gives a native column expression, or ``numpy`` inside the root finders.
"""

from __future__ import annotations

from collections.abc import Sequence
from types import ModuleType
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Values = Column | np.ndarray

# Hart's (1968) rational approximation of the normal tail, highest power first. Spark has no erf.
_TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
# Beyond this cutoff, the tail probability underflows to zero in double precision.
_TAIL_END = 40.0


def _evaluate_polynomial(coefficients: Sequence[float], x: Values) -> Values:
    result, *rest = coefficients
    for coefficient in rest:
        result = x * result + coefficient
    return result


def normal_cdf(x: Values, lib: ModuleType = F) -> Values:
    """Compute the standard normal CDF with an absolute error of about 1e-15."""
    abs_x = (
        np.minimum(np.abs(x), _TAIL_END)
        if lib is np
        else F.least(F.abs(x), F.lit(_TAIL_END))
    )
    ratio = _evaluate_polynomial(_TAIL_NUMERATOR, abs_x) / _evaluate_polynomial(
        _TAIL_DENOMINATOR, abs_x
    )
    sign = lib.sign(x)
    return (sign + 1.0) * 0.5 - sign * lib.exp(abs_x * abs_x * -0.5) * ratio


class Option(NamedTuple):
    """Option pricing inputs. ``side`` is 1 for a call and -1 for a put; all but side and rate must be positive."""

    side: Values
    spot: Values
    strike: Values
    years: Values
    rate: Values
    sigma: Values

    def distances(self, lib: ModuleType = F) -> tuple[Values, Values]:
        """Return the Black-Scholes terms d1 and d2, negated for a put."""
        total_vol = self.sigma * lib.sqrt(self.years)
        # The epsilon prevents a division-by-zero error if total volatility underflows.
        midpoint = (lib.log(self.spot / self.strike) + self.rate * self.years) / (
            total_vol + 1e-300
        )
        return self.side * (midpoint + total_vol * 0.5), self.side * (
            midpoint - total_vol * 0.5
        )

    def value_at(self, d1: Values, d2: Values, lib: ModuleType = F) -> Values:
        """Price the option using d1 and d2 from ``distances``. Each is used many times, so pass named columns."""
        discounted_strike = self.strike * lib.exp(-self.rate * self.years)
        return self.side * (
            self.spot * normal_cdf(d1, lib) - discounted_strike * normal_cdf(d2, lib)
        )
