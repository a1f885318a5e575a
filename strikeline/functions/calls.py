"""Convert the predicted probability of a higher close into a directional signal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strikeline.config import TradeConfig
from strikeline.functions.numeric import as_column

BULLISH = "BULLISH"
BEARISH = "BEARISH"
CALL = "CE"
PUT = "PE"


def is_probability(prob_up: Column | str = "prob_up") -> Column:
    """Check whether a forecast is in [0, 1]. Returns false for NaN."""
    return as_column(prob_up).between(0.0, 1.0)


def signal_direction(
    prob_up: Column | str = "prob_up", config: TradeConfig = TradeConfig()
) -> Column:
    """Return BULLISH or BEARISH, or null inside the noise band. A value at either threshold produces a signal."""
    prob_up = as_column(prob_up)
    is_bullish = prob_up.between(config.bullish_at, 1.0)
    is_bearish = prob_up.between(0.0, config.bearish_at)
    return F.when(is_bullish, BULLISH).when(is_bearish, BEARISH)


def by_direction(bullish: Column | str, bearish: Column | str) -> Column:
    """Choose between two columns or literals by the row's ``direction``; null for any other direction."""
    direction = F.col("direction")
    return F.when(direction == BULLISH, bullish).when(direction == BEARISH, bearish)


def signal_confidence(prob_up: Column | str = "prob_up") -> Column:
    """Return the predicted probability of the row's ``direction``, as a fraction."""
    return by_direction(as_column(prob_up), 1.0 - as_column(prob_up))


def is_counter_trend(trend: Column | str = "trend_alignment") -> Column:
    """Check whether the row's ``direction`` opposes an aligned trend. A trend of 0 is neutral."""
    return by_direction(as_column(trend) == -1, as_column(trend) == 1)


def log_loss(
    prob_up: Column | str, target: Column | str, min_prob: float = 1e-300
) -> Column:
    """Return the negative natural log of the true class probability, flooring the probability at ``min_prob``."""
    prob_up = as_column(prob_up)
    true_class_prob = F.when(as_column(target) == 1, prob_up).otherwise(1.0 - prob_up)
    return -F.log(
        F.when(true_class_prob < min_prob, min_prob).otherwise(true_class_prob)
    )
