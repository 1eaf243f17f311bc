"""Column expressions for win probabilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchcast.functions import as_column

DEFAULT_PROBABILITY = 0.5

# Tier labels, keyed by their exclusive lower bound on win probability.
FAVOURITE_TIERS = {
    0.7: "strong_favourite",
    0.6: "moderate_favourite",
    0.4: "toss_up",
    0.3: "moderate_underdog",
}
LOWEST_TIER = "strong_underdog"


def is_probability(value: Column | str) -> Column:
    """Check whether a value is in [0, 1]. Returns false for NaN and null for null."""
    return as_column(value).between(0.0, 1.0)


def elo_probability(rating_gap: Column | str) -> Column:
    """Return the win probability of a team that leads by ``rating_gap`` Elo points."""
    return 1.0 / (1.0 + F.pow(10.0, as_column(rating_gap) / -400.0))


def sharpen(chance: Column | str, temperature: float = 1.5) -> Column:
    """Multiply the log odds by ``temperature``. Uses powers instead of logs so the result is defined at 0 and 1."""
    chance = as_column(chance)
    numerator = F.pow(chance, temperature)
    return numerator / (numerator + F.pow(1.0 - chance, temperature))


def predicted_class(chance: Column | str, win_at_half: bool = False) -> Column:
    """Threshold a probability at 0.5 to get a 0/1 label. Exactly 0.5 maps to 1 only if ``win_at_half``."""
    chance = as_column(chance)
    return (
        chance >= DEFAULT_PROBABILITY if win_at_half else chance > DEFAULT_PROBABILITY
    ).cast("int")


def class_probabilities(chance: Column | str) -> Column:
    """Return the probabilities of class 0 and class 1 as an array."""
    return F.array(1.0 - as_column(chance), chance)


def favourite_tier(chance: Column | str) -> Column:
    """Bucket a win probability into a tier. Rounds first so floating-point error cannot put ``1 - 0.7`` above 0.3."""
    rounded = F.round(chance, 9)
    return F.coalesce(
        *[F.when(rounded > bound, tier) for bound, tier in FAVOURITE_TIERS.items()],
        F.lit(LOWEST_TIER),
    )


def weighted_sum(values: Sequence[Column | str], weights: Sequence[float]) -> Column:
    """Return the weighted sum of the values, without normalizing the weights."""
    return sum(
        (
            as_column(value) * float(weight)
            for value, weight in zip(values, weights, strict=True)
        ),
        F.lit(0.0),
    )


def weighted_mean(
    probabilities: Sequence[Column | str], weights: Sequence[float]
) -> Column:
    """Return the weighted mean of the probabilities, capped at 1 to guard against rounding error."""
    return F.least(
        weighted_sum(probabilities, weights) / float(sum(weights)), F.lit(1.0)
    )


def positive_mean(probabilities: Sequence[Column | str]) -> Column:
    """Average the positive probabilities, treating 0 as a missing prediction. Returns 0.5 if all are missing."""
    unit_weights = [1.0] * len(probabilities)
    positive_count = weighted_sum(
        [F.signum(probability) for probability in probabilities], unit_weights
    )
    return F.coalesce(
        F.try_divide(weighted_sum(probabilities, unit_weights), positive_count),
        F.lit(DEFAULT_PROBABILITY),
    )
