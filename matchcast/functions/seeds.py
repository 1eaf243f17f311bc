"""Parse seed codes such as ``W01`` and ``X16a`` into numeric seeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fallback seeds for an unparseable code and for a tournament that is not seeded yet, respectively.
WORST_SEED = 16
MIDDLE_SEED = 8


def seed_value(code: Column | str) -> Column:
    """Parse the first number, subtracting 0.25 for play-in suffix ``a`` or 0.5 for ``b``. Returns 16 if there is none."""
    number = F.regexp_extract(code, "[0-9]+", 0).try_cast("double")
    suffix = F.lower(F.regexp_extract(code, "[0-9]+([abAB]?)", 1))
    play_in_adjustment = (
        F.when(suffix == "a", 0.25).when(suffix == "b", 0.5).otherwise(0.0)
    )
    return F.coalesce(number - play_in_adjustment, F.lit(float(WORST_SEED)))


def seed_line(code: Column | str) -> Column:
    """Parse all digits in the code as one integer. Returns 16 if there are no digits or more than nine."""
    digits = F.regexp_replace(code, "[^0-9]", "")
    return F.when(F.length(digits).between(1, 9), digits.try_cast("int")).otherwise(
        WORST_SEED
    )
