"""Block reward schedule as column expressions.

Rewards are exact wei integers in ``decimal(38,0)``. Every division in the
reward rules is an integer division of a constant base, so the quotients are
computed once in Python and enter the plan as literals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

WEI = "decimal(38,0)"

# Mainnet base block reward in wei, by the first height of each era:
# 5 ether from genesis, 3 ether from Byzantium (4,370,000),
# 2 ether from Constantinople (7,280,000). Applied on every chain.
MAINNET_SCHEDULE: list[tuple[int, int]] = [
    (0, 5_000_000_000_000_000_000),
    (4_370_000, 3_000_000_000_000_000_000),
    (7_280_000, 2_000_000_000_000_000_000),
]


def wei(value: int) -> Column:
    return F.lit(Decimal(value)).cast(WEI)


def _by_era(height: Column, schedule, fn) -> Column:
    eras = sorted(schedule)
    expr = wei(fn(eras[0][1]))
    for start, base in eras[1:]:
        expr = F.when(height >= start, wei(fn(base))).otherwise(expr)
    return expr


def base_reward(height: Column, schedule=MAINNET_SCHEDULE) -> Column:
    """Base reward of a block at ``height``."""
    return _by_era(height, schedule, lambda b: b)


def uncle_unit(height: Column, schedule=MAINNET_SCHEDULE) -> Column:
    """``base div 8``: an uncle earns this times ``(uncle_number + 8 - height)``."""
    return _by_era(height, schedule, lambda b: b // 8)


def inclusion_bonus(height: Column, schedule=MAINNET_SCHEDULE) -> Column:
    """``base div 32``: what a block earns per included uncle."""
    return _by_era(height, schedule, lambda b: b // 32)
