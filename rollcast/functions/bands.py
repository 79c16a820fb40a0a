"""Lookback bands: inclusive ranges of lag days (days from an event to the cutoff) and their column suffixes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Band:
    lo: int
    hi: int
    suffix: str

    @property
    def days(self) -> int:
        return self.hi - self.lo + 1

    def contains(self, lag: Column | str) -> Column:
        lag = F.col(lag) if isinstance(lag, str) else lag
        return lag.between(self.lo, self.hi)


# Three bands over 30 days (ledger, activity, SMS transactions, statements, calling, legal).
B3 = (Band(1, 7, "_1_to_7_d"), Band(8, 15, "_8_to_15_d"), Band(16, 30, "_16_to_30_d"))

# Four weekly bands over 30 days (renewal DPD profile).
B4 = (Band(1, 7, "_w1"), Band(8, 15, "_w2"), Band(16, 22, "_w3"), Band(23, 30, "_w4"))

# Ten overlapping day and week bands (bank and loan SMS, in-app); week 4 has 9 days.
B10 = (
    Band(1, 2, "_last_1_2_day"),
    Band(3, 4, "_last_3_4_day"),
    Band(5, 6, "_last_5_6_day"),
    Band(7, 8, "_last_7_8_day"),
    Band(9, 11, "_last_9_11_day"),
    Band(12, 14, "_last_12_14_day"),
    Band(1, 7, "_last_1_week"),
    Band(8, 14, "_last_2_week"),
    Band(15, 21, "_last_3_week"),
    Band(22, 30, "_last_4_week"),
)

# The same ten bands with the loan-SMS spelling of their suffixes.
B10_LOAN = (
    Band(1, 2, "_last2d"),
    Band(3, 4, "_3to4d"),
    Band(5, 6, "_5to6d"),
    Band(7, 8, "_7to8d"),
    Band(9, 11, "_9to11d"),
    Band(12, 14, "_12to14d"),
    Band(1, 7, "_1week"),
    Band(8, 14, "_2week"),
    Band(15, 21, "_3week"),
    Band(22, 30, "_4week"),
)

# 24 monthly bands (30(k-1), 30k] of the last 720 days (bureau grids).
MONTH24 = tuple(Band(30 * (k - 1) + 1, 30 * k, f"_{30 * (k - 1)}_to_{30 * k}_days") for k in range(1, 25))

FULL30 = Band(1, 30, "_30d")


def max_lag(bands) -> int:
    return max(b.hi for b in bands)
