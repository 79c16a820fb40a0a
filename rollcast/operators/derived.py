"""Derived features: one generated ``select`` of ratios, means, trends, indexes, scores and flags over a
feature table.  Divisions go through the named policies of :mod:`rollcast.functions.division`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.bands import Band
from ..functions.division import divide


def _tag(band: Band) -> str:
    """Band suffix without the trailing day marker: ``_8_to_15_d`` -> ``_8_to_15``."""
    return band.suffix[:-2] if band.suffix.endswith("_d") else band.suffix


def band_ratios(df: DataFrame, measure: str, base: Band, others: Sequence[Band], policy: str = "positive",
                name: str | None = None) -> DataFrame:
    """``measure`` in the newest band over each older band: ``<name>_r<older suffix>``."""
    name = name or measure
    cols = {f"{name}_r{_tag(b)}": divide(f"{measure}{base.suffix}", f"{measure}{b.suffix}", policy)
            for b in others}
    return df.withColumns(cols)


def cross_ratio_columns(num: str, den: str, bands: Sequence[Band], policy: str, name: str) -> dict[str, Column]:
    """Expressions of :func:`cross_ratios`, to be added together with others in one projection."""
    return {f"{name}{b.suffix}": divide(f"{num}{b.suffix}", f"{den}{b.suffix}", policy) for b in bands}


def cross_ratios(df: DataFrame, num: str, den: str, bands: Sequence[Band], policy: str, name: str) -> DataFrame:
    """Two measures in the same band: ``<name><suffix> = num / den`` under ``policy``."""
    return df.withColumns(cross_ratio_columns(num, den, bands, policy, name))


def band_mean_columns(total: str, count: str, bands: Sequence[Band], name: str = "") -> dict[str, Column]:
    """Expressions of :func:`band_means`."""
    cols = {}
    for b in bands:
        cols[f"per_entry{name}{b.suffix}"] = divide(f"{total}{b.suffix}", f"{count}{b.suffix}", "positive")
        cols[f"per_day{name}{b.suffix}"] = F.col(f"{total}{b.suffix}") / F.lit(float(b.days))
    return cols


def band_means(df: DataFrame, total: str, count: str, bands: Sequence[Band], name: str = "") -> DataFrame:
    """Mean per event (total / count, 0 unless count > 0) and per day (total / days in the band)."""
    return df.withColumns(band_mean_columns(total, count, bands, name))


def latest_vs_old(df: DataFrame, prefix: str = "max_dpd") -> DataFrame:
    """Trends of a weekly measure: (w1 + w2) / (w3 + w4), w1 - w3 and max(w1, w2) / min(w3, w4)."""
    w = [F.col(f"{prefix}_w{i}") for i in range(1, 5)]
    return df.select(
        "loan_id", "cutoff_date",
        divide(w[0] + w[1], w[2] + w[3], "null").alias("trend_sum"),
        (w[0] - w[2]).alias("trend_w1_w3"),
        divide(F.greatest(w[0], w[1]), F.least(w[2], w[3]), "null").alias("trend_peak"),
    )


def intensity_index(df: DataFrame, counts: Sequence[str], days: Sequence[int]) -> DataFrame:
    """Each week's daily rate over the smallest non-zero weekly rate; latest = idx1 + idx2, old = idx3 + idx4.

    ``ratio = latest / old`` (0 when old is 0).  Everything is 0 when all counts are 0.
    """
    rates = [F.col(c) / F.lit(float(d)) for c, d in zip(counts, days)]
    m = F.least(*[F.when(r > 0, r) for r in rates])
    idx = [F.coalesce(divide(r, m, "null"), F.lit(0.0)) for r in rates]
    latest = idx[0] + idx[1]
    old = idx[2] + idx[3]
    return df.withColumns({"latest": latest, "old": old, "ratio": divide(latest, old, "zero")})


def composite_scores(df: DataFrame, groups: Mapping[str, Sequence[str]], recent: str, old: str) -> DataFrame:
    """Sum of each event group in the recent and the old band, and the trend ``recent / (old + 1)``."""
    cols = {}
    for name, members in groups.items():
        r = sum((F.coalesce(F.col(f"{m}{recent}"), F.lit(0)) for m in members), F.lit(0))
        o = sum((F.coalesce(F.col(f"{m}{old}"), F.lit(0)) for m in members), F.lit(0))
        cols[f"{name}_score_recent"] = r
        cols[f"{name}_score_old"] = o
        cols[f"{name}_trend"] = divide(r, o, "smoothed")
    return df.withColumns(cols)


def flag(cond: Column) -> Column:
    """1 when the condition holds, else 0 (NULL counts as not holding)."""
    return F.coalesce(cond, F.lit(False)).cast("int")


def risk_flags(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """0/1 flags from named conditions."""
    return df.withColumns({name: flag(cond) for name, cond in rules.items()})
