"""Aggregations: daily rollups, the band aggregate, distinct counts, histograms, grids and rollups.

Every aggregate is a ``groupBy().agg()``, so Spark runs a partial aggregate in each map task before the
shuffle; a key holding a large share of the rows is combined locally first.  Per-band columns are generated
as conditional aggregates over one grouped pass, never as a loop of ``withColumn`` calls.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.bands import Band


@dataclass(frozen=True)
class Measure:
    """One banded measure: output name prefix, value expression, aggregate and the value of an empty band.

    ``agg`` is one of ``sum``, ``count`` (rows where ``value`` is not NULL, or all rows when it is None),
    ``min``, ``max``, ``avg`` and ``count_distinct``.  ``empty`` is 0 or None (NULL).
    """

    name: str
    value: Column | str | None
    agg: str = "sum"
    empty: float | int | None = 0

    def column(self) -> Column | None:
        if self.value is None:
            return None
        return F.col(self.value) if isinstance(self.value, str) else self.value


def _agg(measure: Measure, cond: Column) -> Column:
    v = measure.column()
    if measure.agg == "count":
        e = F.count_if(cond if v is None else cond & v.isNotNull())
    elif measure.agg == "sum":
        e = F.sum(F.when(cond, v))
    elif measure.agg == "min":
        e = F.min(F.when(cond, v))
    elif measure.agg == "max":
        e = F.max(F.when(cond, v))
    elif measure.agg == "avg":
        e = F.avg(F.when(cond, v))
    elif measure.agg == "count_distinct":
        e = F.count_distinct(F.when(cond, v))
    else:
        raise ValueError(f"unknown aggregate {measure.agg!r}")
    if measure.empty is not None and measure.agg not in ("count", "count_distinct"):
        e = F.coalesce(e, F.lit(measure.empty))
    return e


def band_columns(measures: Sequence[Measure], bands: Sequence[Band], lag: str = "lag") -> list[Column]:
    """One aggregate column per (measure, band), named ``<measure><band suffix>``."""
    return [_agg(m, b.contains(lag)).alias(f"{m.name}{b.suffix}") for m in measures for b in bands]


def band_aggregate(joined: DataFrame, keys: Sequence[str], measures: Sequence[Measure], bands: Sequence[Band],
                   lag: str = "lag", extra: Sequence[Column] = ()) -> DataFrame:
    """The core operator: one column per measure and band over rows already paired with their cutoffs."""
    return joined.groupBy(*keys).agg(*band_columns(measures, bands, lag), *extra)


def band_day_means(joined: DataFrame, keys: Sequence[str], values: Mapping[str, Column], bands: Sequence[Band],
                   lag: str = "lag") -> DataFrame:
    """Per band, the mean over days of each day's mean value; a day without a value does not count."""
    daily = joined.groupBy(*keys, lag).agg(*[F.avg(v).alias(name) for name, v in values.items()])
    return band_aggregate(daily, keys, [Measure(name, name, "avg", None) for name in values], bands, lag)


def daily_rollup(events: DataFrame, keys: Sequence[str], measures: Sequence[Measure]) -> DataFrame:
    """Per key and day: the measures' aggregates (conditions are folded into the measure expressions)."""
    cols = []
    for m in measures:
        v = m.column()
        if m.agg == "count":
            e = F.count_if(v.isNotNull()) if v is not None else F.count(F.lit(1))
        elif m.agg == "count_distinct":
            e = F.count_distinct(v)
        else:
            e = getattr(F, m.agg)(v)
            if m.empty is not None:
                e = F.coalesce(e, F.lit(m.empty))
        cols.append(e.alias(m.name))
    return events.groupBy(*keys).agg(*cols)


def keep_all(spine: DataFrame, features: DataFrame, keys: Sequence[str], zero: Sequence[str] = ()) -> DataFrame:
    """Left-join features to every spine row; ``zero`` columns become 0 where the spine row had no events."""
    out = spine.select(*keys).join(features, list(keys), "left")
    return out.fillna(0, subset=list(zero)) if zero else out


def amount_bucket_counts(amount: Column, edges: Sequence[float], prefix: str) -> list[Column]:
    """Counts in (edges[0], edges[1]), [edges[1], edges[2]) … and >= edges[-1]; amounts <= edges[0] nowhere."""
    cols = []
    n = len(edges)
    for i in range(n):
        lo = edges[i]
        if i == 0:
            cond = (amount > lo) & (amount < edges[1])
        elif i < n - 1:
            cond = (amount >= lo) & (amount < edges[i + 1])
        else:
            cond = amount >= lo
        cols.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(f"{prefix}_b{i + 1}"))
    return cols


def dominant_value(df: DataFrame, keys: Sequence[str], value: str, weight: str) -> DataFrame:
    """Per key, the value with the largest weight; ties to the smallest value with NULL last."""
    w = Window.partitionBy(*keys).orderBy(F.col(weight).desc(), F.col(value).asc_nulls_last())
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def grain_report(df: DataFrame, user: str, keys: Sequence[str]) -> DataFrame:
    """Rows, distinct users and distinct key tuples of a table."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col(user)).alias("users"),
        F.count_distinct(*[F.col(k) for k in keys]).alias("keys"),
    )


def id_list(df: DataFrame, key: str, ident: str, order: str) -> DataFrame:
    """Sorted comma-joined distinct ids and the id with the latest ``order`` (ties to the largest id)."""
    return df.groupBy(key).agg(
        F.array_join(F.sort_array(F.collect_set(ident)), ",").alias(f"{ident}s"),
        F.max(F.struct(F.col(order), F.col(ident))).getField(ident).alias(f"newest_{ident}"),
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` (Spark plans this as a per-partition top-k then a merge)."""
    return df.orderBy(*order).limit(k)


def pivot_counts(df: DataFrame, key: str, col: str, values: Sequence[str], names: Sequence[str] | None = None
                 ) -> DataFrame:
    """Counts per value of ``col`` as columns, zero-filled; the value list is fixed, so no discovery pass runs."""
    names = list(names) if names is not None else list(values)
    return df.groupBy(key).agg(
        *[F.count_if(F.col(col) == v).alias(n) for v, n in zip(values, names)]
    )


def band_aggregate_long(joined: DataFrame, keys: Sequence[str], measures: Sequence[Measure], bands: Sequence[Band],
                        lag: str = "lag") -> DataFrame:
    """The band aggregate for wide families: long form first, widened last.

    Each row is exploded to the bands holding its lag (at most two for overlapping band sets), aggregated
    once per (keys, band) with narrow expressions, then widened by a pivot over the fixed band list, so the
    aggregation stays inside whole-stage code generation however many bands there are.
    """
    idx = F.filter(F.array(*[F.when(b.contains(lag), F.lit(i)) for i, b in enumerate(bands)]),
                   lambda x: x.isNotNull())
    long = joined.withColumn("__band", F.explode(idx))
    aggs = []
    for m in measures:
        v = m.column()
        if m.agg == "count":
            e = F.count(F.lit(1)) if v is None else F.count(v)
        elif m.agg == "count_distinct":
            e = F.count_distinct(v)
        else:
            e = getattr(F, m.agg)(v)
        aggs.append(e.alias(m.name))
    per = long.groupBy(*keys, "__band").agg(*aggs)
    wide = per.groupBy(*keys).pivot("__band", list(range(len(bands)))).agg(
        *[F.first(m.name).alias(m.name) for m in measures])
    cols = []
    for m in measures:
        for i, b in enumerate(bands):
            c = F.col(f"{i}_{m.name}") if len(measures) > 1 else F.col(str(i))
            if m.agg in ("count", "count_distinct"):
                c = F.coalesce(c, F.lit(0)).cast("bigint")
            elif m.empty is not None:
                c = F.coalesce(c, F.lit(m.empty))
            cols.append(c.alias(f"{m.name}{b.suffix}"))
    return wide.select(*keys, *cols)
