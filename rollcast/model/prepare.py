"""Training-matrix preparation: column roles, compact types, time-ordered splits, categorical encoding,
null pruning, pair features, class weights, capped samples and information value.

Every statistic is an aggregate over the distributed rows; only per-column figures (a few numbers per
feature) reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, ByteType, DecimalType, DoubleType, FloatType, IntegerType, LongType,
                               NumericType, ShortType, StringType)

from ..operators.rank import GlobalOrder, row_positions

KEYS = ("user_id", "loan_id", "cutoff_date")
LABEL = "target_risk_bucket_3d"
LEAKAGE = ("future_max_dpd", "repayment_type")
CATEGORICALS = ("loan_status",)
MISSING = "__MISSING__"
MISSING_SPELLINGS = ("nan", "none", "nat", "<na>", "")
SPLITS = ("train", "validation", "test")


def prepare_matrix(df: DataFrame, label: str = LABEL, keys: Sequence[str] = KEYS,
                   leakage: Iterable[str] = LEAKAGE, categoricals: Iterable[str] = CATEGORICALS) -> DataFrame:
    """Drop unlabelled rows (label -1), leakage columns and strings that are not declared categorical.

    Keys and the label come first as non-feature columns, then the remaining features in input order.
    """
    cats = set(categoricals)
    drop = set(leakage)
    out = df.filter(F.col(label) != -1)
    feats = []
    for f in out.schema.fields:
        if f.name in keys or f.name == label or f.name in drop:
            continue
        if isinstance(f.dataType, StringType) and f.name not in cats:
            continue
        if isinstance(f.dataType, (NumericType, BooleanType, StringType)):
            feats.append(f.name)
    return out.select(*[k for k in keys if k in out.columns], label, *feats)


def feature_columns(df: DataFrame, label: str = LABEL, keys: Sequence[str] = KEYS,
                    extra: Iterable[str] = ("split",)) -> list[str]:
    skip = set(keys) | {label} | set(extra)
    return [c for c in df.columns if c not in skip]


_INT_RANGES = ((ByteType(), -(2 ** 7), 2 ** 7 - 1), (ShortType(), -(2 ** 15), 2 ** 15 - 1),
               (IntegerType(), -(2 ** 31), 2 ** 31 - 1), (LongType(), -(2 ** 63), 2 ** 63 - 1))


def compact_numeric(df: DataFrame) -> DataFrame:
    """Doubles to float; integer columns to the narrowest integer type holding their observed range.

    One aggregate computes every integer column's minimum and maximum (two numbers per column).
    """
    ints = [f.name for f in df.schema.fields if isinstance(f.dataType, (ByteType, ShortType, IntegerType, LongType))]
    bounds = {}
    if ints:
        row = df.agg(*[F.min(c).alias(f"lo_{i}") for i, c in enumerate(ints)],
                     *[F.max(c).alias(f"hi_{i}") for i, c in enumerate(ints)]).first()
        for i, c in enumerate(ints):
            bounds[c] = (row[f"lo_{i}"], row[f"hi_{i}"])
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (DoubleType, DecimalType)):
            c = c.cast(FloatType())
        elif f.name in bounds:
            lo, hi = bounds[f.name]
            target = LongType()
            for t, tlo, thi in _INT_RANGES:
                if lo is None or (tlo <= lo and hi <= thi):
                    target = t
                    break
            c = c.cast(target)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def temporal_split(df: DataFrame, order: Sequence[str] = ("cutoff_date", "loan_id"), train: float = 0.6,
                   validation: float = 0.2, out: str = "split") -> DataFrame:
    """Train, validation and test by row position in time order: cuts at ``int(0.6 n)`` and ``int(0.8 n)``.

    One date may straddle two splits exactly as a row cut does.
    """
    ranked = GlobalOrder(df, order)
    cuts = [int(train * ranked.rows), int((train + validation) * ranked.rows)]
    return df.withColumn(out, F.array(*map(F.lit, SPLITS))[ranked.band(cuts)])


def clean_category(c) -> F.Column:
    """NULL and the missing spellings ('nan', 'none', 'nat', '<na>', empty; any case, trimmed) become missing."""
    col = F.col(c) if isinstance(c, str) else c
    s = col.cast("string")
    return F.when(s.isNull() | F.lower(F.trim(s)).isin(list(MISSING_SPELLINGS)), F.lit(MISSING)).otherwise(s)


def fit_levels(train: DataFrame, column: str) -> list[str]:
    """Sorted (code point order) distinct cleaned train values plus the missing level.

    A categorical column's level list is a small dictionary, so it is collected once.
    """
    values = [r[0] for r in train.select(clean_category(column).alias("v")).distinct().collect()]
    return sorted(set(values) | {MISSING})


def level_indexer(levels: Sequence[str], column: str, out: str) -> StringIndexerModel:
    """An MLlib indexer over fixed levels (codes are list positions), storable in a pipeline."""
    return StringIndexerModel.from_labels(list(levels), inputCol=column, outputCol=out, handleInvalid="keep")


def encode_level(column: str, levels: Sequence[str]) -> F.Column:
    """Cleaned value when it is a known level, else the missing level."""
    v = clean_category(column)
    known = F.array_contains(F.array(*[F.lit(x) for x in levels]), v)
    return F.when(known, v).otherwise(F.lit(MISSING))


def encode_categoricals(df: DataFrame, train: DataFrame, columns: Sequence[str] = CATEGORICALS
                        ) -> tuple[DataFrame, dict[str, list[str]]]:
    """Adds ``<c>_level`` and ``<c>_code`` (0-based position in the train levels) for each categorical."""
    levels = {}
    out = df
    for c in columns:
        lv = fit_levels(train, c)
        levels[c] = lv
        out = out.withColumn(f"{c}_level", encode_level(c, lv))
        out = level_indexer(lv, f"{c}_level", f"{c}_code").transform(out)
        out = out.withColumn(f"{c}_code", F.col(f"{c}_code").cast("int"))
    return out, levels


def null_rates(train: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row per feature: null_rate over the train rows (one aggregate pass over all columns)."""
    n = F.count(F.lit(1))
    agg = train.agg(n.alias("__n"), *[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(features)])
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"c{i}").alias("nn"))
                                for i, c in enumerate(features)]))
    rows = agg.select("__n", stack.alias("s")).select("s.feature", "s.nn", "__n")
    return rows.select("feature", F.when(F.col("__n") > 0, 1.0 - F.col("nn") / F.col("__n")).otherwise(F.lit(0.0))
                       .alias("null_rate"))


def drop_high_null(train: DataFrame, features: Sequence[str], threshold: float = 0.8) -> DataFrame:
    """Per feature: null rate on train and whether it is kept (a rate strictly above ``threshold`` drops)."""
    return null_rates(train, features).withColumn("kept", F.col("null_rate") <= F.lit(threshold))


def align_schema(df: DataFrame, features: Sequence[str], keys: Sequence[str] = KEYS,
                 types: dict | None = None) -> DataFrame:
    """Exactly ``keys`` then ``features`` in order; absent features are typed NULLs (double by default)."""
    types = types or {}
    cols = [F.col(k) for k in keys]
    for f in features:
        if f in df.columns:
            cols.append(F.col(f"`{f}`").alias(f))
        else:
            cols.append(F.lit(None).cast(types.get(f, "double")).alias(f))
    return df.select(*cols)


def window_pair_features(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """For each (a, b): ``ratio__<a>_vs_<b suffix> = a / (|b| + 1)`` and ``delta__... = a - b``.

    The suffix of ``b`` is its last underscore-separated part (``max_dpd_w2`` -> ``w2``).
    """
    cols = {}
    for a, b in pairs:
        tag = f"{a}_vs_{b.rsplit('_', 1)[-1]}"
        av, bv = F.col(a).cast("double"), F.col(b).cast("double")
        cols[f"ratio__{tag}"] = F.try_divide(av, F.abs(bv) + F.lit(1.0))
        cols[f"delta__{tag}"] = av - bv
    return df.withColumns(cols)


def class_counts(train: DataFrame, label: str = LABEL) -> tuple[int, int]:
    row = train.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) != 1).alias("n")).first()
    return int(row["p"]), int(row["n"])


def class_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """One row: positives, negatives and pos_weight = negatives / max(positives, 1)."""
    agg = train.agg(F.count_if(F.col(label) == 1).alias("positives"),
                    F.count_if(F.col(label) == 0).alias("negatives"))
    return agg.withColumn("pos_weight", F.col("negatives") / F.greatest(F.col("positives"), F.lit(1)).cast("double"))


def sample_order(keys: Sequence[str], seed: int) -> F.Column:
    """A seeded, engine-independent hash order of the key columns (md5 of their text)."""
    return F.md5(F.concat_ws("|", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys]))


def stratified_cap(df: DataFrame, max_rows: int = 1000, seed: int = 7, label: str = LABEL,
                   keys: Sequence[str] = KEYS) -> DataFrame:
    """Exactly ``min(n, max_rows)`` rows keeping the class ratio, with at least one positive when any exist.

    Each class is cut with a distributed top-k on the seeded hash, so no class is gathered in one task.
    """
    p, neg = class_counts(df, label)
    n = p + neg
    if n <= max_rows:
        return df
    quota_pos = min(max(1, round(max_rows * p / n)), p)
    quota_neg = max_rows - quota_pos
    order = sample_order(keys, seed)
    pos = df.filter(F.col(label) == 1).orderBy(order, *keys).limit(quota_pos)
    negs = df.filter(F.col(label) != 1).orderBy(order, *keys).limit(quota_neg)
    return pos.unionByName(negs)


def long_form(df: DataFrame, features: Sequence[str], label: str = LABEL) -> DataFrame:
    """(feature, value, label) rows of the numeric features: one narrow stack, no per-column pass."""
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"`{c}`").cast("double").alias("value"))
                                for c in features]))
    return df.select(F.col(label).alias("y"), stack.alias("s")).select("s.feature", "s.value", "y")


def quantile_edges(long: DataFrame, bins: int) -> DataFrame:
    """Exact linear-interpolated quantiles at k / bins of each feature's non-NULL values, duplicates dropped.

    The values of all features are ranked by one distributed sort on (feature, value); the two neighbours of
    every quantile position are then fetched with a join against a small table of wanted positions.
    Returns one row per feature: ``edges`` (sorted distinct array).
    """
    vals = long.filter(F.col("value").isNotNull() & ~F.isnan("value")).select("feature", "value")
    # A seeded spread among equal values lets the range partitioner split a value that holds a large
    # share of the rows; the order among equal values does not change any quantile.
    vals = vals.withColumn("__spread", F.rand(17))
    ranked = row_positions(vals, [F.col("feature").asc(), F.col("value").asc(), F.col("__spread").asc()], "gpos")
    firsts = ranked.groupBy("feature").agg(F.min("gpos").alias("first"), F.count(F.lit(1)).alias("n"))
    ks = F.explode(F.sequence(F.lit(0), F.lit(bins))).alias("k")
    wanted = firsts.select("feature", "first", "n", ks).withColumn(
        "h", (F.col("n") - 1).cast("double") * F.col("k") / F.lit(float(bins)))
    wanted = wanted.withColumns({"lo": F.floor("h").cast("bigint"),
                                 "hi": F.least(F.floor("h").cast("bigint") + 1, F.col("n") - 1)})
    at = ranked.select("gpos", "value")
    lo = at.select(F.col("gpos").alias("lo_g"), F.col("value").alias("v_lo"))
    hi = at.select(F.col("gpos").alias("hi_g"), F.col("value").alias("v_hi"))
    q = (wanted.withColumns({"lo_g": F.col("first") + F.col("lo"), "hi_g": F.col("first") + F.col("hi")})
         .join(lo, "lo_g").join(hi, "hi_g"))
    q = q.withColumn("q", F.col("v_lo") + (F.col("h") - F.col("lo")) * (F.col("v_hi") - F.col("v_lo")))
    return q.groupBy("feature").agg(F.array_sort(F.collect_set("q")).alias("edges"))


def information_value(df: DataFrame, features: Sequence[str], label: str = LABEL, bins: int = 8,
                      eps: float = 1e-8) -> DataFrame:
    """Information value per feature over right-closed quantile bins (the lowest edge falls in bin 1).

    With ``e`` and ``n`` a bin's share of all positives and all negatives of the feature (NULL values count
    in the totals but in no bin), IV = sum of (e - n) * ln((e + eps) / (n + eps)).  A feature with fewer
    than two distinct edges scores 0.
    """
    long = long_form(df, features, label)
    edges = quantile_edges(long, bins)
    totals = long.groupBy("feature").agg(F.count_if(F.col("y") == 1).alias("P"),
                                         F.count_if(F.col("y") != 1).alias("N"))
    # Edges are at most bins + 1 numbers per feature, so the edge table is bounded by the feature count.
    usable = edges.filter(F.size("edges") >= 2)
    binned = long.filter(F.col("value").isNotNull() & ~F.isnan("value")).join(F.broadcast(usable), "feature")
    below = F.size(F.filter(F.col("edges"), lambda e: e < F.col("value")))
    binned = binned.withColumn("bin", F.greatest(below, F.lit(1)))
    per_bin = binned.groupBy("feature", "bin").agg(F.count_if(F.col("y") == 1).alias("ev"),
                                                   F.count_if(F.col("y") != 1).alias("ne"))
    j = per_bin.join(totals, "feature")
    e = F.when(F.col("P") > 0, F.col("ev") / F.col("P")).otherwise(F.lit(0.0))
    nn = F.when(F.col("N") > 0, F.col("ne") / F.col("N")).otherwise(F.lit(0.0))
    term = (e - nn) * F.log((e + F.lit(eps)) / (nn + F.lit(eps)))
    iv = j.groupBy("feature").agg(F.sum(term).alias("iv"))
    names = df.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(iv, "feature", "left").select("feature", F.coalesce("iv", F.lit(0.0)).alias("iv"))


def time_series_folds(train: DataFrame, k: int = 4, fraction: float = 0.8, floor_rows: int = 1000,
                      order: Sequence[str] = ("cutoff_date", "loan_id")) -> DataFrame:
    """Expanding folds over the newest ``max(int(0.8 m0), 1000)`` train rows in time order.

    Blocks of ``b = m // (k + 1)`` rows; fold f trains on positions before ``f * b`` and validates on
    ``f * b`` to ``(f + 1) * b - 1``.  One row per (kept row, fold) where the row has a role.
    """
    ranked = GlobalOrder(train, order)
    m = min(ranked.rows, max(int(fraction * ranked.rows), floor_rows))
    b = m // (k + 1)
    # Block 0 holds the rows that are left out, block f + 1 those on which fold f validates.
    block = ranked.band([ranked.rows - m + f * b for f in range(k + 2)])
    folds = train.withColumn("__block", block).where(F.col("__block") > 0).withColumn(
        "fold", F.explode(F.sequence(F.lit(1), F.lit(k))))
    role = (F.when(F.col("__block") <= F.col("fold"), F.lit("train"))
            .when(F.col("__block") == F.col("fold") + 1, F.lit("validate")))
    return folds.withColumn("role", role).filter(F.col("role").isNotNull()).drop("__block")
