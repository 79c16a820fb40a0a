"""Model jobs: quick and full boosted-tree fits, priors, feature selection, tuning, bundles, importances,
attributions, batch scoring, feature logs and the daily scoring run.

Models are fitted and scored by MLlib over all rows.  Priors and the search of settings, hundreds of fits that only
guide the model, grow their trees on a bounded sample of the train rows, each in a task of its own.  The time-ordered
split decides every role: train rows fit, validation rows pick the threshold, test rows are only scored.
"""

from __future__ import annotations

import datetime as dt
import itertools
import logging
import random
import statistics
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import boosting as B
from ..model import evaluation as E
from ..model import prepare as M
from ..model import registry
from ..model import trials as T
from ..operators import cohort as C
from ..session import source_path, work_path
from ..sources import io
from ..sources.tables import Sources
from . import cohorts, families

log = logging.getLogger(__name__)

KEYS = list(M.KEYS)
COHORT_FEATURES = ("loan_status", "no_of_days_since_first_edi", "edi", "due_amount_bod", "collected_amount_eod",
                   "unpaid_amount", "pos", "actual_dpd", "tilldate_max_dpd", "no_of_modes_of_repayments_used")
PROFILE_FEATURES = ("days_w1", "days_w2", "days_w3", "days_w4", "max_dpd_w1", "max_dpd_w2", "max_dpd_w3",
                    "max_dpd_w4", "days_30d", "max_dpd_30d")


def _bundle_key(source_dir: str, name: str) -> str:
    return f"{name}-{uuid.uuid5(uuid.NAMESPACE_URL, source_dir).hex}"


# ---------------------------------------------------------------- the quick model (cohort and DPD profile)


def quick_rows(src: Sources, cohort: DataFrame) -> DataFrame:
    """Cohort columns plus the 30-day DPD profile of each loan-day (both from data before the cutoff)."""
    prof = cohorts.dpd_profile_frame(src)
    return cohort.join(prof, ["loan_id", "cutoff_date"], "left")


def quick_split(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    cohort = C.labelled_cohort(src.loan_daily, src.repayments)
    path = work_path(spark, "quick_rows")
    io.write_sized(quick_rows(src, cohort), path)
    return M.temporal_split(spark.read.parquet(path))


QUICK_FEATURES = COHORT_FEATURES + PROFILE_FEATURES


def fit_quick(rows: DataFrame, params: B.BoostParams | None = None) -> tuple[B.FitResult, float]:
    train = rows.filter(F.col("split") == "train")
    val = rows.filter(F.col("split") == "validation")
    result = B.fit(train, val, QUICK_FEATURES, params)
    scored = B.score(result.model, val).select(F.col(M.LABEL).alias("y"), "p")
    best = E.best_threshold(E.threshold_sweep(scored), 0.2).first()
    return result, float(best["threshold"])


def quick_bundle(spark: SparkSession, source_dir: str) -> tuple[str, PipelineModel, dict]:
    """The quick model's bundle for a data folder, fitted and stored once below the work folder."""
    path = work_path(spark, "bundles", _bundle_key(source_dir, "quick"), unique=False)
    if not io.path_exists(spark, f"{path}/metadata/_SUCCESS"):
        rows = quick_split(spark, source_dir)
        result, threshold = fit_quick(rows)
        B.save_bundle(spark, path, result, threshold, {})
    model, meta = B.load_bundle(spark, path)
    return path, model, meta


def fit_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class-weighted boosted trees fitted on the train split with early stopping on validation; the
    validation rows with their scores."""
    rows = quick_split(spark, source_dir)
    result, _ = fit_quick(rows)
    val = rows.filter(F.col("split") == "validation")
    return B.score(result.model, val).select("loan_id", "cutoff_date", "p")


def model_bundle(spark: SparkSession, source_dir: str) -> DataFrame:
    """A fitted model saved as a bundle and loaded back; test rows scored by both agree."""
    rows = quick_split(spark, source_dir)
    result, threshold = fit_quick(rows)
    path = work_path(spark, "bundles", "roundtrip")
    B.save_bundle(spark, path, result, threshold, {})
    loaded, meta = B.load_bundle(spark, path)
    if meta["features"] != result.features or float(meta["threshold"]) != threshold:
        raise AssertionError("loaded bundle differs from the saved one")
    test = rows.filter(F.col("split") == "test")
    before = B.score(result.model, test, "p_before").select("loan_id", "cutoff_date", "p_before")
    after = B.score(loaded, test, "p_after").select("loan_id", "cutoff_date", "p_after")
    return before.join(after, ["loan_id", "cutoff_date"])


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Features of the saved quick model ranked by the total gain of their splits."""
    path, _, meta = quick_bundle(spark, source_dir)
    names = meta["numeric"] + list(meta["categorical"])
    gains = B.split_gain(spark, f"{path}/model", names)
    return gains.select("feature", "importance_gain").orderBy(F.col("importance_gain").desc(), "feature")


def shap_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean absolute exact tree attribution per feature of the saved quick model over every test row."""
    path, model, meta = quick_bundle(spark, source_dir)
    names = meta["numeric"] + list(meta["categorical"])
    test = quick_split(spark, source_dir).filter(F.col("split") == "test")
    vectors = PipelineModel(stages=model.stages[:-1]).transform(test)
    attr = B.tree_attributions(spark, f"{path}/model", vectors, names, ["loan_id", "cutoff_date"])
    return B.mean_abs_attribution(attr, names)


# ---------------------------------------------------------------- priors, selection and tuning


#: Most train rows that the priors and the search of settings look at.
PRIOR_ROWS = 10_000
TUNING_ROWS = 100_000


def prior_importance_frame(train: DataFrame, features: Sequence[str], values: Column | None = None, trees: int = 100,
                           depth: int = 5, fraction: float = 0.3, seed: int = 7, max_rows: int = PRIOR_ROWS) -> DataFrame:
    """Two quick seeded fits on a share of the rows: total gain per feature from the first, split counts
    from the second.  Features never used score 0.

    ``values`` is an array column with the features' values, by default made of the columns they name.  Of more than
    ``max_rows`` rows a sample with the same class ratio is used.
    """
    spark = train.sparkSession
    values = F.array(*[F.col(f"`{c}`").cast("float") for c in features]) if values is None else values
    sample = T.sample_of(train, values, max_rows, seed, max_bins=16)
    params = [B.BoostParams(max_iter=trees, max_depth=depth, subsampling_rate=fraction, seed=seed + k)
              for k in (0, 1)]
    gain, splits = [0.0] * len(features), [0] * len(features)
    for r in T.split_totals(spark, sample, enumerate(params)).collect():
        if r["trial"] == 0:
            gain[r["feature_index"]] = r["gain"]
        else:
            splits[r["feature_index"]] = r["splits"]
    return spark.createDataFrame(list(zip(features, gain, splits)), "feature string, gain double, splits bigint")


def prior_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gain and split-count priors of every cohort measure on the train split."""
    rows = quick_split(spark, source_dir).filter(F.col("split") == "train")
    nums = [c for c in COHORT_FEATURES if c != "loan_status"]
    return prior_importance_frame(rows, nums)


def select_features_frame(priors: DataFrame, train: Callable[[list[str]], DataFrame], top_n: int = 50, bins: int = 8
                          ) -> DataFrame:
    """Shortlist the top max(4N, 200) of each prior, add information value, min-max scale the three scores
    over the shortlist and rank by 0.45 gain + 0.45 splits + 0.10 IV (ties by name).

    ``train`` gives the train rows with the label and the features that it is asked for.
    """
    k = max(4 * top_n, 200)
    by_gain = priors.orderBy(F.col("gain").desc(), "feature").limit(k).select("feature")
    by_splits = priors.orderBy(F.col("splits").desc(), "feature").limit(k).select("feature")
    short = by_gain.union(by_splits).distinct().join(priors, "feature")
    names = [r[0] for r in short.select("feature").collect()]
    short = short.join(M.information_value(train(names), names, bins=bins), "feature")
    scaled = {}
    for c in ("gain", "splits", "iv"):
        lo, hi = F.min(c).over(_all()), F.max(c).over(_all())
        scaled[f"{c}_s"] = F.when(hi > lo, (F.col(c) - lo) / (hi - lo)).otherwise(F.lit(0.0))
    short = short.withColumns(scaled)
    short = short.withColumn("score", 0.45 * F.col("gain_s") + 0.45 * F.col("splits_s") + 0.10 * F.col("iv_s"))
    top = short.orderBy(F.col("score").desc(), "feature").limit(top_n)
    ranked = top.withColumn("rank", F.row_number().over(_all().orderBy(F.col("score").desc(), "feature")))
    return ranked.select("feature", "score", F.col("rank").cast("int"))


def _all():
    from pyspark.sql import Window

    # Windows over the shortlist only, which is bounded by twice the shortlist size.
    return Window.partitionBy()


def select_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The top 50 cohort measures by a blend of the two priors and information value."""
    rows = quick_split(spark, source_dir).filter(F.col("split") == "train")
    nums = [c for c in COHORT_FEATURES if c != "loan_status"]
    return select_features_frame(prior_importance_frame(rows, nums), lambda names: rows.select(M.LABEL, *names), 50)


SEARCH_SPACE = {
    "max_depth": (2, 3, 4, 5, 6),
    "step_size": (0.03, 0.05, 0.1, 0.2),
    "subsampling_rate": (0.6, 0.8, 1.0),
    "min_instances_per_node": (1, 5, 10, 20),
}
#: Numbers of trees at which every setting is scored while its trees grow.
STAGES = (25, 50, 100, 200, 400)
TRIALS = 150


def side_by_side(spark: SparkSession, job: Callable, items: Sequence) -> list:
    """Results of independent jobs, a few submitted at once: short jobs leave most executors idle when they run alone."""
    with ThreadPool(8) as pool:
        return pool.map(inheritable_thread_target(spark)(job), items, chunksize=1)


def tuning_values(train: DataFrame, features: Sequence[str]) -> Column:
    """All features as one array of numbers; a categorical one by its level's place in the sorted train levels."""
    nums, cats = B.split_features(train, features)
    levels = {c: M.fit_levels(train, c) for c in cats}
    return F.array(*[F.col(f"`{c}`").cast("float") for c in nums],
                   *[F.array_position(F.array(*map(F.lit, levels[c])), M.encode_level(c, levels[c])).cast("float")
                     for c in cats])


def tune_frame(train: DataFrame, features: Sequence[str], trials: int = TRIALS, seed: int = 11, folds: int = 4,
               max_rows: int = TUNING_ROWS) -> tuple[DataFrame, B.BoostParams]:
    """Seeded random search for the best mean fold KS at 50% coverage over expanding time folds.

    Each trial is a setting without its number of trees: one fit scores all ``STAGES`` on its way, and the best of them
    counts.  Folds follow one after another.  After each but the last, the worse half of the trials still running is
    pruned.  Of more than ``max_rows`` train rows a sample with the same class ratio is used.
    """
    spark = train.sparkSession
    sample = T.sample_of(train, tuning_values(train, features), max_rows, seed)
    grid = list(itertools.product(*SEARCH_SPACE.values()))
    picked = random.Random(seed).sample(grid, min(trials, len(grid)))
    settings = [B.BoostParams(seed=seed + t, **dict(zip(SEARCH_SPACE, values))) for t, values in enumerate(picked)]
    scores: dict[tuple[int, int], list[float]] = {(t, trees): [] for t in range(len(settings)) for trees in STAGES}

    def best_stage(trial: int) -> tuple[float, int]:
        """Mean KS and number of trees (of equal ones the fewest, as a negative) of a trial's best stage."""
        return max((statistics.mean(scores[trial, trees]), -trees) for trees in STAGES)

    running = list(range(len(settings)))
    for fold in range(1, folds + 1):
        for r in T.staged_ks(spark, sample, [(t, settings[t]) for t in running], fold, folds, STAGES).collect():
            scores[r["trial"], r["trees"]].append(r["ks"])
        if fold < folds:
            running = sorted(running, key=best_stage, reverse=True)[:-(-len(running) // 2)]
        log.info("fold %d: %d trials go on", fold, len(running))
    best = max(running, key=best_stage)
    records = []
    for t, p in enumerate(settings):
        ks, trees = best_stage(t)
        p.max_iter = -trees
        records.append((t, p.max_iter, p.max_depth, p.step_size, p.subsampling_rate, p.min_instances_per_node,
                        len(scores[t, STAGES[0]]), ks, t not in running))
    table = spark.createDataFrame(records, "trial int, max_iter int, max_depth int, step_size double, "
                                           "subsampling_rate double, min_instances_per_node int, folds int, "
                                           "mean_ks double, pruned boolean")
    return table, settings[best]


def tune_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trials of a seeded search over boosted-tree settings on the quick features, by mean fold KS."""
    train = quick_split(spark, source_dir).filter(F.col("split") == "train")
    table, _ = tune_frame(train, QUICK_FEATURES)
    return table


# ---------------------------------------------------------------- the full model


def split_metrics(scored: DataFrame, split: str, threshold: float) -> dict:
    s = scored.select(F.col(M.LABEL).alias("y"), "p", "loan_id", "cutoff_date")
    counts = s.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("y") == 1).alias("pos")).first()
    if counts["rows"] == 0:
        return {"split": split, "rows": 0, "positives": 0, "roc_auc": 0.0, "average_precision": 0.0,
                "ks_at_50": 0.0, "threshold": threshold}
    auc = E.roc_auc_and_ap(s).first()
    ks = E.ks_at_coverage(s, 0.5).first()["ks"]
    return {"split": split, "rows": int(counts["rows"]), "positives": int(counts["pos"]),
            "roc_auc": float(auc["roc_auc"]), "average_precision": float(auc["average_precision"]),
            "ks_at_50": float(ks), "threshold": threshold}


# Band pairs compared by ratio a / (|b| + 1) and difference a - b.
WINDOW_PAIRS = (("max_dpd_w1", "max_dpd_w2"), ("max_dpd_w1", "max_dpd_w3"), ("max_dpd_w1", "max_dpd_w4"),
                ("max_dpd_w2", "max_dpd_w3"), ("max_dpd_w3", "max_dpd_w4"), ("days_w1", "days_w2"),
                ("days_w1", "days_w4"), ("days_w2", "days_w3"))


def model_cohort(src: Sources, cohort: DataFrame) -> DataFrame:
    """Cohort rows with their DPD profile and its band-pair ratios and differences."""
    return M.window_pair_features(quick_rows(src, cohort), WINDOW_PAIRS)


def feature_rows(src: Sources, cohort: DataFrame, family_names: Sequence[str] = families.ALL_FAMILIES,
                 path: str | None = None, refresh: bool = False, features: Sequence[str] | None = None) -> DataFrame:
    """Model inputs of cohort rows by name: the cohort, its DPD profile and the feature families (all their columns, or
    those in ``features``), whose tables are kept below ``path``."""
    return families.training_matrix_frame(src, model_cohort(src, cohort), family_names, path, refresh, features)


@dataclass(frozen=True)
class TrainingRows:
    """The stored feature vectors of every labelled cohort row, which all fits of all versions read."""

    vectors: DataFrame
    names: list[str]
    families: list[str]

    def named(self, rows: DataFrame, features: Sequence[str]) -> DataFrame:
        """``rows`` of the vectors with the given features as columns of their own."""
        at = {name: i for i, name in enumerate(self.names)}
        fixed = [c for c in rows.columns if c != "x"]
        return rows.select(*fixed, *[F.col("x")[at[c]].alias(c) for c in features if c in at])


def training_rows(spark: SparkSession, source_dir: str, family_names: Sequence[str] = families.ALL_FAMILIES) -> TrainingRows:
    """Vectors of the labelled cohort, with the features of every family in ``family_names``."""
    src = Sources(spark, source_dir)
    cohort = model_cohort(src, C.labelled_cohort(src.loan_daily, src.repayments))
    vectors, names = families.feature_vectors_frame(src, cohort, family_names)
    path = work_path(spark, "vectors")
    io.write_sized(vectors, path)
    return TrainingRows(spark.read.parquet(path), names, list(family_names))


def filled_features(train: DataFrame, names: Sequence[str], threshold: float = 0.8) -> list[str]:
    """The features whose share of NULL in the vectors of ``train`` is at most ``threshold``."""
    known = train.select(F.posexplode("x")).groupBy("pos").agg(F.avg(F.col("col").isNull().cast("int")).alias("share"))
    return [names[r["pos"]] for r in known.where(F.col("share") <= threshold).orderBy("pos").collect()]


def train_version(spark: SparkSession, source_dir: str, data: TrainingRows, until: dt.date | None = None,
                  top_n: int = 50, trials: int = TRIALS) -> tuple[str, list[dict]]:
    """Train a model on the cohort rows with a cutoff before ``until`` (all, if None) and register it.

    Split by time, prune null-heavy features, select, tune, fit, pick the threshold on validation, evaluate every split
    and save the bundle with its reports.  The version's date is the first day after the last label was known.  Returns
    the bundle's path and the metrics of each split.
    """
    rows = data.vectors if until is None else data.vectors.where(F.col("cutoff_date") < F.lit(until))
    version = (until or rows.agg(F.max("cutoff_date")).first()[0] + dt.timedelta(days=1)) + dt.timedelta(days=1)
    keys = ["loan_id", "cutoff_date"]
    rows = rows.join(M.temporal_split(rows.select(*keys)), keys)
    train = rows.where("split = 'train'")
    kept = filled_features(train, data.names)
    place = {name: i for i, name in enumerate(data.names)}
    priors = prior_importance_frame(train, kept, F.transform(F.lit([place[c] for c in kept]), lambda i: F.get("x", i)))
    categorical = [c for c, t in rows.dtypes if t == "string" and c in M.CATEGORICALS]
    chosen = select_features_frame(priors, lambda names: data.named(train, names), top_n - len(categorical))
    chosen = [r["feature"] for r in chosen.collect()] + categorical
    path = work_path(spark, "model_rows")
    io.write_sized(data.named(rows, chosen).select(*KEYS, M.LABEL, "split", *chosen), path)
    rows = spark.read.parquet(path)

    train = rows.where("split = 'train'")
    table, best = tune_frame(train, chosen, trials)
    # The search has found the number of trees, so validation rows are left for the threshold alone.
    result = B.fit(train, None, chosen, best)
    path = work_path(spark, "scored")
    io.write_sized(B.score(result.model, rows).select(*KEYS, M.LABEL, "split", "p"), path)
    scored = spark.read.parquet(path)
    sweep = E.threshold_sweep(scored.where("split = 'validation'").select(F.col(M.LABEL).alias("y"), "p"))
    threshold = float(E.best_threshold(sweep, 0.2).first()["threshold"])
    metrics = side_by_side(spark, lambda s: split_metrics(scored.where(F.col("split") == s), s, threshold), M.SPLITS)
    bundle = work_path(spark, "bundles", _bundle_key(source_dir, "full"))
    B.save_bundle(spark, bundle, result, threshold, {m["split"]: m for m in metrics},
                  {"dpd": 3, "families": data.families, "version": version.isoformat(),
                   "trials": [r.asDict() for r in table.collect()]})
    io.write_report(sweep, f"{bundle}/reports/threshold_sweep")
    test = scored.where("split = 'test'").select(F.col(M.LABEL).alias("y"), "p", "loan_id", "cutoff_date")
    io.write_report(E.decile_lift_ks(test), f"{bundle}/reports/decile_lift_ks")
    io.write_report(B.split_gain(spark, f"{bundle}/model", B.input_names(result)), f"{bundle}/reports/feature_importance")
    registry.register(spark, source_dir, version, bundle)
    return bundle, metrics


def train_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """The next-day roll model trained end to end on all feature families; one row of metrics per split."""
    _, metrics = train_version(spark, source_dir, training_rows(spark, source_dir))
    return spark.createDataFrame(metrics, "split string, rows bigint, positives bigint, roc_auc double, "
                                          "average_precision double, ks_at_50 double, threshold double")


# ---------------------------------------------------------------- scoring


def score_batch(spark: SparkSession, source_dir: str, run_date: str = "2024-06-30") -> DataFrame:
    """The scoring cohort's quick-model inputs aligned to the saved bundle and scored."""
    _, model, meta = quick_bundle(spark, source_dir)
    src = Sources(spark, source_dir)
    day = C.scoring_cohort(src.loan_daily, src.repayments, run_date, full=True)
    return B.score_with_bundle(model, meta, quick_rows(src, day))


LOG_FEATURES = ("tilldate_max_dpd", "edi", "amount_ratio")


def log_features(spark: SparkSession, source_dir: str, run_date: str = "2024-06-30", log_path: str | None = None
                 ) -> DataFrame:
    """The aligned model inputs of a run date appended to a feature log partitioned by cutoff date (a
    re-run replaces that day); returns the log's rows of that day."""
    src = Sources(spark, source_dir)
    day = C.scoring_cohort(src.loan_daily, src.repayments, run_date)
    aligned = M.align_schema(day, LOG_FEATURES)
    log_path = log_path or source_path(spark, "feature_log", source_dir)
    cutoff = dt.date.fromisoformat(run_date) - dt.timedelta(days=1)
    io.append_daily(aligned, log_path, day=cutoff)
    return io.daily_history(spark, log_path, aligned.schema, day=cutoff)


def score_day(spark: SparkSession, source_dir: str, run_date: str, refresh: bool) -> DataFrame:
    """Score the run date's cohort and publish the day.

    The newest registered model dated on or before the cutoff scores it.  When there is none, one is trained on the rows
    whose labels were known by then.

    The day's cohort and each of its feature families are stored as tables of their own.  Tables already stored for the
    day are used as they are and only missing ones are built; ``refresh`` builds all anew.  Predictions and the exact
    model inputs replace the day's earlier ones, also when the cohort is empty.
    """
    cutoff = dt.date.fromisoformat(run_date) - dt.timedelta(days=1)
    path = registry.newest(spark, source_dir, cutoff)
    if path is None:
        path, _ = train_version(spark, source_dir, training_rows(spark, source_dir), cutoff - dt.timedelta(days=1))
    model, meta = B.load_bundle(spark, path)
    src = Sources(spark, source_dir)
    day = C.scoring_cohort(src.loan_daily, src.repayments, run_date, dpd=int(meta.get("dpd", 3)), full=True)
    day = day.select(*KEYS, *[c for c in day.columns if c not in KEYS and c != M.LABEL])
    out_root = source_path(spark, "scoring", source_dir)
    matrix = feature_rows(src, day, meta["families"], f"{out_root}/families/{cutoff.isoformat()}", refresh,
                          meta["features"])
    preds = B.score_with_bundle(model, meta, matrix)
    io.append_daily(preds, f"{out_root}/predictions", day=cutoff)
    types = {c: "double" for c in meta["numeric"]}
    types.update({c: "string" for c in meta["categorical"]})
    io.append_daily(M.align_schema(matrix, meta["features"], KEYS, types), f"{out_root}/feature_log", day=cutoff)
    stored = io.daily_history(spark, f"{out_root}/predictions", preds.schema, day=cutoff)
    # A day's predictions grow with the cohort, so the CSV is written by every task, not funnelled into one file.
    io.write_csv(stored, f"{out_root}/reports/{cutoff.isoformat()}")
    summary = E.score_summary(stored).first()
    log.info("scored %s: %s", cutoff, summary.asDict() if summary else {})
    return stored


def daily_scoring(spark: SparkSession, source_dir: str, run_date: str = "2024-06-30") -> DataFrame:
    """The run date's cohort scored with the saved full model on newly built features; predictions, model inputs and a
    CSV report are published by cutoff date."""
    return score_day(spark, source_dir, run_date, refresh=True)


def score_day_reuse(spark: SparkSession, source_dir: str, run_date: str = "2024-06-30", refresh: bool = False
                    ) -> DataFrame:
    """The run date's cohort scored twice: once building what is not stored yet, once from the stored family tables
    alone.  Both probabilities are returned and agree, so a day can be scored again without its sources."""
    path = work_path(spark, "first_scores")
    io.write_parquet(score_day(spark, source_dir, run_date, refresh).select(
        *KEYS, F.col("risk_probability").alias("first_probability")), path)
    again = score_day(spark, source_dir, run_date, refresh=False)
    return spark.read.parquet(path).join(again, KEYS).select(
        *KEYS, "first_probability", "risk_probability", "risk_label", "threshold_used")


# ---------------------------------------------------------------- models over time


def scored_after(spark: SparkSession, data: TrainingRows, bundle: str, first: dt.date, name: str) -> tuple[DataFrame, float]:
    """Labelled cohort rows from ``first`` on with a saved model's scores ``p``, stored, and the model's threshold."""
    model, meta = B.load_bundle(spark, bundle)
    rows = data.named(data.vectors.where(F.col("cutoff_date") >= F.lit(first)), meta["features"])
    path = work_path(spark, name)
    io.write_sized(B.score(model, rows).select(*KEYS, F.col(M.LABEL).alias("y"), "p"), path)
    return spark.read.parquet(path), float(meta["threshold"])


def scoring_backtest(spark: SparkSession, source_dir: str, start: str = "2024-06-01", trials: int = TRIALS) -> DataFrame:
    """Daily scoring replayed from ``start`` on by a model that knows only earlier cohort days: what it flagged on each
    day, and how much of it rolled."""
    first = dt.date.fromisoformat(start)
    data = training_rows(spark, source_dir)
    bundle, _ = train_version(spark, source_dir, data, first, trials=trials)
    scored, threshold = scored_after(spark, data, bundle, first, "backtest")
    io.write_report(E.roc_auc_and_ap(scored), f"{bundle}/reports/backtest")
    flagged = F.col("p") >= F.lit(threshold)
    days = scored.groupBy("cutoff_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("y") == 1).alias("positives"), F.count_if(flagged).alias("flagged"),
        F.count_if(flagged & (F.col("y") == 1)).alias("caught"))
    return days.withColumns({
        "precision": F.coalesce(F.try_divide("caught", "flagged"), F.lit(0.0)),
        "recall": F.coalesce(F.try_divide("caught", "positives"), F.lit(0.0)), "threshold": F.lit(threshold)})


def model_decay(spark: SparkSession, source_dir: str, dates: Sequence[str] = ("2024-04-01", "2024-05-01", "2024-06-01"),
                trials: int = TRIALS) -> DataFrame:
    """A version of the model for each date, trained on the labels known by then, and how well it does in every later month."""
    data = training_rows(spark, source_dir)
    months = []
    for version in map(dt.date.fromisoformat, dates):
        bundle, _ = train_version(spark, source_dir, data, version - dt.timedelta(days=1), trials=trials)
        scored, threshold = scored_after(spark, data, bundle, version, "decay")
        scored = scored.withColumn("month", F.trunc("cutoff_date", "month"))
        months += [(version, r["month"], scored, threshold) for r in scored.select("month").distinct().collect()]

    def measured(item: tuple) -> tuple:
        version, month, scored, threshold = item
        m = split_metrics(scored.where(F.col("month") == F.lit(month)).withColumnRenamed("y", M.LABEL), "", threshold)
        both = 0 < m["positives"] < m["rows"]
        age = 12 * (month.year - version.year) + month.month - version.month
        return (version, month, age, m["rows"], m["positives"],
                *(m[c] if both else None for c in ("roc_auc", "average_precision", "ks_at_50")))

    return spark.createDataFrame(side_by_side(spark, measured, months),
                                 "version date, month date, age_months int, rows bigint, positives bigint, "
                                 "roc_auc double, average_precision double, ks_at_50 double")
