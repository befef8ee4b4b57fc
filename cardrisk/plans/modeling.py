"""Model jobs: fitting, weekly retraining, scoring, bundles, importances and explanations.

Every job starts from the training feature matrix of one lake.  The matrix
(and the lookups and fill values learned with it) is built once per
application and lake and saved to the shared checkpoint folder; the fitted
model is kept per lake, file listing and boosting settings, so the jobs that
need "the model of this lake" share one fit.

Model bundles live in a registry folder: the ``cardrisk.model.registry``
setting when the session names one, else ``model-registry`` below the shared
checkpoint folder, with one subfolder per lake.
"""

from __future__ import annotations

import hashlib
import logging
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cardrisk import schema as S
from cardrisk.functions.messages import decode_values
from cardrisk.ml import bundle as B
from cardrisk.ml import model as ML
from cardrisk.ml.explain import explain
from cardrisk.ml.runlog import append_run_log, evaluation_row, run_log_rows
from cardrisk.operators import impute as I
from cardrisk.operators import metrics as M
from cardrisk.operators.lookups import attach_lookups
from cardrisk.operators.ordering import TEST, TRAIN, VALIDATION, time_split
from cardrisk.operators.sampling import sample_capped, undersample
from cardrisk.plans.features import feature_frame
from cardrisk.plans.sampling import numbered_train, oversampled
from cardrisk.plans.training import split_features, training_matrix
from cardrisk.session import cut_lineage, list_files, path_exists, shared_dir
from cardrisk.sources.lake import overwrite_table, read_raw_transactions, table_path
from cardrisk.sources.messages import message_batch

log = logging.getLogger(__name__)

REGISTRY_CONF = "cardrisk.model.registry"
PREDICTIONS_TABLE = "fraud_predictions"
EXPLAIN_ROWS = 2000
SWEEP = (0.5, 0.999, 400)
PARALLEL_FITS = 8
#: Leaf penalty of strategies that name none.
DEFAULT_L2 = 3.0

_memo: dict[tuple, object] = {}


def lake_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """A digest of the history's file listing; a new or replaced file changes it."""
    return hashlib.sha1("\n".join(list_files(spark, table_path(data_dir, "txn_lake"))).encode()).hexdigest()[:16]


def registry_dir(spark: SparkSession, data_dir: str) -> str:
    base = spark.conf.get(REGISTRY_CONF, None) or f"{shared_dir(spark)}/model-registry"
    lake = hashlib.sha1(table_path(data_dir, "txn_lake").encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/{lake}"


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`split_features` of the lake, built once per application and file listing."""
    key = ("features", spark.sparkContext.applicationId, data_dir, lake_fingerprint(spark, data_dir))
    if key not in _memo:
        _memo[key] = split_features(spark, data_dir)
    return _memo[key]


def numbered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`model_features` with each row's place in time order as ``row_index``."""
    key = ("numbered", spark.sparkContext.applicationId, data_dir, lake_fingerprint(spark, data_dir))
    if key not in _memo:
        _memo[key] = cut_lineage(time_split(model_features(spark, data_dir).drop("split")))
    return _memo[key]


def model_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[str, DataFrame], dict]:
    """(matrix, lookups, fills) of the lake, built once per application and file listing."""
    key = ("inputs", spark.sparkContext.applicationId, data_dir, lake_fingerprint(spark, data_dir))
    if key not in _memo:
        matrix, lookups, fills = training_matrix(model_features(spark, data_dir))
        _memo[key] = (cut_lineage(matrix), {k: cut_lineage(v) for k, v in lookups.items()}, fills)
    return _memo[key]


def fitted_model(spark: SparkSession, data_dir: str, params: ML.BoostParams = ML.BoostParams(), refit: bool = False) -> ML.FraudModel:
    """The lake's model for ``params``.  ``refit`` fits it anew in any case.

    A model saved earlier for the same file listing and settings is loaded
    instead of refitted (the fit is seeded, so it would come out the same).
    """
    fingerprint = lake_fingerprint(spark, data_dir)
    key = ("model", spark.sparkContext.applicationId, data_dir, fingerprint, params)
    if key in _memo and not refit:
        return _memo[key]
    digest = hashlib.sha1(f"{fingerprint}|{sorted(params.as_dict().items())}".encode()).hexdigest()[:16]
    path = f"{registry_dir(spark, data_dir)}/fits/{digest}"
    if not refit and path_exists(spark, f"{path}/facts/_SUCCESS"):
        _memo[key] = ML.load(spark, path)
    else:
        matrix, _, _ = model_inputs(spark, data_dir)
        _memo[key] = ML.fit(matrix, params)
        if not path_exists(spark, path):
            ML.save(spark, _memo[key], path)
    return _memo[key]


def train_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the boosted trees (early-stopped on validation) and score every test-split row."""
    matrix, _, _ = model_inputs(spark, data_dir)
    model = fitted_model(spark, data_dir)
    scored = ML.score(model, matrix.filter(F.col("split") == TEST), ["trans_num", "is_fraud"])
    return scored.select("trans_num", "is_fraud", "fraud_probability")


def split_counts(matrix: DataFrame) -> dict[str, int]:
    rows = matrix.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()
    counts = {r["split"]: int(r["n"]) for r in rows}
    return {s: counts.get(s, 0) for s in (TRAIN, VALIDATION, TEST)}


RETRAIN_SCHEMA = (
    "run_id string, n_train bigint, n_val bigint, n_test bigint, threshold double, auc double, "
    "precision double, recall double, f1 double, tn bigint, fp bigint, fn bigint, tp bigint"
)


def save_version(spark: SparkSession, data_dir: str, model: ML.FraudModel, inputs: tuple[DataFrame, dict[str, DataFrame], dict],
                 params: ML.BoostParams, **facts) -> B.Bundle:
    """Tune the cutoff on validation, measure on test, save a new bundle version and append the run to the run log.

    The current pointer stays where it is.  The bundle's facts hold the result row.
    """
    matrix, lookups, fills = inputs
    counts = split_counts(matrix)
    validation = ML.score(model, matrix.filter(F.col("split") == VALIDATION), ["is_fraud"])
    threshold = float(M.threshold_sweep(validation, *SWEEP).first()["best_threshold"])
    test = cut_lineage(ML.score(model, matrix.filter((F.col("split") == TEST) & F.col("is_fraud").isNotNull()), ["is_fraud"]))
    metrics = evaluation_row(test, threshold).first().asDict()
    version = B.new_version()
    result = {"run_id": version, "n_train": counts[TRAIN], "n_val": counts[VALIDATION], "n_test": counts[TEST],
              "threshold": threshold, **metrics}
    facts = {"lake": lake_fingerprint(spark, data_dir), "params": params.as_dict(), "rounds": len(model.trees), "result": result, **facts}
    saved = B.save_bundle(spark, registry_dir(spark, data_dir), model, S.MODEL_FEATURES, threshold, lookups, fills, facts, version)
    one = spark.createDataFrame([result], RETRAIN_SCHEMA)
    append_run_log(run_log_rows(version, {**params.as_dict(), "threshold": threshold}, one))
    return saved


def weekly_retrain(spark: SparkSession, data_dir: str, params: ML.BoostParams = ML.BoostParams()) -> B.Bundle:
    """Features, split, train-only lookups and fills, fit, tuned cutoff, test metrics, run log, and a new current bundle."""
    inputs = model_inputs(spark, data_dir)
    saved = save_version(spark, data_dir, fitted_model(spark, data_dir, params, refit=True), inputs, params)
    B.set_current(spark, registry_dir(spark, data_dir), saved.version)
    return saved


def weekly_retrain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: run id, split sizes, tuned cutoff and test metrics of a fresh retrain."""
    bundle = weekly_retrain(spark, data_dir)
    return spark.createDataFrame([bundle.facts["result"]], RETRAIN_SCHEMA)


def current_bundle(spark: SparkSession, data_dir: str) -> B.Bundle:
    """The registry's current bundle for this lake, retraining first when it has none for these files."""
    registry = registry_dir(spark, data_dir)
    if B.current_version(spark, registry):
        bundle = B.load_bundle(spark, registry)
        if bundle.facts.get("lake") == lake_fingerprint(spark, data_dir):
            return bundle
    weekly_retrain(spark, data_dir)
    return B.load_bundle(spark, registry)


def model_rows(raw: DataFrame, bundle: B.Bundle) -> DataFrame:
    """Raw transaction rows turned into the bundle's model inputs; features are built over ``raw`` itself."""
    return bundle_inputs(feature_frame(raw), bundle)


def bundle_inputs(featured: DataFrame, bundle: B.Bundle) -> DataFrame:
    """Feature rows with the bundle's lookups and fill values, which never come from the rows being scored."""
    featured = attach_lookups(featured, bundle.lookups)
    filled = I.apply_fill_values(featured, bundle.fills, S.NUMERIC_FEATURES, S.CATEGORICAL_FEATURES)
    B.require_features(filled, bundle.features)
    return filled


def score_with_bundle(rows: DataFrame, bundle: B.Bundle, keep: list[str]) -> DataFrame:
    """``keep`` plus fraud_probability and is_fraud_predicted at the bundle's cutoff."""
    scored = ML.score(bundle.model, rows, keep)
    return scored.select(*keep, "fraud_probability",
                         M.flag(F.col("fraud_probability"), bundle.threshold).alias("is_fraud_predicted"))


def live_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live topic's messages decoded into raw rows (every message, resends included)."""
    return decode_values(message_batch(spark, table_path(data_dir, "txn_messages")))


def score_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the live rows with the current bundle and save the ``fraud_predictions`` table."""
    bundle = current_bundle(spark, data_dir)
    scored = score_with_bundle(model_rows(live_rows(spark, data_dir), bundle), bundle, ["trans_num"])
    saved = overwrite_table(scored, PREDICTIONS_TABLE, spark)
    summary = M.scoring_summary(saved, bundle.threshold).first()
    log.info("scored %s rows, %s alerts at cutoff %s", summary["rows_scored"], summary["alerts"], summary["cutoff"])
    return saved


def model_bundle_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the current bundle by version and by pointer and rescore the test split with both."""
    bundle = current_bundle(spark, data_dir)
    if "known_until" in bundle.facts:
        # A promoted older model was fitted on fewer rows than the one it is compared with below.
        bundle = weekly_retrain(spark, data_dir)
    registry = registry_dir(spark, data_dir)
    by_version = B.load_bundle(spark, registry, bundle.version)
    by_pointer = B.load_bundle(spark, registry)
    for other in (by_version, by_pointer):
        if (other.version, other.features, other.threshold) != (bundle.version, bundle.features, bundle.threshold):
            raise AssertionError("bundle loaded by version and by pointer differ")
    matrix, _, _ = model_inputs(spark, data_dir)
    test = matrix.filter(F.col("split") == TEST)
    original = fitted_model(spark, data_dir, ML.BoostParams(**bundle.facts["params"]))
    scored, scores = test.select(*S.MODEL_FEATURES), []
    for name, model in {"original": original, "by_version": by_version.model, "by_pointer": by_pointer.model}.items():
        # Each model adds its score to the row, so the scores need no join.
        scored = ML.score(model, scored, [*S.MODEL_FEATURES, *scores]).withColumnRenamed("fraud_probability", name).drop("margin")
        scores.append(name)
    differ = ~(F.col("original").eqNullSafe(F.col("by_version")) & F.col("original").eqNullSafe(F.col("by_pointer")))
    counts = scored.agg(F.count(F.lit(1)).alias("n_scored"), F.count_if(differ).alias("n_differ"))
    return counts.select(
        F.lit(bundle.version).alias("version"),
        F.array(*[F.lit(f) for f in bundle.features]).alias("features"),
        F.lit(bundle.threshold).alias("threshold"),
        "n_scored", "n_differ",
    )


def feature_importance_job(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` features by the model's split-gain importance (normalised over all 25)."""
    model = fitted_model(spark, data_dir)
    rows = spark.createDataFrame(ML.importances(model), "feature string, importance double")
    order = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    ranked = rows.withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= top).select("rank", "feature", "importance")


def explain_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree Shapley attributions for up to 2,000 test rows drawn by seeded hash."""
    matrix, _, _ = model_inputs(spark, data_dir)
    model = fitted_model(spark, data_dir)
    test = matrix.filter(F.col("split") == TEST).select("trans_num", *S.MODEL_FEATURES)
    return explain(model, sample_capped(test, EXPLAIN_ROWS), ["trans_num"])


def explain_summary(explained: DataFrame, features: list[str] = S.MODEL_FEATURES) -> DataFrame:
    """Features ranked by mean absolute attribution over the explained rows."""
    long = explained.select(F.posexplode("attributions").alias("pos", "value"))
    means = long.groupBy("pos").agg(F.avg(F.abs("value")).alias("mean_abs"))
    names = F.array(*[F.lit(f) for f in features])
    named = means.select(F.element_at(names, F.col("pos") + 1).alias("feature"), "mean_abs")
    order = Window.orderBy(F.col("mean_abs").desc(), F.col("feature").asc())
    return named.withColumn("rank", F.row_number().over(order)).select("rank", "feature", "mean_abs")


def explain_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute attribution per feature over the explained test rows."""
    return explain_summary(explain_rows_job(spark, data_dir))


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bundle's scores for the labelled history rebuilt from raw rows (a check of :func:`model_rows`)."""
    bundle = current_bundle(spark, data_dir)
    raw = read_raw_transactions(spark, table_path(data_dir, "txn_lake"))
    return score_with_bundle(model_rows(raw, bundle), bundle, ["trans_num"])


STRATEGIES_TABLE = "train_strategies"
STRATEGY_SCHEMA = ("strategy_id int, name string, auc double, precision double, recall double, "
                   "f1 double, threshold double")


def resampled_train(train: DataFrame, over: float, under: float, seed: int = 42) -> DataFrame:
    """The rows of :func:`numbered_train` with frauds added up to ``over`` and legitimate rows drawn down to ``under``."""
    # Drawing reads the grown rows several times, so they are saved first.
    grown = cut_lineage(oversampled(train, over, seed=seed).drop("is_synthetic"))
    return cut_lineage(undersample(grown, under, seed, label="is_fraud").drop("row_index"))


def compare_strategies(spark: SparkSession, data_dir: str, strategies: DataFrame) -> DataFrame:
    """One model per strategy; cutoff tuned on validation, metrics on labelled test rows."""
    matrix, _, _ = model_inputs(spark, data_dir)
    train = matrix.filter((F.col("split") == TRAIN) & F.col("is_fraud").isNotNull())
    label_counts = train.agg(F.count_if(F.col("is_fraud") == 1).alias("f"),
                             F.count_if(F.col("is_fraud") == 0).alias("l")).first()
    imbalance = float(label_counts["l"]) / float(label_counts["f"]) if label_counts["f"] else 1.0
    labelled_test = matrix.filter((F.col("split") == TEST) & F.col("is_fraud").isNotNull())
    defaults = ML.BoostParams()
    rows = [r.asDict() for r in strategies.orderBy("strategy_id").collect()]
    ratios = {(s.get("oversample_ratio"), s.get("undersample_ratio")) for s in rows}
    ratios = [r for r in ratios if None not in r]
    numbered = numbered_train(matrix) if ratios else None
    resampled = {r: resampled_train(numbered, *map(float, r)) for r in ratios}

    def training_rows(ratios: tuple, pos_weight: float) -> DataFrame:
        rows = ML.fitting_rows(matrix, pos_weight)
        if ratios not in resampled:
            return rows
        return ML.fitting_rows(resampled[ratios], pos_weight, with_validation=False).unionByName(rows.filter(F.col(ML.IS_VALIDATION_COL)))

    def evaluate(s: dict) -> dict:
        pos_weight = float(s["pos_weight"]) if s.get("pos_weight") is not None else imbalance
        params = ML.BoostParams(
            max_depth=int(s.get("max_depth") or defaults.max_depth),
            learning_rate=float(s.get("learning_rate") or defaults.learning_rate),
            max_rounds=int(s.get("max_rounds") or defaults.max_rounds),
            pos_weight=pos_weight,
            l2_leaf=float(s["l2_leaf"]) if s.get("l2_leaf") is not None else DEFAULT_L2,
        )
        model = ML.fit(matrix, params, training_rows((s.get("oversample_ratio"), s.get("undersample_ratio")), pos_weight))
        validation = ML.score(model, matrix.filter(F.col("split") == VALIDATION), ["is_fraud"])
        threshold = float(M.threshold_sweep(validation, *SWEEP).first()["best_threshold"])
        test = cut_lineage(ML.score(model, labelled_test, ["is_fraud"]))
        metrics = evaluation_row(test, threshold).first().asDict()
        return {"strategy_id": int(s["strategy_id"]), "name": s["name"], "threshold": threshold,
                **{name: metrics[name] for name in ("auc", "precision", "recall", "f1")}}

    # On a small history a fit runs in few tasks, so fits side by side fill the cluster.
    with ThreadPool(PARALLEL_FITS) as pool:
        out = pool.map(inheritable_thread_target(evaluate), rows, chunksize=1)
    return spark.createDataFrame(out, STRATEGY_SCHEMA)


def compare_strategies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighting and resampling strategies from the strategies table, compared on test metrics."""
    strategies = spark.read.parquet(table_path(data_dir, STRATEGIES_TABLE))
    return compare_strategies(spark, data_dir, strategies)
