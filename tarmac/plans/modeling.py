"""Model jobs: training table, features, split, fit, evaluation, scoring.

Model rows (features plus split) are stored once per
job, so the split quotas, the indexer fits, the statistics
and the many L-BFGS passes read them instead of recomputing the cleaning,
joins and surrogate keys.  The fitted model is saved under the session's
shared checkpoint folder, keyed by the feeds folder; scoring jobs load it
from there.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import model as M
from tarmac.plans.pipeline import FlightWarehouse
from tarmac.sources.feeds import feed_path, read_feed
from tarmac.sources.sinks import replace_table, table_exists
from tarmac.sources.workdir import materialize_table, path_fingerprint, shared_dir

DEFAULT_LIMIT = 200_000


MODEL_FEEDS = ("flight_feed", "cancel_feed", "weather_feed", "airport_feed")


def feeds_key(spark: SparkSession, feeds_dir: str) -> str:
    """The feeds folder plus a fingerprint of its model inputs: a changed feed gives a new key."""
    base = feeds_dir if "://" in feeds_dir else os.path.abspath(feeds_dir)
    paths = [feed_path(spark, feeds_dir, n)[0] for n in MODEL_FEEDS]
    return f"{base}@{path_fingerprint(spark, paths)}"


def model_dir(spark: SparkSession, feeds_dir: str, test_size: float = 0.2, seed: int = 42,
              limit: int | None = None) -> str:
    """Where the delay model trained on the current content of ``feeds_dir`` with these parameters is saved."""
    return shared_dir(spark, "delay_model", f"{feeds_key(spark, feeds_dir)}|{test_size}|{seed}|{limit}")


def model_fact(p: FlightWarehouse) -> DataFrame:
    """The fact table, materialised once for the model jobs.

    Its surrogate keys read the values twice, and the model steps
    join the result with itself again (congestion, split ranks and quotas);
    a stored table keeps those plans small instead of nesting the whole
    pipeline several times over.
    """
    p.store_values()
    return materialize_table(p.fact_flights)


def training_table(spark: SparkSession, feeds_dir: str, limit: int | None = None) -> DataFrame:
    """Fact flights with weather and calendar attributes (13 columns)."""
    p = FlightWarehouse(spark, feeds_dir)
    return M.limit_rows(M.training_table(model_fact(p), p.dim_weather, p.dim_date), limit)


def limit_training_rows(spark: SparkSession, feeds_dir: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The training table capped at ``limit`` rows in flight-id order."""
    return training_table(spark, feeds_dir, limit)


def congestion(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Departures sharing each flight's day, airport and slot."""
    rows = M.congestion(training_table(spark, feeds_dir))
    return rows.select("flight_id", "flight_date_id", "dep_airport_id", "dep_time_label",
                       "num_departures_same_slot_airport")


def prepare_features(spark: SparkSession, feeds_dir: str, limit: int | None = None) -> DataFrame:
    """Complete model rows with congestion counted over them."""
    return M.prepare_features(training_table(spark, feeds_dir, limit))


def split_rows(spark: SparkSession, feeds_dir: str, test_size: float = 0.2, seed: int = 42,
               limit: int | None = None) -> DataFrame:
    """Model rows with their split, for the fit and the evaluation.

    The rows are a deterministic function of the feeds and the parameters,
    so they are written once as a table under the shared checkpoint folder,
    keyed by the feeds' fingerprint, and read by every later fit and scoring
    job.  Building them materialises the fact first (its surrogate keys read
    the cleaned flights twice) and the model rows next (the split reads them
    three times), which keeps each plan small.
    """
    key = f"{feeds_key(spark, feeds_dir)}|{test_size}|{seed}|{limit}"
    path = shared_dir(spark, "model_rows", key)
    if not table_exists(spark, path):
        features = materialize_table(prepare_features(spark, feeds_dir, limit))
        replace_table(M.stratified_split(features, test_size, seed), path)
    return spark.read.parquet(path)


def stratified_split(spark: SparkSession, feeds_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Row counts per split and label."""
    return M.split_counts(split_rows(spark, feeds_dir, test_size, seed)).select("split", M.LABEL, "rows")


def _metrics_row(scores: DataFrame) -> dict:
    tm = {r["threshold"]: r for r in M.threshold_metrics(scores).collect()}
    auc = M.roc_auc(scores).first()
    d = tm["default"]
    return {"accuracy": d["accuracy"], "precision": d["precision"], "recall": d["recall"],
            "roc_auc": auc["roc_auc"], "n_valid": auc["n_pos"] + auc["n_neg"]}


def train_model(spark: SparkSession, feeds_dir: str, test_size: float = 0.2, seed: int = 42,
                limit: int | None = None, path: str | None = None, max_iter: int = 1000) -> DataFrame:
    """Train, evaluate and save the model; returns one row of validation metrics."""
    rows = split_rows(spark, feeds_dir, test_size, seed, limit)
    train = rows.where(F.col("split") == "train")
    valid = rows.where(F.col("split") == "valid")
    model = M.fit(train, max_iter)
    scores = materialize_table(M.score(model, valid))
    metrics = _metrics_row(scores)
    metrics["n_train"] = train.count()
    M.save_bundle(spark, model, path or model_dir(spark, feeds_dir, test_size, seed, limit), metrics)
    return spark.createDataFrame(
        [(metrics["n_train"], metrics["n_valid"], metrics["accuracy"], metrics["precision"], metrics["recall"],
          metrics["roc_auc"])],
        "n_train bigint, n_valid bigint, accuracy double, precision double, recall double, roc_auc double")


def saved_model(spark: SparkSession, feeds_dir: str, path: str | None = None) -> PipelineModel:
    """The saved model for ``feeds_dir``; trained and saved first when none exists yet."""
    path = path or model_dir(spark, feeds_dir)
    try:
        return M.load_model(spark, path)
    except M.ModelNotFoundError:
        train_model(spark, feeds_dir, path=path).collect()
        return M.load_model(spark, path)


def _valid_rows(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return split_rows(spark, feeds_dir).where(F.col("split") == "valid")


def score_flights(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Probability and prediction for each validation row."""
    return M.score(saved_model(spark, feeds_dir), _valid_rows(spark, feeds_dir)).select(
        "flight_id", M.LABEL, "probability", "prediction")


def threshold_metrics(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Accuracy, precision and recall at several cut-offs."""
    return M.threshold_metrics(score_flights(spark, feeds_dir))


def roc_auc(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Exact ROC area of the validation scores, which are stored first, as the area reads them several times."""
    return M.roc_auc(materialize_table(score_flights(spark, feeds_dir)))


def roc_auc_binned(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Approximate ROC area from at most 1000 thresholds."""
    return M.roc_auc_binned(materialize_table(score_flights(spark, feeds_dir)))


def classification_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support."""
    return M.classification_report(score_flights(spark, feeds_dir))


def one_hot_features(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Indicator encoding of the categorical inputs learned from training rows (unseen values all zeros).

    The indicators are sparse vectors: written out, each row would grow with the number of airports.
    """
    model = saved_model(spark, feeds_dir)
    rows = split_rows(spark, feeds_dir)
    enc = M.encoded(model, rows, ["split"] + [f"{c}_oh" for c in M.CATEGORICAL])
    return enc.select("flight_id", "split", *[F.col(f"{c}_oh").alias(f"{c}_onehot") for c in M.CATEGORICAL])


def standardize_numeric(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Numeric inputs centred and scaled by the training mean and population deviation."""
    model = saved_model(spark, feeds_dir)
    rows = split_rows(spark, feeds_dir)
    return M.encoded(model, rows, ["split"] + [f"{c}_z" for c in M.NUMERIC])


def train_logreg(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Fitted coefficients of the logistic model, one row per encoded feature plus the intercept."""
    model = saved_model(spark, feeds_dir)
    lr = model.stages[-1]
    names = _feature_names(model)
    coef = lr.coefficients.toArray().tolist()
    rows = [("(intercept)", float(lr.intercept))] + [(n, float(c)) for n, c in zip(names, coef)]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def _feature_names(model: PipelineModel) -> list[str]:
    names = []
    indexer = next(s for s in model.stages if hasattr(s, "labelsArray"))
    for c, labels in zip(M.CATEGORICAL, indexer.labelsArray):
        names += [f"{c}={v}" for v in labels]
    return names + [f"{c} (scaled)" for c in M.NUMERIC]


def model_roundtrip(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Validation scores of the model beside those of the same model saved again, with its metrics, and reloaded."""
    path = os.path.join(model_dir(spark, feeds_dir), "roundtrip")
    valid = _valid_rows(spark, feeds_dir)
    fitted = saved_model(spark, feeds_dir)
    saved = M.score(fitted, valid).select("flight_id", F.col("probability").alias("probability_saved"))
    metrics = M.load_bundle_metadata(spark, model_dir(spark, feeds_dir)).get("metrics", {})
    M.save_bundle(spark, fitted, path, metrics)
    loaded = M.score(M.load_model(spark, path), valid).select(
        F.col("flight_id").alias("_fid"), F.col("probability").alias("probability_loaded"))
    return saved.join(loaded, saved["flight_id"] == loaded["_fid"], "inner").drop("_fid")


def score_all_flights(spark: SparkSession, feeds_dir: str, path: str | None = None) -> DataFrame:
    """Scores of every complete model row with the saved model (fails when none is saved at ``path``)."""
    model = M.load_model(spark, path or model_dir(spark, feeds_dir))
    rows = split_rows(spark, feeds_dir).drop("split")
    return M.score(model, rows).select("flight_id", "probability", "prediction")


def score_scenarios(spark: SparkSession, feeds_dir: str, path: str | None = None) -> DataFrame:
    """What-if probabilities for the scenario table (fails when no model is saved)."""
    model = M.load_model(spark, path or model_dir(spark, feeds_dir))
    scenarios = read_feed(spark, feeds_dir, "delay_scenarios", ["scenario_id"])
    return M.score_scenarios(model, scenarios)


def backtest_model(spark: SparkSession, feeds_dir: str, max_iter: int = 1000) -> DataFrame:
    """Fit on all flights before each calendar quarter and score the quarter's own: one row of metrics per quarter.

    This is how the model is used: it never sees flights later than those it
    scores.  Each fit is a new one, and the saved model stays as it is.
    """
    training = M.training_table(model_fact(p := FlightWarehouse(spark, feeds_dir)), p.dim_weather, p.dim_date)
    day = F.to_date(F.col("flight_date_id").cast("string"), "yyyyMMdd")
    rows = materialize_table(M.prepare_features(training, carry=("flight_date_id",)).withColumn("quarter", F.trunc(day, "quarter")))
    sizes = dict(sorted(map(tuple, rows.groupBy("quarter").count().collect())))
    found = []
    for quarter in list(sizes)[1:]:
        model = M.fit(rows.where(F.col("quarter") < F.lit(quarter)), max_iter)
        m = _metrics_row(materialize_table(M.score(model, rows.where(F.col("quarter") == F.lit(quarter)))))
        n_train = sum(n for q, n in sizes.items() if q < quarter)
        found.append((quarter, n_train, sizes[quarter], m["accuracy"], m["precision"], m["recall"], m["roc_auc"]))
    return spark.createDataFrame(found, "quarter_start date, n_train bigint, n_valid bigint, accuracy double, precision double, "
                                        "recall double, roc_auc double")


def write_scores(spark: SparkSession, feeds_dir: str, scores_dir: str, model_path: str | None = None) -> DataFrame:
    """Score all flights with the saved model and replace the table of scores at ``scores_dir``; returns that table."""
    replace_table(score_all_flights(spark, feeds_dir, model_path), scores_dir)
    return spark.read.parquet(scores_dir)
