"""Late-departure model: training rows, features, split, fit, metrics.

The model is a ``pyspark.ml`` pipeline: categorical inputs are indexed in
alphabetical order and one-hot encoded (unseen values encode to all zeros),
numeric inputs are centred and scaled by statistics of the training rows that
are frozen into the pipeline, and a logistic regression minimises the summed
log-loss plus half the squared weight norm (``regParam = 1 / n_train``,
unstandardised, intercept unpenalised), with L-BFGS up to 1000 iterations.
Gradients are summed on the executors; only coefficients live on the driver.
"""

from __future__ import annotations

import json
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Bucketizer, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.numbering import DEFAULT_BUCKETS, number_rows

CATEGORICAL = ("dep_airport_id", "arr_airport_id", "airline_id", "dep_time_label", "month", "day_of_week",
               "is_weekend")
NUMERIC = ("tavg", "prcp", "wspd", "num_departures_same_slot_airport")
LABEL = "is_delayed_15"
SLOT_KEYS = ("flight_date_id", "dep_airport_id", "dep_time_label")
TRAINING_COLUMNS = ("flight_id", "flight_date_id", "dep_airport_id", "arr_airport_id", "airline_id",
                    "dep_time_label", "is_delayed_15", "tavg", "prcp", "wspd", "month", "day_of_week", "is_weekend")
FEATURE_COLUMNS = ("flight_id",) + CATEGORICAL + ("tavg", "prcp", "wspd", "num_departures_same_slot_airport", LABEL)
THRESHOLDS = ("0.3", "0.5", "0.7")


def training_table(fact: DataFrame, dim_weather: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Each fact flight with its weather (as doubles) and calendar attributes; unmatched fields NULL."""
    w = dim_weather.select(F.col("weather_id").alias("_w_id"),
                           *[F.col(c).cast("double").alias(c) for c in ("tavg", "prcp", "wspd")])
    d = dim_date.select(F.col("date_id").alias("_d_id"), "month", "day_of_week", "is_weekend")
    rows = (fact.join(w, fact["weather_id"] == F.col("_w_id"), "left")
            .join(d, F.col("flight_date_id") == F.col("_d_id"), "left"))
    return rows.select(*TRAINING_COLUMNS)


def limit_rows(rows: DataFrame, limit: int | None, order_col: str = "flight_id") -> DataFrame:
    """The first ``limit`` rows by ``order_col``, which numbers the rows from 1 (all rows when ``limit`` is None)."""
    return rows if limit is None else rows.where(F.col(order_col) <= int(limit))


def congestion(rows: DataFrame, out_col: str = "num_departures_same_slot_airport") -> DataFrame:
    """Add the number of rows sharing day, departure airport and slot label; NULL when a key is NULL.

    Counted with a partially aggregated group-by joined back on the slot key
    rather than a window, so a hub's busy slot is never one task's whole input.
    """
    keys = list(SLOT_KEYS)
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    counts = rows.where(complete).groupBy(*keys).agg(F.count(F.lit(1)).alias(out_col))
    right = counts.select(*[F.col(k).alias(f"_s_{k}") for k in keys], out_col)
    cond = [F.col(k) == F.col(f"_s_{k}") for k in keys]
    return rows.join(right, cond, "left").drop(*[f"_s_{k}" for k in keys])


def prepare_features(training: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Complete training rows (no NULL model input or label) with congestion counted over them; ``carry`` names columns to keep."""
    needed = [c for c in CATEGORICAL + ("tavg", "prcp", "wspd", LABEL)]
    complete = training.na.drop(subset=needed)
    return congestion(complete).select(*FEATURE_COLUMNS, *carry)


def split_quotas(rows: DataFrame, test_size: float = 0.2):
    """Validation quotas (true label, false label) as scalar subquery columns.

    v = ceil(test_size * n); each label gets floor(v * share) and the one
    remaining row, if any, goes to the label with the larger remainder (true on
    a tie).  Integer arithmetic keeps the quotas exact at any row count.
    """
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(LABEL)).alias("p"))
    v = F.ceil(F.lit(test_size) * F.col("n")).cast("decimal(38,0)")
    n = F.col("n").cast("decimal(38,0)")
    p = F.col("p").cast("decimal(38,0)")
    q = n - p
    vp0, vn0 = F.floor(v * p / n), F.floor(v * q / n)
    rp, rn = (v * p) - vp0 * n, (v * q) - vn0 * n
    extra = v - vp0 - vn0
    vp = vp0 + F.when((extra > 0) & (rp >= rn), extra).otherwise(F.lit(0))
    vn = vn0 + F.when((extra > 0) & (rp < rn), extra).otherwise(F.lit(0))
    quota = stats.where(F.col("n") > 0).select(vp.cast("long").alias("vp"), vn.cast("long").alias("vn"))
    return quota.select("vp").scalar(), quota.select("vn").scalar()


def stratified_split(rows: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` ('train' / 'valid') keeping the label shares.

    Within each label, rows are ranked by a seeded hash of ``flight_id``; the
    first quota rows are validation.  Ranks come from
    :func:`number_rows` with a range bucket on the hash's top bits, so the
    ranking is exact yet spread over many tasks (a window partitioned by the
    label alone would run on two).  The result depends only on the seed and
    the rows.
    """
    bits = (DEFAULT_BUCKETS - 1).bit_length()
    h = F.xxhash64(F.lit(seed), F.col("flight_id"))
    bucket = (F.shiftright(h, 64 - bits) + F.lit(1 << (bits - 1))).cast("int")
    ranked = number_rows(rows.withColumn("_split_h", h), "_split_rank", bucket, ["_split_h", "flight_id"],
                         group_cols=[LABEL], max_buckets=1 << bits)
    vp, vn = split_quotas(rows, test_size)
    quota = F.when(F.col(LABEL), vp).otherwise(vn)
    return ranked.withColumn("split", F.when(F.col("_split_rank") <= quota, F.lit("valid")).otherwise(F.lit("train"))) \
        .drop("_split_h", "_split_rank")


def split_counts(split_rows: DataFrame) -> DataFrame:
    """Rows per (split, label)."""
    return split_rows.groupBy("split", LABEL).agg(F.count(F.lit(1)).alias("rows"))


# ----------------------------------------------------------------------------- pipeline

def _as_text_stage() -> SQLTransformer:
    casts = ", ".join(f"CAST({c} AS STRING) AS {c}_txt" for c in CATEGORICAL)
    return SQLTransformer(statement=f"SELECT *, {casts}, CAST({LABEL} AS DOUBLE) AS label FROM __THIS__")


def numeric_stats(train: DataFrame) -> dict[str, tuple[float, float]]:
    """Training mean and population deviation (1 when 0 or undefined) of each numeric input."""
    row = train.agg(*[F.avg(c).alias(f"m_{c}") for c in NUMERIC],
                    *[F.stddev_pop(c).alias(f"s_{c}") for c in NUMERIC]).first()
    out = {}
    for c in NUMERIC:
        m = float(row[f"m_{c}"] or 0.0)
        s = row[f"s_{c}"]
        out[c] = (m, float(s) if s else 1.0)
    return out


def _scale_stage(stats: dict[str, tuple[float, float]]) -> SQLTransformer:
    exprs = ", ".join(f"(CAST({c} AS DOUBLE) - {m!r}) / {s!r} AS {c}_z" for c, (m, s) in stats.items())
    return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")


def build_pipeline(stats: dict[str, tuple[float, float]], reg_param: float, max_iter: int = 1000) -> Pipeline:
    """Encoding, scaling, assembly and logistic regression as one pipeline."""
    indexer = StringIndexer(inputCols=[f"{c}_txt" for c in CATEGORICAL], outputCols=[f"{c}_idx" for c in CATEGORICAL],
                            handleInvalid="keep", stringOrderType="alphabetAsc")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_oh" for c in CATEGORICAL], dropLast=True)
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + [f"{c}_z" for c in NUMERIC],
                                outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, maxIter=max_iter, tol=1e-6)
    return Pipeline(stages=[_as_text_stage(), indexer, encoder, _scale_stage(stats), assembler, lr])


def fit(train: DataFrame, max_iter: int = 1000) -> PipelineModel:
    """Fit the pipeline on training rows; statistics and categories come from these rows only."""
    n_train = train.count()
    if n_train == 0:
        raise ValueError("no training rows")
    model = build_pipeline(numeric_stats(train), 1.0 / n_train, max_iter).fit(train)
    # The training summary holds the session, which cannot be sent to executors once an Observation was used in it.
    model.stages[-1]._java_obj.setSummary(train.sparkSession._jvm.scala.Option.apply(None))
    return model


def score(model: PipelineModel, rows: DataFrame, keep=("flight_id", LABEL)) -> DataFrame:
    """Probability of a 15-minute delay and the default prediction (probability > 0.5)."""
    scored = model.transform(rows)
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select(*keep, prob.alias("probability")).withColumn("prediction", F.col("probability") > 0.5)


def encoded(model: PipelineModel, rows: DataFrame, stage_outputs: list[str]) -> DataFrame:
    """Rows transformed by the fitted pipeline without the final classifier."""
    partial = PipelineModel(stages=model.stages[:-1])
    return partial.transform(rows).select("flight_id", *stage_outputs)


# ----------------------------------------------------------------------------- metrics

def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def threshold_metrics(scores: DataFrame) -> DataFrame:
    """Accuracy, precision and recall at cut-offs 0.3 / 0.5 / 0.7 (>=) and for the default prediction."""
    y = F.col(LABEL)
    preds = {t: F.col("probability") >= F.lit(float(t)) for t in THRESHOLDS}
    preds["default"] = F.col("prediction")
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(y).alias("pos")]
    for i, (t, pr) in enumerate(preds.items()):
        aggs += [F.count_if(pr == y).alias(f"c{i}"), F.count_if(pr).alias(f"pt{i}"), F.count_if(pr & y).alias(f"tp{i}")]
    agg = scores.agg(*aggs)
    cells = [F.struct(F.lit(t).alias("threshold"), _ratio(F.col(f"c{i}"), F.col("n")).alias("accuracy"),
                      _ratio(F.col(f"tp{i}"), F.col(f"pt{i}")).alias("precision"),
                      _ratio(F.col(f"tp{i}"), F.col("pos")).alias("recall"),
                      F.col(f"pt{i}").cast("long").alias("predicted_true")) for i, t in enumerate(preds)]
    return agg.select(F.inline(F.array(*cells)))


def with_score_bin(scores: DataFrame, bins: int, out_col: str) -> DataFrame:
    """Add the number of the quantile bin, of at most ``bins``, that ``probability`` falls into."""
    cuts = scores.select(F.percentile_approx("probability", [i / bins for i in range(1, bins)], 10 * bins)).first()[0] or []
    # Equal bins would be uneven, as most scores lie near the base rate.
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    if len(splits) < 3:
        return scores.withColumn(out_col, F.lit(0.0))
    return Bucketizer(splits=splits, inputCol="probability", outputCol=out_col).transform(scores)


def roc_auc(scores: DataFrame, buckets: int = 1024) -> DataFrame:
    """Exact area under the ROC curve (ties count one half), as the Mann-Whitney statistic.

    Scores are first collapsed to (probability, positives, negatives); the
    count of negatives below each distinct probability comes from per-bucket
    totals (quantile bins of the probability, at most ``buckets`` rows) plus a
    running sum inside each bucket, so no step sorts all scores in one task.
    """
    y = F.col(LABEL)
    per_score = scores.groupBy("probability").agg(F.count_if(y).alias("pos"), F.count_if(~y).alias("neg"))
    per_score = with_score_bin(per_score, buckets, "_b")
    totals = per_score.groupBy("_b").agg(F.sum("neg").alias("_bneg"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_b", F.coalesce(F.sum("_bneg").over(before), F.lit(0)).alias("_neg_before_bucket"))
    inside = Window.partitionBy("_b").orderBy("probability").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (per_score.withColumn("_neg_before_in", F.coalesce(F.sum("neg").over(inside), F.lit(0)))
              .join(F.broadcast(offsets), "_b"))
    below = F.col("_neg_before_bucket") + F.col("_neg_before_in")
    agg = ranked.agg(F.sum(F.col("pos") * (below.cast("double") + F.col("neg") * 0.5)).alias("u"),
                     F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("u") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")))
    return agg.select(auc.alias("roc_auc"), F.coalesce(F.col("n_pos"), F.lit(0)).cast("long").alias("n_pos"),
                      F.coalesce(F.col("n_neg"), F.lit(0)).cast("long").alias("n_neg"))


def roc_auc_binned(scores: DataFrame, bins: int = 1000) -> DataFrame:
    """Approximate ROC area from at most ``bins`` thresholds: scores in one quantile bin count as ties."""
    binned = with_score_bin(scores, bins, "_bin").select(F.col("_bin").alias("probability"), LABEL)
    return roc_auc(binned).withColumnRenamed("roc_auc", "roc_auc_approx")


def classification_report(scores: DataFrame) -> DataFrame:
    """Per-class precision / recall / F1 / support, accuracy, macro and weighted averages."""
    y, pr = F.col(LABEL), F.col("prediction")
    a = scores.agg(F.count(F.lit(1)).alias("n"),
                   F.count_if(y & pr).alias("tp"), F.count_if(~y & ~pr).alias("tn"),
                   F.count_if(~y & pr).alias("fp"), F.count_if(y & ~pr).alias("fn"))
    tp, tn, fp, fn, n = (F.col(c) for c in ("tp", "tn", "fp", "fn", "n"))

    def f1(p: Column, r: Column) -> Column:
        return _ratio(2 * p * r, p + r)

    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    acc = _ratio(tp + tn, n)
    w = lambda v0, v1: _ratio(v0 * s0 + v1 * s1, n)  # support-weighted mean
    rows = [
        ("0", p0, r0, f1(p0, r0), s0),
        ("1", p1, r1, f1(p1, r1), s1),
        ("accuracy", acc, acc, acc, n),
        ("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1(p0, r0) + f1(p1, r1)) / 2, n),
        ("weighted avg", w(p0, p1), w(r0, r1), w(f1(p0, r0), f1(p1, r1)), n),
    ]
    cells = [F.struct(F.lit(k).alias("class_label"), p.alias("precision"), r.alias("recall"),
                      f.alias("f1"), s.cast("long").alias("support")) for k, p, r, f, s in rows]
    return a.select(F.inline(F.array(*cells)))


# ----------------------------------------------------------------------------- persistence

class ModelNotFoundError(FileNotFoundError):
    """No saved model at the given path."""


def _exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def save_bundle(spark, model: PipelineModel, path: str, metrics: dict) -> None:
    """Save the fitted pipeline (replacing an older one) and a JSON sidecar with feature lists and metrics."""
    model.write().overwrite().save(os.path.join(path, "pipeline"))
    meta = {"categorical_features": list(CATEGORICAL), "numeric_features": list(NUMERIC), "label": LABEL,
            "metrics": metrics}
    spark.createDataFrame([(json.dumps(meta, sort_keys=True),)], "bundle string").coalesce(1) \
        .write.mode("overwrite").text(os.path.join(path, "bundle"))


def load_model(spark, path: str) -> PipelineModel:
    """Load a saved pipeline; a path without a saved model is an error."""
    if not _exists(spark, os.path.join(path, "pipeline", "metadata")):
        raise ModelNotFoundError(f"no saved delay model at {path}")
    return PipelineModel.load(os.path.join(path, "pipeline"))


def load_bundle_metadata(spark, path: str) -> dict:
    """Feature lists and metrics saved beside the model."""
    if not _exists(spark, os.path.join(path, "bundle")):
        raise ModelNotFoundError(f"no saved delay model at {path}")
    return json.loads(spark.read.text(os.path.join(path, "bundle")).first()[0])


# ----------------------------------------------------------------------------- scenarios

def scenario_rows(scenarios: DataFrame) -> DataFrame:
    """Model rows for what-if scenarios: cleaned inputs, arrival = departure, month 1, Monday, weekday."""
    from tarmac.functions.text import clean_plain_code, strip_ws

    def name(column: str) -> Column:
        return F.nullif(strip_ws(F.col(column).cast("string")), F.lit("")).alias(column)

    airport = clean_plain_code(F.col("airport_id").cast("string"))
    rows = scenarios.select(
        F.col("scenario_id"), airport.alias("dep_airport_id"), airport.alias("arr_airport_id"),
        name("airline_id"), name("dep_time_label"),
        F.lit(1).alias("month"), F.lit(1).alias("day_of_week"), F.lit(False).alias("is_weekend"),
        F.col("tavg").cast("double").alias("tavg"), F.col("prcp").cast("double").alias("prcp"),
        F.col("wspd").cast("double").alias("wspd"),
        F.coalesce(F.col("num_departures_same_slot_airport").cast("long"), F.lit(1)).alias(
            "num_departures_same_slot_airport"),
        F.lit(False).alias(LABEL))
    complete = F.lit(True)
    for c in ("dep_airport_id", "airline_id", "dep_time_label", "tavg", "prcp", "wspd"):
        complete = complete & F.col(c).isNotNull()
    return rows.withColumn("complete", complete)


def score_scenarios(model: PipelineModel, scenarios: DataFrame) -> DataFrame:
    """Delay probability per scenario; NULL for incomplete ones.  Unseen values add nothing."""
    rows = scenario_rows(scenarios)
    scored = score(model, rows.where("complete"), keep=("scenario_id",))
    s = scored.select(F.col("scenario_id").alias("_sid"), "probability")
    out = rows.join(s, rows["scenario_id"] == s["_sid"], "left")
    return out.select("scenario_id", "complete",
                      F.when(F.col("complete"), F.col("probability")).alias("delay_probability"))
