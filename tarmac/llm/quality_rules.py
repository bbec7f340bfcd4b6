"""Document quality by a sparse rule ensemble.

Shallow trees over text statistics propose rules: every path from a root is a
conjunction of comparisons.  A lasso-penalised logistic regression over the
rules keeps the few that matter.  The result is a plain Spark column
expression, so scoring a corpus is one scan without Python.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.batches import SPACES, read_table, text_or_empty
from tarmac.sources.workdir import materialize

#: ``variety`` compares distinct with all words on a log scale, which hardly depends on a text's length.
STATISTICS = ("words", "distinct_share", "variety", "word_length", "symbol_share", "digit_share", "upper_share",
              "stop_share", "words_per_line")
#: Feature of a rule that always holds; it stands in when the trees find no split.
ALWAYS = ((0, ">", -1.0),)


def statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one column per name in :data:`STATISTICS`; NULL and empty texts get zeros."""
    value = text_or_empty(text)
    size = F.greatest(F.length(value), F.lit(1))

    def share(pattern: str) -> Column:
        return F.length(F.regexp_replace(value, pattern, "")) / size

    words = docs.withColumn("_words", F.split(F.lower(F.trim(value)), f"[{SPACES}]+"))
    counted = words.select(*docs.columns, F.size("_words").alias("_n"), F.size(F.array_distinct("_words")).alias("_d"),
                           (F.length(F.regexp_replace(value, r"[^\n]+", "")) + 1).alias("_lines"),
                           share(r"[\p{L}\p{N}\s.,;:'\"()?-]+").alias("symbol_share"),
                           share(r"[^0-9]+").alias("digit_share"), share(r"[^\p{Lu}]+").alias("upper_share"),
                           share(r"[^.,;:?]+").alias("stop_share"), F.length(value).alias("_size"))
    n = F.col("_n")
    filled = F.col("_size") > 0
    values = F.struct(
        F.when(filled, n.cast("double")).otherwise(0.0).alias("words"),
        F.when(filled, F.col("_d") / n).otherwise(0.0).alias("distinct_share"),
        F.when(filled, F.log1p("_d") / F.log1p("_n")).otherwise(0.0).alias("variety"),
        F.when(filled, F.col("_size") / n).otherwise(0.0).alias("word_length"),
        "symbol_share", "digit_share", "upper_share", "stop_share",
        F.when(filled, n / F.col("_lines")).otherwise(0.0).alias("words_per_line"))
    # Spark moves no expression across a generator, so each statistic is computed once however many rules use it.
    return counted.select(*docs.columns, F.inline(F.array(values)))


def tree_rules(description: str) -> list[tuple[tuple[int, str, float], ...]]:
    """Every path of the trees in Spark's textual description, as sorted ``(feature, "<=" or ">", value)`` tests.

    Tests of the same kind on one feature are merged into the tighter one.
    """
    rules, path = set(), []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if not found:
            continue
        depth = len(found[1])
        path = [(d, t) for d, t in path if d < depth] + [(depth, (int(found[2]), found[3], float(found[4])))]
        tight: dict[tuple[int, str], float] = {}
        for _, (feature, side, value) in path:
            old = tight.get((feature, side), value)
            tight[feature, side] = min(old, value) if side == "<=" else max(old, value)
        rules.add(tuple(sorted((f, s, v) for (f, s), v in tight.items())))
    return sorted(rules)


def rule_column(rule: tuple[tuple[int, str, float], ...]) -> Column:
    """1.0 where all tests of the rule hold, else 0.0."""
    holds = F.lit(True)
    for feature, side, value in rule:
        column = F.col(STATISTICS[feature])
        holds = holds & (column <= value if side == "<=" else column > value)
    return F.when(holds, 1.0).otherwise(0.0)


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules and an intercept; the score is the logistic function of their sum."""

    rules: tuple[tuple[tuple[int, str, float], ...], ...]
    weights: tuple[float, ...]
    intercept: float

    def score(self) -> Column:
        """Score between 0 and 1 over the statistics columns."""
        total = F.lit(self.intercept)
        for rule, weight in zip(self.rules, self.weights):
            total = total + rule_column(rule) * weight
        return 1.0 / (1.0 + F.exp(-total))


def labelled_sample(labels: DataFrame, limit: int) -> DataFrame:
    """``doc_id, label`` of about ``limit`` labelled documents outside the held-out fifth, chosen by a hash.

    Rows without an id or a label are ignored; a document labelled twice gets its smaller label.
    """
    usable = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1) & ~held_out())
              .groupBy("doc_id").agg(F.min("quality").cast("double").alias("label")))
    share = limit / max(1, usable.count())
    return usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(1.0, share) * (1 << 30)))


def held_out() -> Column:
    """True for the fifth of documents whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_rules(docs: DataFrame, labels: DataFrame, limit: int = 40_000, trees: int = 20, depth: int = 4,
              penalty: float = 1e-3, seed: int = 7) -> RuleModel:
    """Learn a :class:`RuleModel` from about ``limit`` labelled documents at most.

    The sample's ids are broadcast (``limit`` bounds them), so statistics are
    computed for these documents only.  With no labelled document the score is
    one half everywhere; with one class, it is near that class everywhere.
    """
    sample = docs.join(F.broadcast(labelled_sample(labels, limit)), "doc_id")
    rows = materialize(statistics(sample.select("label", "text")).select("label", *STATISTICS))
    classes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(classes) < 2:
        total = sum(classes.values())
        odds = (classes.get(1.0, 0) + 1) / (total - classes.get(1.0, 0) + 1)
        return RuleModel((), (), math.log(odds))
    features = rows.select("label", array_to_vector(F.array(*STATISTICS)).alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird").fit(features)
    rules = tree_rules(forest.toDebugString) or [ALWAYS]
    held = rows.select("label", array_to_vector(F.array(*map(rule_column, rules))).alias("features"))
    lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, standardization=False, maxIter=60).fit(held)
    kept = [(r, float(w)) for r, w in zip(rules, lasso.coefficients) if abs(w) > 1e-6]
    return RuleModel(tuple(r for r, _ in kept), tuple(w for _, w in kept), float(lasso.intercept))


def score_documents(docs: DataFrame, model: RuleModel, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` and ``predicted`` (1 from the threshold on); every row gets a score."""
    names = [c for c in docs.columns if c not in ("score", "predicted")]
    # Columns travel in a struct, so that none of them can clash with a statistic.
    packed = docs.select(F.struct(*names).alias("_row"), F.col("text"))
    scored = statistics(packed).select("_row", model.score().alias("score"))
    return scored.select("_row.*", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_accepted(docs: DataFrame, model: RuleModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores ``threshold`` or more, with all their columns, whatever their names."""
    packed = docs.select(F.struct(*docs.columns).alias("_row"), F.col("text"))
    return statistics(packed).select("_row", model.score().alias("_score")).where(F.col("_score") >= threshold).select("_row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the label table."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_rules(docs, read_table(spark, tables_dir, "labels"))
    return score_documents(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
