"""Comparisons of loan models on held-out applications: kinds of default model, and ways to build a multiclass SVM."""

from __future__ import annotations

import json
import os

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.keys import hash_uniform
from sparkmine.ml import bayes, svm
from sparkmine.ml.evaluation import area_under_roc
from sparkmine.operators import features as fx
from sparkmine.plans.digit_models import confusion_matrix
from sparkmine.plans.loans import CATEGORIES, JOB_SVM_INPUTS, MEASURES, loans
from sparkmine.session import output_dir
from sparkmine.sources.sinks import write_job_table

# Weight of a misclassified application against a wide margin: with many inputs a small one keeps scores steady on new rows.
SVM_COST = 0.001


def part_of(key: str, valid: float, seed: int) -> Column:
    return F.when(hash_uniform(key, seed) < valid, "validate").otherwise("train")


def _filled(d: DataFrame, train: DataFrame) -> tuple[DataFrame, list[str]]:
    """Applications with missing measures as the training mean plus a flag, missing categories as a level, and the flags' names."""
    st = fx.column_stats(train, MEASURES)
    flags = [f"{c}_missing" for c in MEASURES if st[c]["n"] and train.where(F.col(c).isNull()).take(1)]
    return d.select(
        "loan_id", "part", "bad", *[F.coalesce(F.col(c).cast("double"), F.lit(st[c]["mean"] or 0.0)).alias(c) for c in MEASURES],
        *[F.col(f.removesuffix("_missing")).isNull().cast("double").alias(f) for f in flags],
        *[F.coalesce(F.col(c), F.lit(bayes.MISSING)).alias(c) for c in CATEGORIES]), flags


def _svm_scores(filled: DataFrame, flags: list[str], path: str) -> DataFrame:
    model = svm.BinarySVM.fit(filled.where("part = 'train'"), MEASURES + flags, "bad", c=SVM_COST, nominal=CATEGORIES)
    known = model.prep
    meta = json.dumps({"inputs": known.inputs, "means": known.means, "sds": known.sds, "levels": known.levels})
    spark = filled.sparkSession
    spark.createDataFrame([(meta, model.weights.tolist())], "meta string, weights array<double>").write.mode("overwrite").parquet(path)
    return filled.select("loan_id", "part", "bad", model.score().alias("score"))


def _forest_scores(filled: DataFrame, flags: list[str], path: str, seed: int) -> DataFrame:
    levels = fx.category_levels(filled.where("part = 'train'"), CATEGORIES)
    coded = {f"{c}={v}": F.when(F.col(c) == v, 1.0).otherwise(0.0) for c in CATEGORIES for v in levels[c]}
    wide = filled.select("loan_id", "part", "bad", *MEASURES, *flags, *[x.alias(n) for n, x in coded.items()])
    ready = VectorAssembler(inputCols=MEASURES + flags + list(coded), outputCol="x").transform(wide).select("loan_id", "part", "bad", "x")
    model = RandomForestClassifier(featuresCol="x", labelCol="bad", numTrees=60, maxDepth=8, seed=seed).fit(
        ready.where("part = 'train' AND bad IS NOT NULL"))
    model.write().overwrite().save(path)
    return model.transform(ready).select("loan_id", "part", "bad", vector_to_array("probability")[1].alias("score"))


def _bayes_scores(d: DataFrame, train: DataFrame, path: str) -> DataFrame:
    """Naive network over the measures in bins cut on the training part."""
    inputs = {**fx.equal_width_bins(train, MEASURES, 5), **{c: F.col(c) for c in CATEGORIES}}
    data = bayes.categorical(d, inputs, "bad", ["loan_id", "part"]).cache()
    net = bayes.BayesNet.fit(data.where("part = 'train' AND _c IS NOT NULL"), list(inputs), "_c", "naive")
    counts = [(*cell, n) for cell, n in net.counts.single.items()]
    d.sparkSession.createDataFrame(counts, "input string, level string, bad int, n long").write.mode("overwrite").parquet(path)
    return data.select("loan_id", "part", F.col("_c").alias("bad"), net.posterior().alias("score"))


def loan_default_champion(spark: SparkSession, data_dir: str, valid: float = 0.3, seed: int = 12345) -> DataFrame:
    """Every application scored by an SVM, a random forest and a Bayesian network, with the best model marked.

    All fills, bins, scaling and models are learned from the training part.
    The best model has the highest exact area under the ROC curve on the held-out
    part; the areas and error rates are written, and so are the models, with
    the chosen one's folder named in the ``chosen`` table.
    """
    d = loans(spark, data_dir).withColumn("part", part_of("loan_id", valid, seed)).cache()
    train = d.where("part = 'train'")
    filled, flags = _filled(d, train)
    filled = filled.cache()
    folder = output_dir(spark, "loan_default_champion")
    at = {m: os.path.join(folder, "models", m) for m in ("bayes", "forest", "svm")}
    scores = {"bayes": _bayes_scores(d, train, at["bayes"]), "forest": _forest_scores(filled, flags, at["forest"], seed),
              "svm": _svm_scores(filled, flags, at["svm"])}
    tagged = [x.select(F.lit(m).alias("model"), "loan_id", "part", "bad", "score") for m, x in scores.items()]
    scored = write_job_table(spark, tagged[0].unionByName(tagged[1]).unionByName(tagged[2]), "loan_default_champion", "scores")
    held_out = scored.where("part = 'validate' AND bad IS NOT NULL")
    cut = F.when(F.col("model") == "svm", 0.0).otherwise(0.5)
    missed = held_out.groupBy("model").agg(F.avg(((F.col("score") > cut).cast("int") != F.col("bad")).cast("double")).alias("misclassification"))
    report = write_job_table(spark, area_under_roc(held_out, ["model"], label="bad").join(missed, "model"), "loan_default_champion", "report")
    best = min(report.collect(), key=lambda r: (-(r["auc"] or 0.0), r["model"]), default=None)
    chosen = best["model"] if best else min(at)
    write_job_table(spark, spark.createDataFrame([(chosen, at[chosen])], "model string, path string"), "loan_default_champion", "chosen")
    return scored.select("model", "loan_id", "part", "score", (F.col("model") == chosen).cast("int").alias("chosen"))


def svm_method_comparison(spark: SparkSession, data_dir: str, valid: float = 0.3, seed: int = 12345) -> DataFrame:
    """Loan job predicted by one-vs-all, pairwise votes and the decision DAG, with the best method on held-out rows marked.

    The loan's reason enters as a category beside the numbers. Votes and DAG
    share their pair models. A confusion matrix per method and part is written
    over the job levels in name order, and the chosen method's models are saved.
    """
    needed = ["job", "reason", *JOB_SVM_INPUTS]
    d = loans(spark, data_dir).dropna(subset=needed).select("loan_id", *needed, part_of("loan_id", valid, seed).alias("part")).cache()
    train = d.where("part = 'train'")
    keep = ["loan_id", "part", "job"]
    rest = svm.OneVsRestSVM.fit(train, JOB_SVM_INPUTS, "job", nominal=["reason"])
    pairs = svm.PairwiseSVM.fit(train, JOB_SVM_INPUTS, "job", nominal=["reason"])
    none = F.lit(None).cast("array<int>")
    found = {"dag": pairs.walk_dag(d, keep).withColumn("votes", none), "one_vs_all": rest.predict(d, keep).withColumn("votes", none),
             "one_vs_one": pairs.vote(d, keep)}
    rows = [x.select(F.lit(m).alias("method"), "loan_id", "part", F.col("job").alias("actual"), "predicted", "votes") for m, x in found.items()]
    scored = write_job_table(spark, rows[0].unionByName(rows[1]).unionByName(rows[2]), "svm_method_comparison", "predictions")
    right = {m: 0 for m in found} | {r["method"]: r["n"] for r in scored.where("part = 'validate' AND actual = predicted").groupBy(
        "method").agg(F.count(F.lit(1)).alias("n")).collect()}
    chosen = min(right, key=lambda m: (-right[m], m))
    levels = F.array(*[F.lit(v) for v in pairs.levels]) if pairs.levels else F.array().cast("array<string>")
    code = lambda c: F.array_position(levels, F.col(c)).cast("int").alias(c)
    coded = scored.select("method", "part", code("actual"), code("predicted"))
    tables = [confusion_matrix(coded.where((F.col("method") == m) & (F.col("part") == p)), list(range(1, len(pairs.levels) + 1))).select(
        F.lit(m).alias("method"), F.lit(p).alias("part"), F.get(levels, F.col("actual") - 1).alias("actual"),
        F.get(levels, F.col("predicted") - 1).alias("predicted"), "n") for m in found for p in ("train", "validate")]
    whole = tables[0]
    for t in tables[1:]:
        whole = whole.unionByName(t)
    write_job_table(spark, whole, "svm_method_comparison", "confusion")
    (rest if chosen == "one_vs_all" else pairs).save(spark, os.path.join(output_dir(spark, "svm_method_comparison"), "model"))
    return scored.withColumn("chosen", (F.col("method") == chosen).cast("int"))
