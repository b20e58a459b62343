"""Home-equity loan application jobs: imputation, encodings, profiles, splits and clustering."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmine.functions.keys import hash_uniform
from sparkmine.ml import bayes, svm
from sparkmine.ml.cluster import assign, fit_kmeans, relabel_by_centre
from sparkmine.operators import features as fx
from sparkmine.operators.ordering import join_null_safe, running_sums
from sparkmine.operators.profile import group_quantiles, moments
from sparkmine.operators.compare import compare_tables
from sparkmine.session import output_dir
from sparkmine.sources.files import read_inferred, read_xml, write_xml
from sparkmine.sources.sinks import write_job_table
from sparkmine.sources.tables import read_table

# Loan measures, in the order the profile and correlation reports use.
MEASURES = ["loan", "mortdue", "value", "yoj", "derog", "delinq", "clage", "ninq", "clno", "debtinc"]
# Numeric inputs other than the loan amount, which is never missing.
NUMERIC_INPUTS = ["loan", "mortdue", "value", "yoj", "derog", "delinq", "clage", "ninq", "clno", "debtinc"]
CATEGORIES = ["reason", "job"]


def loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_applications")


# DuckDB statement: column means for missing numbers, an explicit level for missing text.
IMPUTE_SIMPLE_SQL = """
SELECT loan_id, bad, coalesce(CAST(loan AS DOUBLE), (SELECT avg(loan) FROM loan_applications)) AS loan, coalesce(CAST(mortdue AS DOUBLE), (SELECT avg(mortdue) FROM loan_applications)) AS mortdue, coalesce(CAST(value AS DOUBLE), (SELECT avg(value) FROM loan_applications)) AS value, CASE WHEN reason IS NULL OR trim(reason) = '' THEN '_MISSING_' ELSE reason END AS reason, CASE WHEN job IS NULL OR trim(job) = '' THEN '_MISSING_' ELSE job END AS job, coalesce(CAST(yoj AS DOUBLE), (SELECT avg(yoj) FROM loan_applications)) AS yoj, coalesce(CAST(derog AS DOUBLE), (SELECT avg(derog) FROM loan_applications)) AS derog, coalesce(CAST(delinq AS DOUBLE), (SELECT avg(delinq) FROM loan_applications)) AS delinq, coalesce(CAST(clage AS DOUBLE), (SELECT avg(clage) FROM loan_applications)) AS clage, coalesce(CAST(ninq AS DOUBLE), (SELECT avg(ninq) FROM loan_applications)) AS ninq, coalesce(CAST(clno AS DOUBLE), (SELECT avg(clno) FROM loan_applications)) AS clno, coalesce(CAST(debtinc AS DOUBLE), (SELECT avg(debtinc) FROM loan_applications)) AS debtinc
FROM loan_applications
"""


def impute_simple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column mean for missing numbers; '_MISSING_' for missing or blank categories."""
    d = loans(spark, data_dir)
    st = fx.column_stats(d, NUMERIC_INPUTS)
    nums = [F.coalesce(F.col(c).cast("double"), F.lit(st[c]["mean"]).cast("double")).alias(c) for c in NUMERIC_INPUTS]
    cats = {c: F.when(F.col(c).isNull() | (F.trim(F.col(c)) == ""), F.lit("_MISSING_")).otherwise(F.col(c)) for c in CATEGORIES}
    out = d.select("loan_id", "bad", *nums, *[e.alias(c) for c, e in cats.items()])
    return out.select("loan_id", "bad", "loan", "mortdue", "value", "reason", "job", "yoj", "derog", "delinq",
                      "clage", "ninq", "clno", "debtinc")


def impute_distribution(spark: SparkSession, data_dir: str, seed: int = 12345, max_missing: float = 0.5) -> DataFrame:
    """Missing numbers drawn from each column's observed values (columns over half missing are kept as is)."""
    d = loans(spark, data_dir)
    cols = [c for c in NUMERIC_INPUTS if c != "loan"]
    total = d.count()
    st = fx.column_stats(d, cols)
    fill = [c for c in cols if total and (total - st[c]["n"]) / total <= max_missing and st[c]["n"] > 0]
    drawn = fx.draw_observed(d, "loan_id", fill, seed)
    wide = drawn.groupBy("loan_id").pivot("column_name", fill).agg(F.first("_drawn"))
    renamed = wide.select("loan_id", *[F.col(c).alias(f"_d_{c}") for c in fill])
    j = d.join(renamed, "loan_id", "left")
    return j.select("loan_id", *[
        (F.coalesce(F.col(c).cast("double"), F.col(f"_d_{c}")) if c in fill else F.col(c).cast("double")).alias(c)
        for c in cols
    ])


def impute_tree(spark: SparkSession, data_dir: str, max_depth: int = 6, min_leaf: int = 5) -> DataFrame:
    """Missing job predicted by a depth-6 classification tree on the other inputs.

    Missing numeric inputs go to a value below every observed one and missing
    reasons to their own level, so the tree can route missing values apart.
    """
    d = loans(spark, data_dir)
    st = fx.column_stats(d, NUMERIC_INPUTS)
    filled = d.select(
        "loan_id", "job",
        *[F.coalesce(F.col(c).cast("double"), F.lit((st[c]["min"] or 0.0) - 1e6)).alias(c) for c in NUMERIC_INPUTS],
        F.coalesce(F.col("reason"), F.lit("_MISSING_")).alias("reason"),
    )
    reason_ix = StringIndexer(inputCol="reason", outputCol="reason_ix", handleInvalid="keep").fit(filled)
    job_ix = StringIndexer(inputCol="job", outputCol="label", handleInvalid="skip").fit(filled.where(F.col("job").isNotNull()))
    assembled = VectorAssembler(inputCols=NUMERIC_INPUTS + ["reason_ix"], outputCol="features").transform(reason_ix.transform(filled))
    train = job_ix.transform(assembled.where(F.col("job").isNotNull()))
    tree = DecisionTreeClassifier(maxDepth=max_depth, minInstancesPerNode=min_leaf, seed=12345, maxBins=64).fit(train)
    levels = job_ix.labels
    level_of = F.create_map(*[x for i, lv in enumerate(levels) for x in (F.lit(float(i)), F.lit(lv))])
    scored = tree.transform(assembled)
    return scored.select("loan_id", F.coalesce(F.col("job"), level_of[F.col("prediction")]).alias("job_filled"))


# DuckDB statement: +1/-1 level indicators of job and reason, and the second level of bad.
SIGNED_DUMMIES_SQL = """
SELECT loan_id, 'job' AS input, lv AS level,
       CASE WHEN job IS NULL THEN NULL WHEN job = lv THEN 1 ELSE -1 END AS value
FROM loan_applications, (SELECT DISTINCT job AS lv FROM loan_applications WHERE job IS NOT NULL)
UNION ALL
SELECT loan_id, 'reason' AS input, lv AS level,
       CASE WHEN reason IS NULL THEN NULL WHEN reason = lv THEN 1 ELSE -1 END AS value
FROM loan_applications, (SELECT DISTINCT reason AS lv FROM loan_applications WHERE reason IS NOT NULL)
UNION ALL
SELECT loan_id, 'bad' AS input, lv AS level,
       CASE WHEN bad IS NULL THEN NULL WHEN CAST(bad AS VARCHAR) = lv THEN 1 ELSE -1 END AS value
FROM loan_applications, (SELECT CAST(bad AS VARCHAR) AS lv FROM (SELECT DISTINCT bad FROM loan_applications
                          WHERE bad IS NOT NULL) ORDER BY bad LIMIT 1 OFFSET 1)
"""


def signed_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """+1/-1 indicators per category level in long form; a binary input keeps its second level."""
    d = loans(spark, data_dir)
    parts = []
    for inp, binary in [("job", False), ("reason", False), ("bad", True)]:
        levels = sorted(r[0] for r in d.select(F.col(inp).cast("string")).where(F.col(inp).isNotNull()).distinct().collect())
        if binary:
            levels = levels[1:2]
        x = F.col(inp).cast("string")
        for lv in levels:
            parts.append(d.select(
                "loan_id", F.lit(inp).alias("input"), F.lit(lv).alias("level"),
                F.when(x.isNull(), F.lit(None)).when(x == lv, F.lit(1)).otherwise(F.lit(-1)).cast("int").alias("value"),
            ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB statement: z-scores of the loan measures in long form.
STANDARDIZE_SQL = """
SELECT loan_id, 'loan' AS column_name,
       CASE WHEN loan IS NULL THEN NULL WHEN s.sd = 0 OR s.sd IS NULL THEN 0.0 ELSE (loan - s.m) / s.sd END AS value
FROM loan_applications, (SELECT avg(loan) AS m, stddev_samp(loan) AS sd FROM loan_applications) s
UNION ALL
SELECT loan_id, 'mortdue' AS column_name,
       CASE WHEN mortdue IS NULL THEN NULL WHEN s.sd = 0 OR s.sd IS NULL THEN 0.0 ELSE (mortdue - s.m) / s.sd END AS value
FROM loan_applications, (SELECT avg(mortdue) AS m, stddev_samp(mortdue) AS sd FROM loan_applications) s
UNION ALL
SELECT loan_id, 'value' AS column_name,
       CASE WHEN value IS NULL THEN NULL WHEN s.sd = 0 OR s.sd IS NULL THEN 0.0 ELSE (value - s.m) / s.sd END AS value
FROM loan_applications, (SELECT avg(value) AS m, stddev_samp(value) AS sd FROM loan_applications) s
UNION ALL
SELECT loan_id, 'yoj' AS column_name,
       CASE WHEN yoj IS NULL THEN NULL WHEN s.sd = 0 OR s.sd IS NULL THEN 0.0 ELSE (yoj - s.m) / s.sd END AS value
FROM loan_applications, (SELECT avg(yoj) AS m, stddev_samp(yoj) AS sd FROM loan_applications) s
UNION ALL
SELECT loan_id, 'derog' AS column_name,
       CASE WHEN derog IS NULL THEN NULL WHEN s.sd = 0 OR s.sd IS NULL THEN 0.0 ELSE (derog - s.m) / s.sd END AS value
FROM loan_applications, (SELECT avg(derog) AS m, stddev_samp(derog) AS sd FROM loan_applications) s
UNION ALL
SELECT loan_id, 'delinq' AS column_name,
       CASE WHEN delinq IS NULL THEN NULL WHEN s.sd = 0 OR s.sd IS NULL THEN 0.0 ELSE (delinq - s.m) / s.sd END AS value
FROM loan_applications, (SELECT avg(delinq) AS m, stddev_samp(delinq) AS sd FROM loan_applications) s
UNION ALL
SELECT loan_id, 'clage' AS column_name,
       CASE WHEN clage IS NULL THEN NULL WHEN s.sd = 0 OR s.sd IS NULL THEN 0.0 ELSE (clage - s.m) / s.sd END AS value
FROM loan_applications, (SELECT avg(clage) AS m, stddev_samp(clage) AS sd FROM loan_applications) s
UNION ALL
SELECT loan_id, 'ninq' AS column_name,
       CASE WHEN ninq IS NULL THEN NULL WHEN s.sd = 0 OR s.sd IS NULL THEN 0.0 ELSE (ninq - s.m) / s.sd END AS value
FROM loan_applications, (SELECT avg(ninq) AS m, stddev_samp(ninq) AS sd FROM loan_applications) s
UNION ALL
SELECT loan_id, 'clno' AS column_name,
       CASE WHEN clno IS NULL THEN NULL WHEN s.sd = 0 OR s.sd IS NULL THEN 0.0 ELSE (clno - s.m) / s.sd END AS value
FROM loan_applications, (SELECT avg(clno) AS m, stddev_samp(clno) AS sd FROM loan_applications) s
UNION ALL
SELECT loan_id, 'debtinc' AS column_name,
       CASE WHEN debtinc IS NULL THEN NULL WHEN s.sd = 0 OR s.sd IS NULL THEN 0.0 ELSE (debtinc - s.m) / s.sd END AS value
FROM loan_applications, (SELECT avg(debtinc) AS m, stddev_samp(debtinc) AS sd FROM loan_applications) s
"""


def standardize(spark: SparkSession, data_dir: str, method: str = "std") -> DataFrame:
    """Loan measures as z-scores (or centred only), in long form."""
    d = loans(spark, data_dir)
    return fx.long_form(d, ["loan_id"], fx.standardize(d, MEASURES, method))


def reject_correlated(spark: SparkSession, data_dir: str, threshold: float = 0.9) -> DataFrame:
    """Walk the measures in order and reject one of each pair with |r| above the threshold."""
    d = loans(spark, data_dir)
    pairs = [(a, b) for i, a in enumerate(MEASURES) for b in MEASURES[i + 1:]]
    row = d.agg(*[F.corr(F.col(a).cast("double"), F.col(b).cast("double")) for a, b in pairs]).first()
    r = {p: row[i] for i, p in enumerate(pairs)}
    kept = []
    out = []
    for c in MEASURES:
        best, partner = None, None
        for k in kept:
            v = r.get((k, c), r.get((c, k)))
            if v is None:
                continue
            if best is None or abs(v) > best:
                best = abs(v)
            if abs(v) > threshold and partner is None:
                partner = k
        if partner is None:
            kept.append(c)
        out.append((c, int(partner is None), partner, best))
    return spark.createDataFrame(out, "column_name string, kept int, partner string, max_abs_r double")


# DuckDB statement: Pearson correlations of the loan measures in long form, upper triangle filled.
CORRELATION_LONG_SQL = """
SELECT 'loan' AS x, 'loan' AS y, CAST(1.0 AS DOUBLE) AS r, count(*) FILTER (WHERE loan IS NOT NULL AND loan IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'loan' AS x, 'mortdue' AS y, CAST(corr(loan, mortdue) AS DOUBLE) AS r, count(*) FILTER (WHERE loan IS NOT NULL AND mortdue IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'loan' AS x, 'value' AS y, CAST(corr(loan, value) AS DOUBLE) AS r, count(*) FILTER (WHERE loan IS NOT NULL AND value IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'loan' AS x, 'yoj' AS y, CAST(corr(loan, yoj) AS DOUBLE) AS r, count(*) FILTER (WHERE loan IS NOT NULL AND yoj IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'loan' AS x, 'derog' AS y, CAST(corr(loan, derog) AS DOUBLE) AS r, count(*) FILTER (WHERE loan IS NOT NULL AND derog IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'loan' AS x, 'delinq' AS y, CAST(corr(loan, delinq) AS DOUBLE) AS r, count(*) FILTER (WHERE loan IS NOT NULL AND delinq IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'loan' AS x, 'clage' AS y, CAST(corr(loan, clage) AS DOUBLE) AS r, count(*) FILTER (WHERE loan IS NOT NULL AND clage IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'loan' AS x, 'ninq' AS y, CAST(corr(loan, ninq) AS DOUBLE) AS r, count(*) FILTER (WHERE loan IS NOT NULL AND ninq IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'loan' AS x, 'clno' AS y, CAST(corr(loan, clno) AS DOUBLE) AS r, count(*) FILTER (WHERE loan IS NOT NULL AND clno IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'loan' AS x, 'debtinc' AS y, CAST(corr(loan, debtinc) AS DOUBLE) AS r, count(*) FILTER (WHERE loan IS NOT NULL AND debtinc IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'mortdue' AS x, 'loan' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE mortdue IS NOT NULL AND loan IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'mortdue' AS x, 'mortdue' AS y, CAST(1.0 AS DOUBLE) AS r, count(*) FILTER (WHERE mortdue IS NOT NULL AND mortdue IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'mortdue' AS x, 'value' AS y, CAST(corr(mortdue, value) AS DOUBLE) AS r, count(*) FILTER (WHERE mortdue IS NOT NULL AND value IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'mortdue' AS x, 'yoj' AS y, CAST(corr(mortdue, yoj) AS DOUBLE) AS r, count(*) FILTER (WHERE mortdue IS NOT NULL AND yoj IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'mortdue' AS x, 'derog' AS y, CAST(corr(mortdue, derog) AS DOUBLE) AS r, count(*) FILTER (WHERE mortdue IS NOT NULL AND derog IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'mortdue' AS x, 'delinq' AS y, CAST(corr(mortdue, delinq) AS DOUBLE) AS r, count(*) FILTER (WHERE mortdue IS NOT NULL AND delinq IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'mortdue' AS x, 'clage' AS y, CAST(corr(mortdue, clage) AS DOUBLE) AS r, count(*) FILTER (WHERE mortdue IS NOT NULL AND clage IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'mortdue' AS x, 'ninq' AS y, CAST(corr(mortdue, ninq) AS DOUBLE) AS r, count(*) FILTER (WHERE mortdue IS NOT NULL AND ninq IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'mortdue' AS x, 'clno' AS y, CAST(corr(mortdue, clno) AS DOUBLE) AS r, count(*) FILTER (WHERE mortdue IS NOT NULL AND clno IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'mortdue' AS x, 'debtinc' AS y, CAST(corr(mortdue, debtinc) AS DOUBLE) AS r, count(*) FILTER (WHERE mortdue IS NOT NULL AND debtinc IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'value' AS x, 'loan' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE value IS NOT NULL AND loan IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'value' AS x, 'mortdue' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE value IS NOT NULL AND mortdue IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'value' AS x, 'value' AS y, CAST(1.0 AS DOUBLE) AS r, count(*) FILTER (WHERE value IS NOT NULL AND value IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'value' AS x, 'yoj' AS y, CAST(corr(value, yoj) AS DOUBLE) AS r, count(*) FILTER (WHERE value IS NOT NULL AND yoj IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'value' AS x, 'derog' AS y, CAST(corr(value, derog) AS DOUBLE) AS r, count(*) FILTER (WHERE value IS NOT NULL AND derog IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'value' AS x, 'delinq' AS y, CAST(corr(value, delinq) AS DOUBLE) AS r, count(*) FILTER (WHERE value IS NOT NULL AND delinq IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'value' AS x, 'clage' AS y, CAST(corr(value, clage) AS DOUBLE) AS r, count(*) FILTER (WHERE value IS NOT NULL AND clage IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'value' AS x, 'ninq' AS y, CAST(corr(value, ninq) AS DOUBLE) AS r, count(*) FILTER (WHERE value IS NOT NULL AND ninq IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'value' AS x, 'clno' AS y, CAST(corr(value, clno) AS DOUBLE) AS r, count(*) FILTER (WHERE value IS NOT NULL AND clno IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'value' AS x, 'debtinc' AS y, CAST(corr(value, debtinc) AS DOUBLE) AS r, count(*) FILTER (WHERE value IS NOT NULL AND debtinc IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'yoj' AS x, 'loan' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE yoj IS NOT NULL AND loan IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'yoj' AS x, 'mortdue' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE yoj IS NOT NULL AND mortdue IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'yoj' AS x, 'value' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE yoj IS NOT NULL AND value IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'yoj' AS x, 'yoj' AS y, CAST(1.0 AS DOUBLE) AS r, count(*) FILTER (WHERE yoj IS NOT NULL AND yoj IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'yoj' AS x, 'derog' AS y, CAST(corr(yoj, derog) AS DOUBLE) AS r, count(*) FILTER (WHERE yoj IS NOT NULL AND derog IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'yoj' AS x, 'delinq' AS y, CAST(corr(yoj, delinq) AS DOUBLE) AS r, count(*) FILTER (WHERE yoj IS NOT NULL AND delinq IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'yoj' AS x, 'clage' AS y, CAST(corr(yoj, clage) AS DOUBLE) AS r, count(*) FILTER (WHERE yoj IS NOT NULL AND clage IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'yoj' AS x, 'ninq' AS y, CAST(corr(yoj, ninq) AS DOUBLE) AS r, count(*) FILTER (WHERE yoj IS NOT NULL AND ninq IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'yoj' AS x, 'clno' AS y, CAST(corr(yoj, clno) AS DOUBLE) AS r, count(*) FILTER (WHERE yoj IS NOT NULL AND clno IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'yoj' AS x, 'debtinc' AS y, CAST(corr(yoj, debtinc) AS DOUBLE) AS r, count(*) FILTER (WHERE yoj IS NOT NULL AND debtinc IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'derog' AS x, 'loan' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE derog IS NOT NULL AND loan IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'derog' AS x, 'mortdue' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE derog IS NOT NULL AND mortdue IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'derog' AS x, 'value' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE derog IS NOT NULL AND value IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'derog' AS x, 'yoj' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE derog IS NOT NULL AND yoj IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'derog' AS x, 'derog' AS y, CAST(1.0 AS DOUBLE) AS r, count(*) FILTER (WHERE derog IS NOT NULL AND derog IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'derog' AS x, 'delinq' AS y, CAST(corr(derog, delinq) AS DOUBLE) AS r, count(*) FILTER (WHERE derog IS NOT NULL AND delinq IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'derog' AS x, 'clage' AS y, CAST(corr(derog, clage) AS DOUBLE) AS r, count(*) FILTER (WHERE derog IS NOT NULL AND clage IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'derog' AS x, 'ninq' AS y, CAST(corr(derog, ninq) AS DOUBLE) AS r, count(*) FILTER (WHERE derog IS NOT NULL AND ninq IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'derog' AS x, 'clno' AS y, CAST(corr(derog, clno) AS DOUBLE) AS r, count(*) FILTER (WHERE derog IS NOT NULL AND clno IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'derog' AS x, 'debtinc' AS y, CAST(corr(derog, debtinc) AS DOUBLE) AS r, count(*) FILTER (WHERE derog IS NOT NULL AND debtinc IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'delinq' AS x, 'loan' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE delinq IS NOT NULL AND loan IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'delinq' AS x, 'mortdue' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE delinq IS NOT NULL AND mortdue IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'delinq' AS x, 'value' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE delinq IS NOT NULL AND value IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'delinq' AS x, 'yoj' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE delinq IS NOT NULL AND yoj IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'delinq' AS x, 'derog' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE delinq IS NOT NULL AND derog IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'delinq' AS x, 'delinq' AS y, CAST(1.0 AS DOUBLE) AS r, count(*) FILTER (WHERE delinq IS NOT NULL AND delinq IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'delinq' AS x, 'clage' AS y, CAST(corr(delinq, clage) AS DOUBLE) AS r, count(*) FILTER (WHERE delinq IS NOT NULL AND clage IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'delinq' AS x, 'ninq' AS y, CAST(corr(delinq, ninq) AS DOUBLE) AS r, count(*) FILTER (WHERE delinq IS NOT NULL AND ninq IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'delinq' AS x, 'clno' AS y, CAST(corr(delinq, clno) AS DOUBLE) AS r, count(*) FILTER (WHERE delinq IS NOT NULL AND clno IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'delinq' AS x, 'debtinc' AS y, CAST(corr(delinq, debtinc) AS DOUBLE) AS r, count(*) FILTER (WHERE delinq IS NOT NULL AND debtinc IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'clage' AS x, 'loan' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE clage IS NOT NULL AND loan IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'clage' AS x, 'mortdue' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE clage IS NOT NULL AND mortdue IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'clage' AS x, 'value' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE clage IS NOT NULL AND value IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'clage' AS x, 'yoj' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE clage IS NOT NULL AND yoj IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'clage' AS x, 'derog' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE clage IS NOT NULL AND derog IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'clage' AS x, 'delinq' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE clage IS NOT NULL AND delinq IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'clage' AS x, 'clage' AS y, CAST(1.0 AS DOUBLE) AS r, count(*) FILTER (WHERE clage IS NOT NULL AND clage IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'clage' AS x, 'ninq' AS y, CAST(corr(clage, ninq) AS DOUBLE) AS r, count(*) FILTER (WHERE clage IS NOT NULL AND ninq IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'clage' AS x, 'clno' AS y, CAST(corr(clage, clno) AS DOUBLE) AS r, count(*) FILTER (WHERE clage IS NOT NULL AND clno IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'clage' AS x, 'debtinc' AS y, CAST(corr(clage, debtinc) AS DOUBLE) AS r, count(*) FILTER (WHERE clage IS NOT NULL AND debtinc IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'ninq' AS x, 'loan' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE ninq IS NOT NULL AND loan IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'ninq' AS x, 'mortdue' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE ninq IS NOT NULL AND mortdue IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'ninq' AS x, 'value' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE ninq IS NOT NULL AND value IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'ninq' AS x, 'yoj' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE ninq IS NOT NULL AND yoj IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'ninq' AS x, 'derog' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE ninq IS NOT NULL AND derog IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'ninq' AS x, 'delinq' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE ninq IS NOT NULL AND delinq IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'ninq' AS x, 'clage' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE ninq IS NOT NULL AND clage IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'ninq' AS x, 'ninq' AS y, CAST(1.0 AS DOUBLE) AS r, count(*) FILTER (WHERE ninq IS NOT NULL AND ninq IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'ninq' AS x, 'clno' AS y, CAST(corr(ninq, clno) AS DOUBLE) AS r, count(*) FILTER (WHERE ninq IS NOT NULL AND clno IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'ninq' AS x, 'debtinc' AS y, CAST(corr(ninq, debtinc) AS DOUBLE) AS r, count(*) FILTER (WHERE ninq IS NOT NULL AND debtinc IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'clno' AS x, 'loan' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE clno IS NOT NULL AND loan IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'clno' AS x, 'mortdue' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE clno IS NOT NULL AND mortdue IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'clno' AS x, 'value' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE clno IS NOT NULL AND value IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'clno' AS x, 'yoj' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE clno IS NOT NULL AND yoj IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'clno' AS x, 'derog' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE clno IS NOT NULL AND derog IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'clno' AS x, 'delinq' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE clno IS NOT NULL AND delinq IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'clno' AS x, 'clage' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE clno IS NOT NULL AND clage IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'clno' AS x, 'ninq' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE clno IS NOT NULL AND ninq IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'clno' AS x, 'clno' AS y, CAST(1.0 AS DOUBLE) AS r, count(*) FILTER (WHERE clno IS NOT NULL AND clno IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'clno' AS x, 'debtinc' AS y, CAST(corr(clno, debtinc) AS DOUBLE) AS r, count(*) FILTER (WHERE clno IS NOT NULL AND debtinc IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'debtinc' AS x, 'loan' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE debtinc IS NOT NULL AND loan IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'debtinc' AS x, 'mortdue' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE debtinc IS NOT NULL AND mortdue IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'debtinc' AS x, 'value' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE debtinc IS NOT NULL AND value IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'debtinc' AS x, 'yoj' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE debtinc IS NOT NULL AND yoj IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'debtinc' AS x, 'derog' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE debtinc IS NOT NULL AND derog IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'debtinc' AS x, 'delinq' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE debtinc IS NOT NULL AND delinq IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'debtinc' AS x, 'clage' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE debtinc IS NOT NULL AND clage IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'debtinc' AS x, 'ninq' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE debtinc IS NOT NULL AND ninq IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'debtinc' AS x, 'clno' AS y, CAST(NULL AS DOUBLE) AS r, count(*) FILTER (WHERE debtinc IS NOT NULL AND clno IS NOT NULL) AS n_pairs FROM loan_applications
UNION ALL
SELECT 'debtinc' AS x, 'debtinc' AS y, CAST(1.0 AS DOUBLE) AS r, count(*) FILTER (WHERE debtinc IS NOT NULL AND debtinc IS NOT NULL) AS n_pairs FROM loan_applications
"""


def correlation_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix in long form over pairwise-complete rows; entries before the diagonal are null."""
    d = loans(spark, data_dir)
    aggs = []
    cells = []
    for i, a in enumerate(MEASURES):
        for j, b in enumerate(MEASURES):
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            cells.append((a, b, j >= i))
            aggs.append(F.corr(F.col(a).cast("double"), F.col(b).cast("double")))
            aggs.append(F.count(F.when(both, 1)))
    row = d.agg(*aggs).first()
    out = []
    for k, (a, b, upper) in enumerate(cells):
        r, n = row[2 * k], row[2 * k + 1]
        if a == b:
            r = 1.0
        out.append((a, b, r if upper else None, n))
    return spark.createDataFrame(out, "x string, y string, r double, n_pairs bigint")


# DuckDB statement: five equal-width bins per loan measure, in long form.
BIN_NUMERIC_SQL = """
SELECT loan_id, 'loan' AS column_name,
  CAST(CASE WHEN loan IS NULL THEN NULL WHEN mx = mn THEN 1 WHEN loan = mx THEN 5
            ELSE floor((loan - mn) / ((mx - mn) / 5.0)) + 1 END AS INTEGER) AS bin
FROM loan_applications, (SELECT min(loan) AS mn, max(loan) AS mx FROM loan_applications)
UNION ALL
SELECT loan_id, 'mortdue' AS column_name,
  CAST(CASE WHEN mortdue IS NULL THEN NULL WHEN mx = mn THEN 1 WHEN mortdue = mx THEN 5
            ELSE floor((mortdue - mn) / ((mx - mn) / 5.0)) + 1 END AS INTEGER) AS bin
FROM loan_applications, (SELECT min(mortdue) AS mn, max(mortdue) AS mx FROM loan_applications)
UNION ALL
SELECT loan_id, 'value' AS column_name,
  CAST(CASE WHEN value IS NULL THEN NULL WHEN mx = mn THEN 1 WHEN value = mx THEN 5
            ELSE floor((value - mn) / ((mx - mn) / 5.0)) + 1 END AS INTEGER) AS bin
FROM loan_applications, (SELECT min(value) AS mn, max(value) AS mx FROM loan_applications)
UNION ALL
SELECT loan_id, 'yoj' AS column_name,
  CAST(CASE WHEN yoj IS NULL THEN NULL WHEN mx = mn THEN 1 WHEN yoj = mx THEN 5
            ELSE floor((yoj - mn) / ((mx - mn) / 5.0)) + 1 END AS INTEGER) AS bin
FROM loan_applications, (SELECT min(yoj) AS mn, max(yoj) AS mx FROM loan_applications)
UNION ALL
SELECT loan_id, 'derog' AS column_name,
  CAST(CASE WHEN derog IS NULL THEN NULL WHEN mx = mn THEN 1 WHEN derog = mx THEN 5
            ELSE floor((derog - mn) / ((mx - mn) / 5.0)) + 1 END AS INTEGER) AS bin
FROM loan_applications, (SELECT min(derog) AS mn, max(derog) AS mx FROM loan_applications)
UNION ALL
SELECT loan_id, 'delinq' AS column_name,
  CAST(CASE WHEN delinq IS NULL THEN NULL WHEN mx = mn THEN 1 WHEN delinq = mx THEN 5
            ELSE floor((delinq - mn) / ((mx - mn) / 5.0)) + 1 END AS INTEGER) AS bin
FROM loan_applications, (SELECT min(delinq) AS mn, max(delinq) AS mx FROM loan_applications)
UNION ALL
SELECT loan_id, 'clage' AS column_name,
  CAST(CASE WHEN clage IS NULL THEN NULL WHEN mx = mn THEN 1 WHEN clage = mx THEN 5
            ELSE floor((clage - mn) / ((mx - mn) / 5.0)) + 1 END AS INTEGER) AS bin
FROM loan_applications, (SELECT min(clage) AS mn, max(clage) AS mx FROM loan_applications)
UNION ALL
SELECT loan_id, 'ninq' AS column_name,
  CAST(CASE WHEN ninq IS NULL THEN NULL WHEN mx = mn THEN 1 WHEN ninq = mx THEN 5
            ELSE floor((ninq - mn) / ((mx - mn) / 5.0)) + 1 END AS INTEGER) AS bin
FROM loan_applications, (SELECT min(ninq) AS mn, max(ninq) AS mx FROM loan_applications)
UNION ALL
SELECT loan_id, 'clno' AS column_name,
  CAST(CASE WHEN clno IS NULL THEN NULL WHEN mx = mn THEN 1 WHEN clno = mx THEN 5
            ELSE floor((clno - mn) / ((mx - mn) / 5.0)) + 1 END AS INTEGER) AS bin
FROM loan_applications, (SELECT min(clno) AS mn, max(clno) AS mx FROM loan_applications)
UNION ALL
SELECT loan_id, 'debtinc' AS column_name,
  CAST(CASE WHEN debtinc IS NULL THEN NULL WHEN mx = mn THEN 1 WHEN debtinc = mx THEN 5
            ELSE floor((debtinc - mn) / ((mx - mn) / 5.0)) + 1 END AS INTEGER) AS bin
FROM loan_applications, (SELECT min(debtinc) AS mn, max(debtinc) AS mx FROM loan_applications)
"""


def bin_numeric(spark: SparkSession, data_dir: str, bins: int = 5) -> DataFrame:
    """Equal-width bins of each measure, long form."""
    d = loans(spark, data_dir)
    return fx.long_form(d, ["loan_id"], fx.equal_width_bins(d, MEASURES, bins), value="bin")


# DuckDB statement: job by outcome counts with row and column percentages.
CROSSTAB_SQL = """
SELECT job, bad, n, 100.0 * n / sum(n) OVER (PARTITION BY job) AS row_pct,
       100.0 * n / sum(n) OVER (PARTITION BY bad) AS col_pct
FROM (SELECT job, bad, count(*) AS n FROM loan_applications GROUP BY job, bad)
"""


def crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of job by outcome with row and column percentages."""
    d = loans(spark, data_dir)
    cells = d.groupBy("job", "bad").agg(F.count(F.lit(1)).alias("n"))
    rows = d.groupBy("job").agg(F.count(F.lit(1)).alias("rn"))
    cols = d.groupBy("bad").agg(F.count(F.lit(1)).alias("cn"))
    j = join_null_safe(cells, rows, ["job"]).join(cols, "bad")
    return j.select("job", "bad", "n", (F.lit(100.0) * F.col("n") / F.col("rn")).alias("row_pct"),
                    (F.lit(100.0) * F.col("n") / F.col("cn")).alias("col_pct"))


# DuckDB statement: descriptive statistics per loan measure, per outcome and overall.
UNIVARIATE_SQL = """
SELECT 'loan' AS column_name, bad, count(loan) AS n, count(*) - count(loan) AS n_miss, CAST(min(loan) AS DOUBLE) AS min,
       CAST(max(loan) AS DOUBLE) AS max, avg(loan) AS mean, stddev_samp(loan) AS std,
       CASE WHEN count(loan) < 4 OR stddev_samp(loan) = 0 THEN NULL ELSE skewness(loan) END AS skewness,
       CASE WHEN count(loan) < 4 OR stddev_samp(loan) = 0 THEN NULL ELSE kurtosis(loan) END AS kurtosis,
       quantile_cont(loan, 0.25) AS q1, quantile_cont(loan, 0.5) AS median, quantile_cont(loan, 0.75) AS q3
FROM loan_applications GROUP BY GROUPING SETS ((bad), ())
UNION ALL
SELECT 'mortdue' AS column_name, bad, count(mortdue) AS n, count(*) - count(mortdue) AS n_miss, CAST(min(mortdue) AS DOUBLE) AS min,
       CAST(max(mortdue) AS DOUBLE) AS max, avg(mortdue) AS mean, stddev_samp(mortdue) AS std,
       CASE WHEN count(mortdue) < 4 OR stddev_samp(mortdue) = 0 THEN NULL ELSE skewness(mortdue) END AS skewness,
       CASE WHEN count(mortdue) < 4 OR stddev_samp(mortdue) = 0 THEN NULL ELSE kurtosis(mortdue) END AS kurtosis,
       quantile_cont(mortdue, 0.25) AS q1, quantile_cont(mortdue, 0.5) AS median, quantile_cont(mortdue, 0.75) AS q3
FROM loan_applications GROUP BY GROUPING SETS ((bad), ())
UNION ALL
SELECT 'value' AS column_name, bad, count(value) AS n, count(*) - count(value) AS n_miss, CAST(min(value) AS DOUBLE) AS min,
       CAST(max(value) AS DOUBLE) AS max, avg(value) AS mean, stddev_samp(value) AS std,
       CASE WHEN count(value) < 4 OR stddev_samp(value) = 0 THEN NULL ELSE skewness(value) END AS skewness,
       CASE WHEN count(value) < 4 OR stddev_samp(value) = 0 THEN NULL ELSE kurtosis(value) END AS kurtosis,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
FROM loan_applications GROUP BY GROUPING SETS ((bad), ())
UNION ALL
SELECT 'yoj' AS column_name, bad, count(yoj) AS n, count(*) - count(yoj) AS n_miss, CAST(min(yoj) AS DOUBLE) AS min,
       CAST(max(yoj) AS DOUBLE) AS max, avg(yoj) AS mean, stddev_samp(yoj) AS std,
       CASE WHEN count(yoj) < 4 OR stddev_samp(yoj) = 0 THEN NULL ELSE skewness(yoj) END AS skewness,
       CASE WHEN count(yoj) < 4 OR stddev_samp(yoj) = 0 THEN NULL ELSE kurtosis(yoj) END AS kurtosis,
       quantile_cont(yoj, 0.25) AS q1, quantile_cont(yoj, 0.5) AS median, quantile_cont(yoj, 0.75) AS q3
FROM loan_applications GROUP BY GROUPING SETS ((bad), ())
UNION ALL
SELECT 'derog' AS column_name, bad, count(derog) AS n, count(*) - count(derog) AS n_miss, CAST(min(derog) AS DOUBLE) AS min,
       CAST(max(derog) AS DOUBLE) AS max, avg(derog) AS mean, stddev_samp(derog) AS std,
       CASE WHEN count(derog) < 4 OR stddev_samp(derog) = 0 THEN NULL ELSE skewness(derog) END AS skewness,
       CASE WHEN count(derog) < 4 OR stddev_samp(derog) = 0 THEN NULL ELSE kurtosis(derog) END AS kurtosis,
       quantile_cont(derog, 0.25) AS q1, quantile_cont(derog, 0.5) AS median, quantile_cont(derog, 0.75) AS q3
FROM loan_applications GROUP BY GROUPING SETS ((bad), ())
UNION ALL
SELECT 'delinq' AS column_name, bad, count(delinq) AS n, count(*) - count(delinq) AS n_miss, CAST(min(delinq) AS DOUBLE) AS min,
       CAST(max(delinq) AS DOUBLE) AS max, avg(delinq) AS mean, stddev_samp(delinq) AS std,
       CASE WHEN count(delinq) < 4 OR stddev_samp(delinq) = 0 THEN NULL ELSE skewness(delinq) END AS skewness,
       CASE WHEN count(delinq) < 4 OR stddev_samp(delinq) = 0 THEN NULL ELSE kurtosis(delinq) END AS kurtosis,
       quantile_cont(delinq, 0.25) AS q1, quantile_cont(delinq, 0.5) AS median, quantile_cont(delinq, 0.75) AS q3
FROM loan_applications GROUP BY GROUPING SETS ((bad), ())
UNION ALL
SELECT 'clage' AS column_name, bad, count(clage) AS n, count(*) - count(clage) AS n_miss, CAST(min(clage) AS DOUBLE) AS min,
       CAST(max(clage) AS DOUBLE) AS max, avg(clage) AS mean, stddev_samp(clage) AS std,
       CASE WHEN count(clage) < 4 OR stddev_samp(clage) = 0 THEN NULL ELSE skewness(clage) END AS skewness,
       CASE WHEN count(clage) < 4 OR stddev_samp(clage) = 0 THEN NULL ELSE kurtosis(clage) END AS kurtosis,
       quantile_cont(clage, 0.25) AS q1, quantile_cont(clage, 0.5) AS median, quantile_cont(clage, 0.75) AS q3
FROM loan_applications GROUP BY GROUPING SETS ((bad), ())
UNION ALL
SELECT 'ninq' AS column_name, bad, count(ninq) AS n, count(*) - count(ninq) AS n_miss, CAST(min(ninq) AS DOUBLE) AS min,
       CAST(max(ninq) AS DOUBLE) AS max, avg(ninq) AS mean, stddev_samp(ninq) AS std,
       CASE WHEN count(ninq) < 4 OR stddev_samp(ninq) = 0 THEN NULL ELSE skewness(ninq) END AS skewness,
       CASE WHEN count(ninq) < 4 OR stddev_samp(ninq) = 0 THEN NULL ELSE kurtosis(ninq) END AS kurtosis,
       quantile_cont(ninq, 0.25) AS q1, quantile_cont(ninq, 0.5) AS median, quantile_cont(ninq, 0.75) AS q3
FROM loan_applications GROUP BY GROUPING SETS ((bad), ())
UNION ALL
SELECT 'clno' AS column_name, bad, count(clno) AS n, count(*) - count(clno) AS n_miss, CAST(min(clno) AS DOUBLE) AS min,
       CAST(max(clno) AS DOUBLE) AS max, avg(clno) AS mean, stddev_samp(clno) AS std,
       CASE WHEN count(clno) < 4 OR stddev_samp(clno) = 0 THEN NULL ELSE skewness(clno) END AS skewness,
       CASE WHEN count(clno) < 4 OR stddev_samp(clno) = 0 THEN NULL ELSE kurtosis(clno) END AS kurtosis,
       quantile_cont(clno, 0.25) AS q1, quantile_cont(clno, 0.5) AS median, quantile_cont(clno, 0.75) AS q3
FROM loan_applications GROUP BY GROUPING SETS ((bad), ())
UNION ALL
SELECT 'debtinc' AS column_name, bad, count(debtinc) AS n, count(*) - count(debtinc) AS n_miss, CAST(min(debtinc) AS DOUBLE) AS min,
       CAST(max(debtinc) AS DOUBLE) AS max, avg(debtinc) AS mean, stddev_samp(debtinc) AS std,
       CASE WHEN count(debtinc) < 4 OR stddev_samp(debtinc) = 0 THEN NULL ELSE skewness(debtinc) END AS skewness,
       CASE WHEN count(debtinc) < 4 OR stddev_samp(debtinc) = 0 THEN NULL ELSE kurtosis(debtinc) END AS kurtosis,
       quantile_cont(debtinc, 0.25) AS q1, quantile_cont(debtinc, 0.5) AS median, quantile_cont(debtinc, 0.75) AS q3
FROM loan_applications GROUP BY GROUPING SETS ((bad), ())
"""


def univariate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics per measure for bad = 0, bad = 1 and all rows (bad null)."""
    d = loans(spark, data_dir)
    long = fx.long_form(d, ["bad"], {c: F.col(c).cast("double") for c in MEASURES})
    both = long.unionByName(long.withColumn("bad", F.lit(None).cast("int")))
    stats = both.groupBy("column_name", "bad").agg(
        *moments(F.col("value")),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_miss"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = group_quantiles(both, ["column_name", "bad"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    out = join_null_safe(stats, q, ["column_name", "bad"], "left")
    return out.select("column_name", "bad", "n", "n_miss", "min", "max", "mean", "std", "skewness", "kurtosis",
                      "q1", "median", "q3")


# DuckDB statement: the same predicate under SQL null logic.
FILTER_ROWS_SQL = """
SELECT loan_id, bad, job, debtinc, delinq FROM loan_applications
WHERE (debtinc > 40 OR delinq >= 2) AND job NOT IN ('Mgr', 'ProfExe') AND value IS NOT NULL
"""


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparisons, AND/OR, NOT IN and a missing test under SQL null logic."""
    d = loans(spark, data_dir)
    keep = ((F.col("debtinc") > 40) | (F.col("delinq") >= 2)) & ~F.col("job").isin("Mgr", "ProfExe") & F.col("value").isNotNull()
    return d.where(keep).select("loan_id", "bad", "job", "debtinc", "delinq")


# DuckDB statement: the seeded md5 uniform of loan_id below 0.3 marks the validation part.
RANDOM_SPLIT_SQL = """
SELECT loan_id, CASE WHEN (CAST(('0x' || substr(md5('12345:' || CAST(loan_id AS VARCHAR)), 1, 8)) AS BIGINT) + 0.5) / 4294967296.0 < 0.3 THEN 'validate' ELSE 'train' END AS part
FROM loan_applications
"""


def random_split(spark: SparkSession, data_dir: str, valid: float = 0.3, seed: int = 12345) -> DataFrame:
    """'validate' where the seeded hash uniform of loan_id is below ``valid``, else 'train'."""
    d = loans(spark, data_dir)
    return d.select("loan_id", F.when(hash_uniform("loan_id", seed) < valid, "validate").otherwise("train").alias("part"))


# DuckDB statement: the first round-half-up 10% of each job stratum by seeded md5 uniform are held out.
STRATIFIED_SPLIT_SQL = """
SELECT loan_id, job, CASE WHEN r <= floor(m * 10 / 100.0 + 0.5) THEN 1 ELSE 0 END AS holdout FROM (
  SELECT loan_id, job, row_number() OVER (PARTITION BY job ORDER BY (CAST(('0x' || substr(md5('12345:' || CAST(loan_id AS VARCHAR)), 1, 8)) AS BIGINT) + 0.5) / 4294967296.0, loan_id) AS r,
         count(*) OVER (PARTITION BY job) AS m
  FROM loan_applications)
"""


def stratified_split(spark: SparkSession, data_dir: str, pct: float = 10.0, seed: int = 12345) -> DataFrame:
    """The first round-half-up(m x pct / 100) rows of each job stratum by hash uniform are the holdout."""
    d = loans(spark, data_dir).select("loan_id", "job", hash_uniform("loan_id", seed).alias("_u"))
    sizes = d.groupBy("job").agg(F.count(F.lit(1)).alias("_m"))
    seq = running_sums(d, ["job"], ["_u", "loan_id"], {"_seq": F.lit(1).cast("long")})
    j = join_null_safe(seq, sizes, ["job"])
    quota = F.floor(F.col("_m") * F.lit(pct) / F.lit(100.0) + F.lit(0.5))
    return j.select("loan_id", "job", (F.col("_seq") <= quota).cast("int").alias("holdout"))


def kmeans(spark: SparkSession, data_dir: str, k: int = 8, max_iter: int = 100, seed: int = 12345) -> DataFrame:
    """k-means of standardized loan, value, clage and clno; labels by ascending centre, with distance."""
    cols = ["loan", "value", "clage", "clno"]
    d = loans(spark, data_dir).dropna(subset=cols)
    z = fx.standardize(d, cols)
    feats = d.select("loan_id", F.array(*[z[c] for c in cols]).alias("x")).cache()
    _, centres, _ = fit_kmeans(feats, "x", k, seed, max_iter)
    mapping = relabel_by_centre(centres)
    ordered = centres[[old for old, _ in sorted(mapping.items(), key=lambda kv: kv[1])]]
    return assign(feats, "x", ordered, "cluster", "distance").select("loan_id", "cluster", "distance")


# Declared schema of loan applications, used when reading exported copies back.
LOAN_SCHEMA = (
    "loan_id bigint, bad int, loan double, mortdue double, value double, reason string, job string, "
    "yoj double, derog int, delinq int, clage double, ninq int, clno int, debtinc double"
)


def xml_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan applications written as XML (one ``loan`` element per row, nulls left out) and read back.

    Reading applies the declared schema, so numeric text is coerced to the
    source types; doubles survive exactly because they are written in their
    shortest round-trip form.
    """
    path = output_dir(spark, "xml_round_trip")
    write_xml(loans(spark, data_dir), path, row_tag="loan", root_tag="loans")
    return read_xml(spark, path, "loan", T.StructType.fromDDL(LOAN_SCHEMA))


def compare_snapshots(base: DataFrame, other: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Differences between two snapshots of loan applications keyed by ``loan_id``."""
    return compare_tables(base, other, ["loan_id"], tolerance)


def read_loan_export(spark: SparkSession, path: str) -> DataFrame:
    """A headered CSV export of loan applications with column types inferred from the values."""
    return read_inferred(spark, path)


# Inputs of the loan default SVM and of the multiclass job SVMs.
DEFAULT_SVM_INPUTS = ["loan", "mortdue", "value", "yoj", "derog", "delinq", "clage", "ninq", "clno", "debtinc"]
JOB_SVM_INPUTS = ["loan", "value", "yoj", "clage", "clno", "debtinc"]


def svm_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel SVM for loan default over complete applications: decision value and class per row."""
    return svm.binary_svm(loans(spark, data_dir), DEFAULT_SVM_INPUTS, "bad", ["loan_id"])


def job_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return loans(spark, data_dir).where(F.col("job").isNotNull())


def svm_one_vs_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan job by one kernel SVM per level against the rest; the highest score wins."""
    rows = job_rows(spark, data_dir)
    return svm.OneVsRestSVM.fit(rows, JOB_SVM_INPUTS, "job").predict(rows, ["loan_id"])


def svm_one_vs_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan job by majority vote over one kernel SVM per pair of levels."""
    rows = job_rows(spark, data_dir)
    return svm.PairwiseSVM.fit(rows, JOB_SVM_INPUTS, "job").vote(rows, ["loan_id"])


def svm_dag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan job by walking the decision DAG of the pairwise kernel SVMs."""
    rows = job_rows(spark, data_dir)
    return svm.PairwiseSVM.fit(rows, JOB_SVM_INPUTS, "job").walk_dag(rows, ["loan_id"])


def save_job_model(spark: SparkSession, train: DataFrame, path: str) -> None:
    """Fit the pairwise job SVM on ``train`` and save it at ``path``."""
    svm.PairwiseSVM.fit(train.where(F.col("job").isNotNull()), JOB_SVM_INPUTS, "job").save(spark, path)


def score_with_saved_model(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Load the saved pairwise job SVM and vote on ``rows`` with its stored preparation."""
    return svm.PairwiseSVM.load(spark, path).vote(rows, ["loan_id"])


# ---------------------------------------------------------------- Bayesian network classifiers

def bayes_data(d: DataFrame, bins: int = 5) -> tuple[DataFrame, list[str]]:
    """(loan_id, _c, binned measures, reason, job) as categories; missing is its own category."""
    binned = fx.equal_width_bins(d, MEASURES, bins)
    inputs = {**binned, "reason": F.col("reason"), "job": F.col("job")}
    return bayes.categorical(d, inputs, "bad", ["loan_id"]), list(inputs)


def _bayes_scores(spark: SparkSession, data_dir: str, structure: str) -> DataFrame:
    data, names = bayes_data(loans(spark, data_dir))
    data = data.cache()
    net = bayes.BayesNet.fit(data, names, "_c", structure)
    p = net.posterior()
    return data.select("loan_id", p.alias("p_bad")).withColumn("predicted", F.when(F.col("p_bad") >= 0.5, 1).otherwise(0))


def naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical naive Bayes for loan default over binned measures, reason and job."""
    return _bayes_scores(spark, data_dir, "naive")


def tan_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree-augmented naive Bayes: inputs also depend on one other input along a Chow-Liu tree."""
    return _bayes_scores(spark, data_dir, "tree_augmented")


def parent_child_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network over the inputs directly linked to loan default, leaving out those that another input explains away."""
    return _bayes_scores(spark, data_dir, "parent_child")


def markov_blanket_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network over the Markov blanket of loan default: its children and their other parents."""
    return _bayes_scores(spark, data_dir, "markov_blanket")


def fit_bayes_structures(spark: SparkSession, data_dir: str) -> tuple[list[dict], "bayes.BayesNet", DataFrame]:
    """Fit the four structures on the training part and measure each on the validation part."""
    data, names = bayes_data(loans(spark, data_dir))
    data = data.withColumn("_valid", hash_uniform("loan_id", 12345) < 0.3).cache()
    train, valid = data.where(~F.col("_valid")), data.where(F.col("_valid"))
    results, nets = [], {}
    for s in bayes.STRUCTURES:
        net = bayes.BayesNet.fit(train, names, "_c", s)
        nets[s] = net
        miss = valid.select(((net.posterior() >= 0.5).cast("int") != F.col("_c")).cast("double").alias("m")).agg(
            F.avg("m")).first()[0]
        results.append({"structure": s, "misclassification": miss, "n_edges": len(net.edges)})
    best = min(range(len(results)), key=lambda i: (results[i]["misclassification"], i))
    for i, r in enumerate(results):
        r["chosen"] = int(i == best)
    return results, nets[results[best]["structure"]], train


def best_bayes_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four structures' validation errors; the chosen network's edges and input importance are written."""
    results, net, _ = fit_bayes_structures(spark, data_dir)
    edges = spark.createDataFrame(net.edges, "parent string, child string")
    write_job_table(spark, edges.select(F.when(F.col("parent") == "_c", "bad").otherwise(F.col("parent")).alias("parent"),
                                        "child"), "best_bayes_network", "edges")
    importance = spark.createDataFrame(
        [(v, net.counts.mutual_information(v), int(any(v in e for e in net.edges))) for v in net.counts.levels],
        "input string, mutual_information double, in_network int")
    write_job_table(spark, importance, "best_bayes_network", "variable_importance")
    return spark.createDataFrame(
        [(r["structure"], r["misclassification"], r["n_edges"], r["chosen"]) for r in results],
        "structure string, misclassification double, n_edges int, chosen int")


def network_link_table(edges: DataFrame, target: str) -> DataFrame:
    """Numbered distinct links (by parent, then child) and one row per distinct node typed TARGET or INPUT."""
    links = edges.select("parent", "child").distinct()
    numbered = links.withColumn("link_id", F.row_number().over(Window.orderBy("parent", "child")).cast("int"))
    nodes = links.select(F.col("parent").alias("n")).union(links.select(F.col("child").alias("n"))).distinct()
    node_rows = nodes.select(F.lit(None).cast("int").alias("link_id"), F.col("n").alias("parent"), F.col("n").alias("child"),
                             F.when(F.col("n") == target, "TARGET").otherwise("INPUT").alias("node_type"))
    return numbered.select("link_id", "parent", "child", F.lit(None).cast("string").alias("node_type")).unionByName(node_rows)


def network_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and node tables of the chosen loan default network."""
    _, net, _ = fit_bayes_structures(spark, data_dir)
    edges = spark.createDataFrame([("bad" if p == "_c" else p, c) for p, c in net.edges], "parent string, child string")
    return network_link_table(edges, "bad")


# ---------------------------------------------------------------- model tuning

def _tuning_frame(d: DataFrame) -> tuple[DataFrame, list[str]]:
    """Numeric inputs with missing values as the column mean plus a missing flag, and indexed categories."""
    stats = fx.column_stats(d, NUMERIC_INPUTS)
    cols = []
    for c in NUMERIC_INPUTS:
        m = stats[c]["mean"] or 0.0
        cols += [F.coalesce(F.col(c).cast("double"), F.lit(m)).alias(c), F.col(c).isNull().cast("double").alias(f"{c}_missing")]
    cats = [F.coalesce(F.col(c), F.lit("_MISSING_")).alias(c) for c in CATEGORIES]
    return d.select("loan_id", F.col("bad").cast("double").alias("bad"), *cols, *cats), \
        [c for c in NUMERIC_INPUTS] + [f"{c}_missing" for c in NUMERIC_INPUTS]


def tune_model(spark: SparkSession, data_dir: str, seed: int = 12345) -> DataFrame:
    """Search random forest (trees x depth) and linear SVM (regularisation) settings for loan default.

    Each setting is fitted on the training part and scored by area under the
    ROC curve on the validation part (hash split of loan_id, 30%); best = 1
    marks the highest AUC per model family.
    """
    frame, numeric = _tuning_frame(loans(spark, data_dir))
    frame = frame.withColumn("_valid", hash_uniform("loan_id", seed) < 0.3).cache()
    train, valid = frame.where(~F.col("_valid")), frame.where(F.col("_valid"))
    index = StringIndexer(inputCols=CATEGORIES, outputCols=[f"{c}_idx" for c in CATEGORIES], handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORIES], outputCols=[f"{c}_vec" for c in CATEGORIES],
                           handleInvalid="keep")
    assemble = VectorAssembler(inputCols=numeric + [f"{c}_vec" for c in CATEGORIES], outputCol="raw")
    scale = StandardScaler(inputCol="raw", outputCol="features")
    evaluator = BinaryClassificationEvaluator(labelCol="bad", rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    settings = [("random_forest", f"num_trees={t},max_depth={d}",
                 RandomForestClassifier(labelCol="bad", featuresCol="features", numTrees=t, maxDepth=d, seed=seed))
                for t in (20, 60) for d in (4, 8)]
    settings += [("linear_svm", f"reg_param={r}", LinearSVC(labelCol="bad", featuresCol="features", regParam=r, maxIter=50))
                 for r in (0.001, 0.01, 0.1)]
    rows = []
    for family, setting, est in settings:
        model = Pipeline(stages=[index, onehot, assemble, scale, est]).fit(train)
        rows.append((family, setting, float(evaluator.evaluate(model.transform(valid)))))
    best = {}
    for family, setting, auc in rows:
        if family not in best or auc > best[family][1]:
            best[family] = (setting, auc)
    return spark.createDataFrame([(f, s, a, int(best[f][0] == s)) for f, s, a in rows],
                                 "model string, setting string, auc double, best int")
