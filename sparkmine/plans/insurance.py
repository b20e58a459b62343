"""Auto insurance claim jobs: screening, feature preparation, cluster count and profiling.

Inputs are every policy column except the ids and the claim amount. A value is
missing when null or, for text, '?' after trimming.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmine.functions.keys import hash_uniform
from sparkmine.ml.cluster import assign, gap_statistic, lloyd_many
from sparkmine.ml.regression import cross_products, fit_from_gram, fit_overlapping
from sparkmine.operators import features as fx
from sparkmine.operators.columns import select_columns as select_by_spec
from sparkmine.operators.ordering import row_index as number_rows
from sparkmine.sources.sinks import write_job_table
from sparkmine.sources.tables import read_table

IDS = ["row_id", "household_id"]
TARGET = "claim_amount"
MEASURES = [f"var{i}" for i in range(1, 9)] + [f"nvvar{i}" for i in range(1, 5)]
# Every column of the policy claim table, in table order.
CLAIM_COLUMNS = (
    ["row_id", "household_id", "vehicle", "calendar_year", "model_year", "ordcat", "blind_make", "blind_model",
     "blind_submodel"] + [f"cat{i}" for i in range(1, 13)] + ["nvcat"] + [f"var{i}" for i in range(1, 9)]
    + [f"nvvar{i}" for i in range(1, 5)] + ["claim_amount"]
)

# Fields of one claim record held in a household's JSON document.
CLAIM_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("vehicle", T.LongType()),
        T.StructField("claim_amount", T.DoubleType()),
    ]
)
CATEGORY_COLUMNS = ["blind_make", "blind_model", "blind_submodel"] + [f"cat{i}" for i in range(1, 13)] + ["nvcat"]


def claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "policy_claims")


def _is_text(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, T.StringType)


def _present(df: DataFrame, c: str) -> Column:
    """The value, or null when missing (null, or '?' after trimming for text)."""
    x = F.col(c)
    return F.when(F.trim(x) != "?", x) if _is_text(df, c) else x


def inputs(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in IDS and c != TARGET]


def level_counts(df: DataFrame, cols: list[str], present: bool = True) -> DataFrame:
    """(column_name, n_levels, n_missing) from one long distinct pass instead of many distinct aggregates."""
    long = fx.long_form(df, [], {c: (_present(df, c) if present else F.col(c)).cast("string") for c in cols})
    levels = long.where(F.col("value").isNotNull()).groupBy("column_name").agg(F.count_distinct("value").alias("n_levels"))
    missing = long.groupBy("column_name").agg(F.count(F.when(F.col("value").isNull(), 1)).alias("n_missing"))
    return missing.join(levels, "column_name", "left").select(
        "column_name", F.coalesce("n_levels", F.lit(0)).alias("n_levels"), "n_missing"
    )


def screen(df: DataFrame, max_missing_pct: float = 20.0, max_levels: int = 50) -> DataFrame:
    cols = inputs(df)
    total = df.count()
    counts = {r["column_name"]: r for r in level_counts(df, cols).collect()}
    rows = []
    for c in cols:
        kind = "text" if _is_text(df, c) else "numeric"
        pct = 100.0 * counts[c]["n_missing"] / total if total else 0.0
        lv = int(counts[c]["n_levels"])
        reason = "missing" if pct > max_missing_pct else ("levels" if kind == "text" and lv > max_levels else None)
        rows.append((c, kind, pct, lv, int(reason is not None), reason))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, kind string, missing_pct double, n_levels bigint, rejected int, reason string"
    )


def screen_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inputs rejected for too many missing values or too many levels."""
    return screen(claims(spark, data_dir))


def prepare(df: DataFrame, rare: float = 0.1) -> tuple[DataFrame, dict[str, Column], DataFrame, DataFrame]:
    """(imputed and pooled rows, prepared features as expressions over them, screening report, cap counts)."""
    spark = df.sparkSession
    report = screen(df)
    kept = [r["column_name"] for r in report.where("rejected = 0").collect()]
    nums = [c for c in kept if not _is_text(df, c)]
    texts = [c for c in kept if _is_text(df, c)]
    st = fx.column_stats(df.select(*[_present(df, c).alias(c) for c in nums]), nums) if nums else {}
    imputed = df.select(
        "row_id", TARGET,
        *[F.coalesce(F.col(c).cast("double"), F.lit(st[c]["mean"])).alias(c) for c in nums],
        *[F.coalesce(_present(df, c), F.lit("_MISSING_")).alias(c) for c in texts],
    ).cache()
    capped, moved = fx.cap_expressions(imputed, nums) if nums else ({}, {})
    cap_counts = imputed.agg(*[F.sum(moved[c].cast("long")).alias(c) for c in nums]).first() if nums else None
    cap_table = spark.createDataFrame([(c, int(cap_counts[c] or 0)) for c in nums], "column_name string, n_capped bigint")
    total = imputed.count()
    kept_levels = {}
    if texts:
        long = fx.long_form(imputed, [], {c: F.col(c) for c in texts})
        shares = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")).where(
            F.col("n") >= F.lit(rare * total)
        ).collect()
        for r in shares:
            kept_levels.setdefault(r["column_name"], []).append(r["value"])
    pooled = imputed.select(
        "row_id",
        TARGET,
        *[capped[c].alias(c) for c in nums],
        *[F.when(F.col(c).isin(*kept_levels.get(c, [])), F.col(c)).otherwise(F.lit("_OTHER_")).alias(c) for c in texts],
    ).cache()
    z = fx.standardize(pooled, nums) if nums else {}
    feats: dict[str, Column] = {c: z[c] for c in nums}
    if texts:
        level_rows = fx.long_form(pooled, [], {c: F.col(c) for c in texts}).distinct().collect()
        levels: dict[str, list[str]] = {}
        for r in level_rows:
            levels.setdefault(r["column_name"], []).append(r["value"])
        for c in texts:
            lv = sorted(levels.get(c, []))
            if len(lv) == 2:
                lv = lv[1:]
            for v in lv:
                feats[f"{c}={v}"] = F.when(F.col(c) == v, F.lit(1.0)).otherwise(F.lit(-1.0))
    return pooled, feats, report, cap_table


def insurance_feature_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen, impute, cap, pool rare levels, signed dummies, standardize; written in long form."""
    rows, feats, report, caps = prepare(claims(spark, data_dir))
    write_job_table(spark, report.where("rejected = 1"), "insurance_feature_prep", "rejected_inputs")
    write_job_table(spark, caps, "insurance_feature_prep", "cap_counts")
    return write_job_table(spark, fx.long_form(rows, ["row_id"], feats, name="feature"), "insurance_feature_prep", "prepared")


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(row_id, x): prepared features packed into one vector per row in a fixed feature order."""
    rows, feats, _, _ = prepare(claims(spark, data_dir))
    return rows.select("row_id", feature_array(feats).alias("x"))


def feature_array(feats: dict[str, Column]) -> Column:
    return F.array(*[F.coalesce(c.cast("double"), F.lit(0.0)) for c in feats.values()])


def insurance_cluster_count(spark: SparkSession, data_dir: str, max_k: int = 20, b: int = 10, min_k: int = 2,
                            seed: int = 12345) -> DataFrame:
    """Gap statistic for k = 1..max_k on the prepared features; row labels for the chosen k are written."""
    vecs = feature_vectors(spark, data_dir).cache()
    curve, centres = gap_statistic(vecs, "x", "row_id", list(range(1, max_k + 1)), b=b, seed=seed, min_k=min_k)
    chosen = next(r["k"] for r in curve if r["chosen"])
    labels = assign(vecs, "x", centres[chosen], "cluster").select("row_id", "cluster")
    write_job_table(spark, labels, "insurance_cluster_count", "row_labels")
    return spark.createDataFrame(
        [(r["k"], r["log_w"], r["gap"], r["se"], r["chosen"]) for r in curve],
        "k int, log_w double, gap double, se double, chosen int",
    )


def cubic_clustering_criterion(r2: float, n: int, k: int, eig: np.ndarray) -> tuple[float | None, float | None]:
    """Sarle's (1983) expected R-squared under a uniform null and the CCC, from covariance eigenvalues."""
    p = len(eig)
    s = np.sqrt(np.clip(np.sort(eig)[::-1], 0.0, None))
    s = s[s > 1e-12]
    p = len(s)
    if k < 2 or p == 0:
        return None, None
    p_star = p
    for cand in range(min(p, k - 1), 0, -1):
        c = (np.prod(s[:cand]) / k) ** (1.0 / cand)
        if s[cand - 1] / c >= 1.0:
            p_star = cand
            break
    c = (np.prod(s[:p_star]) / k) ** (1.0 / p_star)
    u = s / c
    head = (1.0 / (n + u[:p_star])).sum() + (u[p_star:] ** 2 / (n + u[p_star:])).sum()
    er2 = 1.0 - head / (u ** 2).sum() * ((n - k) ** 2 / n) * (1.0 + 4.0 / n)
    if r2 >= 1.0:
        return er2, None
    ccc = math.log((1.0 - er2) / (1.0 - r2)) * math.sqrt(n * p_star / 2.0) / (0.001 + er2) ** 1.2
    return er2, ccc


def ccc_curve(spark: SparkSession, data_dir: str, max_k: int = 20, seed: int = 12345) -> DataFrame:
    """R-squared, its expected value under a uniform null and the cubic clustering criterion for k = 1..max_k."""
    from sparkmine.ml.reduce import dense_gram

    vecs = feature_vectors(spark, data_dir).cache()
    g, s, n = dense_gram(vecs, "x")
    mean = s / n
    cov = (g - n * np.outer(mean, mean)) / max(n - 1, 1)
    total_ss = float(np.trace(g) - n * mean @ mean)
    ks = list(range(1, max_k + 1))
    fits = lloyd_many(vecs, "x", "row_id", ks, seed=seed)
    rows = []
    for k in ks:
        w = fits[(0, k)][1]
        r2 = 1.0 - w / total_ss if total_ss > 0 else None
        er2, ccc = cubic_clustering_criterion(r2, n, k, np.linalg.eigvalsh(cov)) if r2 is not None else (None, None)
        rows.append((k, float(w), r2, None if er2 is None else float(er2), None if ccc is None else float(ccc)))
    return spark.createDataFrame(rows, "k int, within_ss double, r2 double, expected_r2 double, ccc double")


# DuckDB statement: claim measures capped at mean plus or minus three standard deviations, long form.
CAP_OUTLIERS_SQL = """
SELECT row_id, 'var1' AS column_name,
       CASE WHEN var1 > s.m + 3 * s.sd THEN s.m + 3 * s.sd WHEN var1 < s.m - 3 * s.sd THEN s.m - 3 * s.sd
            ELSE CAST(var1 AS DOUBLE) END AS value
FROM policy_claims, (SELECT avg(var1) AS m, stddev_samp(var1) AS sd FROM policy_claims) s
UNION ALL
SELECT row_id, 'var2' AS column_name,
       CASE WHEN var2 > s.m + 3 * s.sd THEN s.m + 3 * s.sd WHEN var2 < s.m - 3 * s.sd THEN s.m - 3 * s.sd
            ELSE CAST(var2 AS DOUBLE) END AS value
FROM policy_claims, (SELECT avg(var2) AS m, stddev_samp(var2) AS sd FROM policy_claims) s
UNION ALL
SELECT row_id, 'var3' AS column_name,
       CASE WHEN var3 > s.m + 3 * s.sd THEN s.m + 3 * s.sd WHEN var3 < s.m - 3 * s.sd THEN s.m - 3 * s.sd
            ELSE CAST(var3 AS DOUBLE) END AS value
FROM policy_claims, (SELECT avg(var3) AS m, stddev_samp(var3) AS sd FROM policy_claims) s
UNION ALL
SELECT row_id, 'var4' AS column_name,
       CASE WHEN var4 > s.m + 3 * s.sd THEN s.m + 3 * s.sd WHEN var4 < s.m - 3 * s.sd THEN s.m - 3 * s.sd
            ELSE CAST(var4 AS DOUBLE) END AS value
FROM policy_claims, (SELECT avg(var4) AS m, stddev_samp(var4) AS sd FROM policy_claims) s
UNION ALL
SELECT row_id, 'var5' AS column_name,
       CASE WHEN var5 > s.m + 3 * s.sd THEN s.m + 3 * s.sd WHEN var5 < s.m - 3 * s.sd THEN s.m - 3 * s.sd
            ELSE CAST(var5 AS DOUBLE) END AS value
FROM policy_claims, (SELECT avg(var5) AS m, stddev_samp(var5) AS sd FROM policy_claims) s
UNION ALL
SELECT row_id, 'var6' AS column_name,
       CASE WHEN var6 > s.m + 3 * s.sd THEN s.m + 3 * s.sd WHEN var6 < s.m - 3 * s.sd THEN s.m - 3 * s.sd
            ELSE CAST(var6 AS DOUBLE) END AS value
FROM policy_claims, (SELECT avg(var6) AS m, stddev_samp(var6) AS sd FROM policy_claims) s
UNION ALL
SELECT row_id, 'var7' AS column_name,
       CASE WHEN var7 > s.m + 3 * s.sd THEN s.m + 3 * s.sd WHEN var7 < s.m - 3 * s.sd THEN s.m - 3 * s.sd
            ELSE CAST(var7 AS DOUBLE) END AS value
FROM policy_claims, (SELECT avg(var7) AS m, stddev_samp(var7) AS sd FROM policy_claims) s
UNION ALL
SELECT row_id, 'var8' AS column_name,
       CASE WHEN var8 > s.m + 3 * s.sd THEN s.m + 3 * s.sd WHEN var8 < s.m - 3 * s.sd THEN s.m - 3 * s.sd
            ELSE CAST(var8 AS DOUBLE) END AS value
FROM policy_claims, (SELECT avg(var8) AS m, stddev_samp(var8) AS sd FROM policy_claims) s
UNION ALL
SELECT row_id, 'nvvar1' AS column_name,
       CASE WHEN nvvar1 > s.m + 3 * s.sd THEN s.m + 3 * s.sd WHEN nvvar1 < s.m - 3 * s.sd THEN s.m - 3 * s.sd
            ELSE CAST(nvvar1 AS DOUBLE) END AS value
FROM policy_claims, (SELECT avg(nvvar1) AS m, stddev_samp(nvvar1) AS sd FROM policy_claims) s
UNION ALL
SELECT row_id, 'nvvar2' AS column_name,
       CASE WHEN nvvar2 > s.m + 3 * s.sd THEN s.m + 3 * s.sd WHEN nvvar2 < s.m - 3 * s.sd THEN s.m - 3 * s.sd
            ELSE CAST(nvvar2 AS DOUBLE) END AS value
FROM policy_claims, (SELECT avg(nvvar2) AS m, stddev_samp(nvvar2) AS sd FROM policy_claims) s
UNION ALL
SELECT row_id, 'nvvar3' AS column_name,
       CASE WHEN nvvar3 > s.m + 3 * s.sd THEN s.m + 3 * s.sd WHEN nvvar3 < s.m - 3 * s.sd THEN s.m - 3 * s.sd
            ELSE CAST(nvvar3 AS DOUBLE) END AS value
FROM policy_claims, (SELECT avg(nvvar3) AS m, stddev_samp(nvvar3) AS sd FROM policy_claims) s
UNION ALL
SELECT row_id, 'nvvar4' AS column_name,
       CASE WHEN nvvar4 > s.m + 3 * s.sd THEN s.m + 3 * s.sd WHEN nvvar4 < s.m - 3 * s.sd THEN s.m - 3 * s.sd
            ELSE CAST(nvvar4 AS DOUBLE) END AS value
FROM policy_claims, (SELECT avg(nvvar4) AS m, stddev_samp(nvvar4) AS sd FROM policy_claims) s
"""


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures capped at mean -/+ 3 sd in long form; capped counts per column are written."""
    d = claims(spark, data_dir)
    capped, moved = fx.cap_expressions(d, MEASURES)
    counts = d.agg(*[F.sum(moved[c].cast("long")).alias(c) for c in MEASURES]).first()
    write_job_table(spark, spark.createDataFrame([(c, int(counts[c] or 0)) for c in MEASURES], "column_name string, n_capped bigint"),
                    "cap_outliers", "cap_counts")
    return fx.long_form(d, ["row_id"], capped)


# DuckDB statement: levels under a tenth of all rows pooled as '_OTHER_', missing values untouched.
GROUP_RARE_LEVELS_SQL = """
SELECT row_id, 'blind_make' AS column_name,
       CASE WHEN blind_make IS NULL OR trim(blind_make) = '?' THEN blind_make
            WHEN (SELECT count(*) FROM policy_claims q WHERE q.blind_make = p.blind_make) < 0.1 * (SELECT count(*) FROM policy_claims)
            THEN '_OTHER_' ELSE blind_make END AS value
FROM policy_claims p
UNION ALL
SELECT row_id, 'blind_model' AS column_name,
       CASE WHEN blind_model IS NULL OR trim(blind_model) = '?' THEN blind_model
            WHEN (SELECT count(*) FROM policy_claims q WHERE q.blind_model = p.blind_model) < 0.1 * (SELECT count(*) FROM policy_claims)
            THEN '_OTHER_' ELSE blind_model END AS value
FROM policy_claims p
UNION ALL
SELECT row_id, 'blind_submodel' AS column_name,
       CASE WHEN blind_submodel IS NULL OR trim(blind_submodel) = '?' THEN blind_submodel
            WHEN (SELECT count(*) FROM policy_claims q WHERE q.blind_submodel = p.blind_submodel) < 0.1 * (SELECT count(*) FROM policy_claims)
            THEN '_OTHER_' ELSE blind_submodel END AS value
FROM policy_claims p
UNION ALL
SELECT row_id, 'cat1' AS column_name,
       CASE WHEN cat1 IS NULL OR trim(cat1) = '?' THEN cat1
            WHEN (SELECT count(*) FROM policy_claims q WHERE q.cat1 = p.cat1) < 0.1 * (SELECT count(*) FROM policy_claims)
            THEN '_OTHER_' ELSE cat1 END AS value
FROM policy_claims p
UNION ALL
SELECT row_id, 'cat2' AS column_name,
       CASE WHEN cat2 IS NULL OR trim(cat2) = '?' THEN cat2
            WHEN (SELECT count(*) FROM policy_claims q WHERE q.cat2 = p.cat2) < 0.1 * (SELECT count(*) FROM policy_claims)
            THEN '_OTHER_' ELSE cat2 END AS value
FROM policy_claims p
UNION ALL
SELECT row_id, 'cat3' AS column_name,
       CASE WHEN cat3 IS NULL OR trim(cat3) = '?' THEN cat3
            WHEN (SELECT count(*) FROM policy_claims q WHERE q.cat3 = p.cat3) < 0.1 * (SELECT count(*) FROM policy_claims)
            THEN '_OTHER_' ELSE cat3 END AS value
FROM policy_claims p
UNION ALL
SELECT row_id, 'cat4' AS column_name,
       CASE WHEN cat4 IS NULL OR trim(cat4) = '?' THEN cat4
            WHEN (SELECT count(*) FROM policy_claims q WHERE q.cat4 = p.cat4) < 0.1 * (SELECT count(*) FROM policy_claims)
            THEN '_OTHER_' ELSE cat4 END AS value
FROM policy_claims p
UNION ALL
SELECT row_id, 'cat5' AS column_name,
       CASE WHEN cat5 IS NULL OR trim(cat5) = '?' THEN cat5
            WHEN (SELECT count(*) FROM policy_claims q WHERE q.cat5 = p.cat5) < 0.1 * (SELECT count(*) FROM policy_claims)
            THEN '_OTHER_' ELSE cat5 END AS value
FROM policy_claims p
UNION ALL
SELECT row_id, 'cat6' AS column_name,
       CASE WHEN cat6 IS NULL OR trim(cat6) = '?' THEN cat6
            WHEN (SELECT count(*) FROM policy_claims q WHERE q.cat6 = p.cat6) < 0.1 * (SELECT count(*) FROM policy_claims)
            THEN '_OTHER_' ELSE cat6 END AS value
FROM policy_claims p
UNION ALL
SELECT row_id, 'cat7' AS column_name,
       CASE WHEN cat7 IS NULL OR trim(cat7) = '?' THEN cat7
            WHEN (SELECT count(*) FROM policy_claims q WHERE q.cat7 = p.cat7) < 0.1 * (SELECT count(*) FROM policy_claims)
            THEN '_OTHER_' ELSE cat7 END AS value
FROM policy_claims p
UNION ALL
SELECT row_id, 'cat8' AS column_name,
       CASE WHEN cat8 IS NULL OR trim(cat8) = '?' THEN cat8
            WHEN (SELECT count(*) FROM policy_claims q WHERE q.cat8 = p.cat8) < 0.1 * (SELECT count(*) FROM policy_claims)
            THEN '_OTHER_' ELSE cat8 END AS value
FROM policy_claims p
UNION ALL
SELECT row_id, 'cat9' AS column_name,
       CASE WHEN cat9 IS NULL OR trim(cat9) = '?' THEN cat9
            WHEN (SELECT count(*) FROM policy_claims q WHERE q.cat9 = p.cat9) < 0.1 * (SELECT count(*) FROM policy_claims)
            THEN '_OTHER_' ELSE cat9 END AS value
FROM policy_claims p
UNION ALL
SELECT row_id, 'cat10' AS column_name,
       CASE WHEN cat10 IS NULL OR trim(cat10) = '?' THEN cat10
            WHEN (SELECT count(*) FROM policy_claims q WHERE q.cat10 = p.cat10) < 0.1 * (SELECT count(*) FROM policy_claims)
            THEN '_OTHER_' ELSE cat10 END AS value
FROM policy_claims p
UNION ALL
SELECT row_id, 'cat11' AS column_name,
       CASE WHEN cat11 IS NULL OR trim(cat11) = '?' THEN cat11
            WHEN (SELECT count(*) FROM policy_claims q WHERE q.cat11 = p.cat11) < 0.1 * (SELECT count(*) FROM policy_claims)
            THEN '_OTHER_' ELSE cat11 END AS value
FROM policy_claims p
UNION ALL
SELECT row_id, 'cat12' AS column_name,
       CASE WHEN cat12 IS NULL OR trim(cat12) = '?' THEN cat12
            WHEN (SELECT count(*) FROM policy_claims q WHERE q.cat12 = p.cat12) < 0.1 * (SELECT count(*) FROM policy_claims)
            THEN '_OTHER_' ELSE cat12 END AS value
FROM policy_claims p
UNION ALL
SELECT row_id, 'nvcat' AS column_name,
       CASE WHEN nvcat IS NULL OR trim(nvcat) = '?' THEN nvcat
            WHEN (SELECT count(*) FROM policy_claims q WHERE q.nvcat = p.nvcat) < 0.1 * (SELECT count(*) FROM policy_claims)
            THEN '_OTHER_' ELSE nvcat END AS value
FROM policy_claims p
"""


def group_rare_levels(spark: SparkSession, data_dir: str, cutoff: float = 0.1) -> DataFrame:
    """Levels with share below ``cutoff`` become '_OTHER_'; null and '?' stay as they are.

    At most 1 / cutoff levels per column can reach the cutoff, so the kept
    levels form a small, bounded list.
    """
    d = claims(spark, data_dir)
    total = d.count()
    long = fx.long_form(d, ["row_id"], {c: F.col(c) for c in CATEGORY_COLUMNS})
    real = F.col("value").isNotNull() & (F.col("value") != "?")
    frequent = long.where(real).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= F.lit(cutoff * total)
    ).select("column_name", "value", F.lit(True).alias("_keep"))
    j = long.join(frequent, ["column_name", "value"], "left")
    return j.select("row_id", "column_name",
                    F.when(~real | F.col("value").isNull(), F.col("value")).when(F.col("_keep"), F.col("value")).otherwise(F.lit("_OTHER_")).alias("value"))


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, Spark type, modelling role and measurement level of every column."""
    d = claims(spark, data_dir)
    rejected = {r["column_name"] for r in screen(d).where("rejected = 1").collect()}
    counts = {r["column_name"]: r["n_levels"] for r in level_counts(d, d.columns).collect()}
    rows = []
    for i, f in enumerate(d.schema.fields):
        c = f.name
        role = "id" if c in IDS else "target" if c == TARGET else "rejected" if c in rejected else "input"
        if c in IDS:
            level = "nominal"
        elif counts.get(c) == 2:
            level = "binary"
        elif isinstance(f.dataType, T.StringType):
            level = "nominal"
        else:
            level = "interval"
        rows.append((i + 1, c, f.dataType.simpleString(), role, level))
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, role string, level string")


# DuckDB statement: exact distinct and null counts of every policy claim column.
COUNT_LEVELS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT \"{c}\") AS n_distinct, count(*) - count(\"{c}\") AS n_null "
    "FROM policy_claims"
    for c in CLAIM_COLUMNS
)


def count_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null values and null rows of every column."""
    d = claims(spark, data_dir)
    out = level_counts(d, d.columns, present=False)
    return out.select("column_name", F.col("n_levels").cast("long").alias("n_distinct"), F.col("n_missing").cast("long").alias("n_null"))


# DuckDB statement: one-way frequencies with percentages, null as its own level.
FREQUENCY_SQL = """
SELECT column_name, level, n, 100.0 * n / (SELECT count(*) FROM policy_claims) AS percent FROM (
SELECT 'cat1' AS column_name, CAST(cat1 AS VARCHAR) AS level, count(*) AS n FROM policy_claims GROUP BY cat1
UNION ALL
SELECT 'cat2' AS column_name, CAST(cat2 AS VARCHAR) AS level, count(*) AS n FROM policy_claims GROUP BY cat2
UNION ALL
SELECT 'cat3' AS column_name, CAST(cat3 AS VARCHAR) AS level, count(*) AS n FROM policy_claims GROUP BY cat3
UNION ALL
SELECT 'cat4' AS column_name, CAST(cat4 AS VARCHAR) AS level, count(*) AS n FROM policy_claims GROUP BY cat4
UNION ALL
SELECT 'cat5' AS column_name, CAST(cat5 AS VARCHAR) AS level, count(*) AS n FROM policy_claims GROUP BY cat5
UNION ALL
SELECT 'cat6' AS column_name, CAST(cat6 AS VARCHAR) AS level, count(*) AS n FROM policy_claims GROUP BY cat6
UNION ALL
SELECT 'cat7' AS column_name, CAST(cat7 AS VARCHAR) AS level, count(*) AS n FROM policy_claims GROUP BY cat7
UNION ALL
SELECT 'cat8' AS column_name, CAST(cat8 AS VARCHAR) AS level, count(*) AS n FROM policy_claims GROUP BY cat8
UNION ALL
SELECT 'cat9' AS column_name, CAST(cat9 AS VARCHAR) AS level, count(*) AS n FROM policy_claims GROUP BY cat9
UNION ALL
SELECT 'cat10' AS column_name, CAST(cat10 AS VARCHAR) AS level, count(*) AS n FROM policy_claims GROUP BY cat10
UNION ALL
SELECT 'cat11' AS column_name, CAST(cat11 AS VARCHAR) AS level, count(*) AS n FROM policy_claims GROUP BY cat11
UNION ALL
SELECT 'cat12' AS column_name, CAST(cat12 AS VARCHAR) AS level, count(*) AS n FROM policy_claims GROUP BY cat12
UNION ALL
SELECT 'nvcat' AS column_name, CAST(nvcat AS VARCHAR) AS level, count(*) AS n FROM policy_claims GROUP BY nvcat
UNION ALL
SELECT 'blind_make' AS column_name, CAST(blind_make AS VARCHAR) AS level, count(*) AS n FROM policy_claims GROUP BY blind_make)
"""


def frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way frequencies with percentages of the category columns (null is a level)."""
    d = claims(spark, data_dir)
    cols = [f"cat{i}" for i in range(1, 13)] + ["nvcat", "blind_make"]
    total = d.count()
    long = fx.long_form(d, [], {c: F.col(c) for c in cols}, value="level")
    return long.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n")).select(
        "column_name", "level", "n", (F.lit(100.0) * F.col("n") / F.lit(float(total))).alias("percent")
    )


# DuckDB statement: one row of summary statistics per claim measure.
TRANSPOSE_STATS_SQL = """
SELECT 'var1' AS column_name, count(var1) AS n, avg(var1) AS mean, stddev_samp(var1) AS std, CAST(min(var1) AS DOUBLE) AS min, CAST(max(var1) AS DOUBLE) AS max, CAST(sum(var1) AS DOUBLE) AS sum FROM policy_claims
UNION ALL
SELECT 'var2' AS column_name, count(var2) AS n, avg(var2) AS mean, stddev_samp(var2) AS std, CAST(min(var2) AS DOUBLE) AS min, CAST(max(var2) AS DOUBLE) AS max, CAST(sum(var2) AS DOUBLE) AS sum FROM policy_claims
UNION ALL
SELECT 'var3' AS column_name, count(var3) AS n, avg(var3) AS mean, stddev_samp(var3) AS std, CAST(min(var3) AS DOUBLE) AS min, CAST(max(var3) AS DOUBLE) AS max, CAST(sum(var3) AS DOUBLE) AS sum FROM policy_claims
UNION ALL
SELECT 'var4' AS column_name, count(var4) AS n, avg(var4) AS mean, stddev_samp(var4) AS std, CAST(min(var4) AS DOUBLE) AS min, CAST(max(var4) AS DOUBLE) AS max, CAST(sum(var4) AS DOUBLE) AS sum FROM policy_claims
UNION ALL
SELECT 'var5' AS column_name, count(var5) AS n, avg(var5) AS mean, stddev_samp(var5) AS std, CAST(min(var5) AS DOUBLE) AS min, CAST(max(var5) AS DOUBLE) AS max, CAST(sum(var5) AS DOUBLE) AS sum FROM policy_claims
UNION ALL
SELECT 'var6' AS column_name, count(var6) AS n, avg(var6) AS mean, stddev_samp(var6) AS std, CAST(min(var6) AS DOUBLE) AS min, CAST(max(var6) AS DOUBLE) AS max, CAST(sum(var6) AS DOUBLE) AS sum FROM policy_claims
UNION ALL
SELECT 'var7' AS column_name, count(var7) AS n, avg(var7) AS mean, stddev_samp(var7) AS std, CAST(min(var7) AS DOUBLE) AS min, CAST(max(var7) AS DOUBLE) AS max, CAST(sum(var7) AS DOUBLE) AS sum FROM policy_claims
UNION ALL
SELECT 'var8' AS column_name, count(var8) AS n, avg(var8) AS mean, stddev_samp(var8) AS std, CAST(min(var8) AS DOUBLE) AS min, CAST(max(var8) AS DOUBLE) AS max, CAST(sum(var8) AS DOUBLE) AS sum FROM policy_claims
UNION ALL
SELECT 'nvvar1' AS column_name, count(nvvar1) AS n, avg(nvvar1) AS mean, stddev_samp(nvvar1) AS std, CAST(min(nvvar1) AS DOUBLE) AS min, CAST(max(nvvar1) AS DOUBLE) AS max, CAST(sum(nvvar1) AS DOUBLE) AS sum FROM policy_claims
UNION ALL
SELECT 'nvvar2' AS column_name, count(nvvar2) AS n, avg(nvvar2) AS mean, stddev_samp(nvvar2) AS std, CAST(min(nvvar2) AS DOUBLE) AS min, CAST(max(nvvar2) AS DOUBLE) AS max, CAST(sum(nvvar2) AS DOUBLE) AS sum FROM policy_claims
UNION ALL
SELECT 'nvvar3' AS column_name, count(nvvar3) AS n, avg(nvvar3) AS mean, stddev_samp(nvvar3) AS std, CAST(min(nvvar3) AS DOUBLE) AS min, CAST(max(nvvar3) AS DOUBLE) AS max, CAST(sum(nvvar3) AS DOUBLE) AS sum FROM policy_claims
UNION ALL
SELECT 'nvvar4' AS column_name, count(nvvar4) AS n, avg(nvvar4) AS mean, stddev_samp(nvvar4) AS std, CAST(min(nvvar4) AS DOUBLE) AS min, CAST(max(nvvar4) AS DOUBLE) AS max, CAST(sum(nvvar4) AS DOUBLE) AS sum FROM policy_claims
UNION ALL
SELECT 'claim_amount' AS column_name, count(claim_amount) AS n, avg(claim_amount) AS mean, stddev_samp(claim_amount) AS std, CAST(min(claim_amount) AS DOUBLE) AS min, CAST(max(claim_amount) AS DOUBLE) AS max, CAST(sum(claim_amount) AS DOUBLE) AS sum FROM policy_claims
"""


def transpose_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per measure with n, mean, sd, min, max and sum (one aggregate, then unpivot)."""
    d = claims(spark, data_dir)
    cols = MEASURES + [TARGET]
    long = fx.long_form(d, [], {c: F.col(c).cast("double") for c in cols})
    return long.groupBy("column_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"), F.sum("value").alias("sum"),
    )


# DuckDB statement: gap-free row numbers under (household_id, vehicle, row_id).
ROW_INDEX_SQL = """
SELECT row_id, row_number() OVER (ORDER BY household_id, vehicle, row_id) AS row_number FROM policy_claims
"""


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free row number by household, vehicle and row id."""
    d = claims(spark, data_dir).select("row_id", "household_id", "vehicle")
    return number_rows(d, ["household_id", "vehicle", "row_id"], "row_number").select("row_id", "row_number")


# DuckDB statement: each household's last row by vehicle and row_id, with its ordinal.
LAST_PER_GROUP_SQL = """
SELECT household_id, row_id, vehicle, claim_amount, n AS ordinal FROM (
  SELECT *, row_number() OVER (PARTITION BY household_id ORDER BY vehicle DESC, row_id DESC) AS r,
         count(*) OVER (PARTITION BY household_id) AS n
  FROM policy_claims) WHERE r = 1
"""


def last_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each household's last row by vehicle and row id, with its ordinal (a partial aggregate)."""
    d = claims(spark, data_dir)
    g = d.groupBy("household_id").agg(
        F.max_by(F.struct("row_id", "vehicle", "claim_amount"), F.struct("vehicle", "row_id")).alias("r"),
        F.count(F.lit(1)).alias("ordinal"),
    )
    return g.select("household_id", "r.row_id", "r.vehicle", "r.claim_amount", F.col("ordinal").cast("long"))


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep, drop, rename and reorder by name, numbered range, prefix and type."""
    d = claims(spark, data_dir)
    return select_by_spec(
        d,
        [("name", "row_id"), ("range", "cat", 3, 5), ("prefix", "nvvar"), ("type", "double")],
        drop=["var3"],
        rename={"row_id": "claim_row"},
    )


def select_variables(spark: SparkSession, data_dir: str, screen_r2: float = 0.005, min_gain: float = 0.0005) -> DataFrame:
    """R-squared screen of each measure on the claim amount, then forward selection, from one Gram matrix."""
    d = claims(spark, data_dir).dropna(subset=MEASURES)
    g, n = cross_products(d, [F.col(c) for c in MEASURES] + [F.col(TARGET)])
    y = len(MEASURES) + 1
    r2 = {c: fit_from_gram(g, [i + 1], y, n).r2 for i, c in enumerate(MEASURES)}
    passed = [c for c in MEASURES if r2[c] >= screen_r2]
    chosen: list[str] = []
    entry: dict[str, tuple[int, float]] = {}
    current = 0.0
    while True:
        best = None
        for c in sorted(set(passed) - set(chosen)):
            idx = [MEASURES.index(x) + 1 for x in chosen + [c]]
            val = fit_from_gram(g, idx, y, n).r2
            if best is None or val > best[1] + 1e-15:
                best = (c, val)
        if best is None or best[1] - current < min_gain:
            break
        chosen.append(best[0])
        current = best[1]
        entry[best[0]] = (len(chosen), current)
    rows = [(c, float(r2[c]), int(c in passed), entry.get(c, (None, None))[0], entry.get(c, (None, None))[1]) for c in MEASURES]
    return spark.createDataFrame(rows, "column_name string, r2 double, passed int, step int, cumulative_r2 double")


# DuckDB statement: the best two-way split of every screened input by Pearson's chi-square on "a claim occurred".
SELECT_BY_CHI_SQUARE_SQL = """
WITH t AS (SELECT *, CASE WHEN claim_amount > 0 THEN 1 ELSE 0 END AS hit FROM policy_claims),
long AS ({inputs}),
kept AS (SELECT column_name, text FROM long GROUP BY ALL HAVING count(*) FILTER (v IS NULL) <= 0.2 * count(*)
         AND (NOT text OR count(DISTINCT v) <= 50)),
r AS (SELECT column_name, text, v, hit, CASE WHEN text THEN NULL ELSE CAST(v AS DOUBLE) END AS x
      FROM long JOIN kept USING (column_name, text) WHERE v IS NOT NULL),
w AS (SELECT *, min(x) OVER (PARTITION BY column_name) AS lo, max(x) OVER (PARTITION BY column_name) AS hi FROM r),
g AS (SELECT column_name, CASE WHEN text THEN v END AS level,
             CASE WHEN text THEN 0 WHEN hi = lo THEN 1 ELSE least(floor((x - lo) / ((hi - lo) / 50)) + 1, 50) END AS bin,
             max(x) AS top, count(*) AS n, sum(hit) AS e FROM w GROUP BY 1, 2, 3),
s AS (SELECT column_name, level, bin, sum(n) OVER c AS nn, sum(e) OVER c AS ee, max(top) OVER b AS top,
             CASE WHEN level IS NULL THEN sum(n) OVER b ELSE n END AS n, CASE WHEN level IS NULL THEN sum(e) OVER b ELSE e END AS e
      FROM g WINDOW c AS (PARTITION BY column_name), b AS (PARTITION BY column_name ORDER BY bin)),
q AS (SELECT *, CASE WHEN n < nn AND ee > 0 AND ee < nn
                     THEN nn * power(e * (nn - n - ee + e) - (n - e) * (ee - e), 2) / (n * (nn - n) * ee * (nn - ee)) END AS chi2 FROM s),
f AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY round(chi2, 9) DESC NULLS LAST, bin, level) AS place FROM q)
SELECT column_name, coalesce(chi2, 0) AS chi2, CASE WHEN chi2 IS NOT NULL AND level IS NULL THEN top END AS split_value,
       CASE WHEN chi2 IS NOT NULL THEN level END AS split_level, CAST(coalesce(chi2, 0) >= 3.84 AS INTEGER) AS selected
FROM f WHERE place = 1
""".format(inputs="\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {str(c in CATEGORY_COLUMNS).lower()} AS text, hit, "
    + (f"CASE WHEN trim({c}) <> '?' THEN {c} END" if c in CATEGORY_COLUMNS else f"CAST({c} AS VARCHAR)") + " AS v FROM t"
    for c in CLAIM_COLUMNS if c not in IDS and c != TARGET))


def best_splits(df: DataFrame, cols: list[str], hit: Column, bins: int = 50, min_chi2: float = 3.84) -> DataFrame:
    """The two-way split of each input that separates rows with ``hit`` = 1 from the others best, by Pearson's chi-square.

    One job counts every input's bins and levels. Running sums over the bins
    then give each numeric split's table, and each text level's own count its
    table against all other levels, so trying a split costs no pass over the
    rows. Missing values do not count for their input.
    """
    numbers = [c for c in cols if not _is_text(df, c)]
    cut = fx.equal_width_bins(df, numbers, bins) if numbers else {}
    none = F.lit(None)
    entries = [F.struct(F.lit(c).alias("column_name"), (cut[c] if c in cut else none.cast("int")).alias("bin"),
                        (none.cast("string") if c in cut else _present(df, c)).alias("level"),
                        (F.col(c).cast("double") if c in cut else none.cast("double")).alias("x")) for c in cols]
    counts = df.select(hit.cast("int").alias("hit"), F.explode(F.array(*entries)).alias("_s")).select("hit", "_s.*").where(
        "bin IS NOT NULL OR level IS NOT NULL").groupBy("column_name", "bin", "level").agg(
        F.count(F.lit(1)).alias("n"), F.sum("hit").alias("hits"), F.max("x").alias("top"))
    whole = Window.partitionBy("column_name")
    upto = whole.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    side = lambda c: F.when(F.col("bin").isNull(), F.col(c)).otherwise(F.sum(c).over(upto)).cast("double")
    tables = counts.select("column_name", "bin", "level", side("n").alias("n"), side("hits").alias("e"), F.max("top").over(upto).alias("top"),
                           F.sum("n").over(whole).cast("double").alias("all_n"), F.sum("hits").over(whole).cast("double").alias("all_e"))
    rest = F.col("all_n") - F.col("n")
    apart = F.col("e") * (rest - F.col("all_e") + F.col("e")) - (F.col("n") - F.col("e")) * (F.col("all_e") - F.col("e"))
    margins = F.col("n") * rest * F.col("all_e") * (F.col("all_n") - F.col("all_e"))
    scored = tables.withColumn("chi2", F.when(margins > 0, F.col("all_n") * apart * apart / margins)).where("chi2 IS NOT NULL")
    # Equal splits differ by rounding alone; the first of them wins.
    close = scored.withColumn("best", F.max("chi2").over(whole)).where("chi2 >= best * (1 - 1e-12)")
    first = close.groupBy("column_name").agg(F.max("best").alias("chi2"), F.min(F.struct("bin", "level", "top")).alias("split"))
    asked = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return asked.join(first, "column_name", "left").select(
        "column_name", F.coalesce("chi2", F.lit(0.0)).alias("chi2"), F.col("split.top").alias("split_value"),
        F.col("split.level").alias("split_level"), (F.coalesce("chi2", F.lit(0.0)) >= min_chi2).cast("int").alias("selected"))


def select_by_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy claim inputs that tell whether a claim occurs, by the chi-square of their best two-way split."""
    d = claims(spark, data_dir)
    kept = [r["column_name"] for r in screen(d).where("rejected = 0").collect()]
    return best_splits(d, kept, F.coalesce(F.col(TARGET) > 0, F.lit(False)))


def insurance_claim_model(spark: SparkSession, data_dir: str, valid: float = 0.3, seed: int = 12345) -> DataFrame:
    """Claim amount predicted from the prepared features by least squares, with the error per part.

    Features overlap, so the fit drops directions that the training rows do
    not determine. The model is written as one coefficient per feature, rows
    are scored from that table, and the fit statistics of each part are
    written beside it.
    """
    d = claims(spark, data_dir)
    rows, feats, _, _ = prepare(d)
    part = F.when(hash_uniform("row_id", seed) < valid, "validate").otherwise("train")
    data = rows.select("row_id", part.alias("part"), F.col(TARGET).cast("double").alias(TARGET), feature_array(feats).alias("x")).cache()
    beta = fit_overlapping(data.where((F.col("part") == "train") & F.col(TARGET).isNotNull()), "x", TARGET, len(feats))
    terms = list(zip(range(len(beta)), ["intercept", *feats], beta.tolist()))
    model = write_job_table(spark, spark.createDataFrame(terms, "position int, feature string, coefficient double"),
                            "insurance_claim_model", "coefficients")
    weights = [r["coefficient"] for r in model.orderBy("position").collect()]
    dot = F.aggregate(F.zip_with("x", F.array(*[F.lit(w) for w in weights[1:]]), lambda x, w: x * w), F.lit(weights[0]), lambda a, b: a + b)
    scored = data.select("row_id", "part", TARGET, F.when(F.abs(dot) < 1e-6, 0.0).otherwise(dot).alias("predicted"))
    error = F.avg((F.col(TARGET) - F.col("predicted")) ** 2)
    report = scored.groupBy("part").agg(F.count(F.lit(1)).alias("n"), error.alias("part_ase"),
                                        (1 - F.try_divide(error, F.var_pop(TARGET))).alias("r2"))
    report = write_job_table(spark, report, "insurance_claim_model", "fit_statistics")
    return scored.join(F.broadcast(report.select("part", "part_ase")), "part").select("row_id", "part", TARGET, "predicted", "part_ase")
