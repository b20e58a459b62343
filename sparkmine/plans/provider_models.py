"""Provider outlier models: the log-log charge regression and its diagnostics.

Data: provider profiles with positive mean charge, payment and services;
y = ln ave_charge, x1 = ln ave_payment, x2 = ln ave_num_service, with intercept.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.ml.distributions import chi2_sf, t_quantile
from sparkmine.ml.regression import cross_products, fit_from_gram, linear, matrix_rank, quadratic_form
from sparkmine.ml.two_way import row_effects
from sparkmine.operators.ordering import row_index
from sparkmine.plans.claims import all_procs, provider_features


def _xy() -> tuple:
    """The two regression inputs and the response, as columns."""
    return F.col("x1"), F.col("x2"), F.col("y")


def regression_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """(provider_id, y, x1, x2) over providers with positive charge, payment and services."""
    f = provider_features(spark, data_dir)
    return f.where("ave_charge > 0 AND ave_payment > 0 AND ave_num_service > 0").select(
        "provider_id",
        F.log("ave_charge").alias("y"),
        F.log("ave_payment").alias("x1"),
        F.log("ave_num_service").alias("x2"),
    )


def _fit(data: DataFrame):
    X1, X2, Y = _xy()
    g, n = cross_products(data, [X1, X2, Y])
    return g, n, fit_from_gram(g, [1, 2], 3, n)


def ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients, standard errors and t values of the log-log charge regression."""
    data = regression_data(spark, data_dir).cache()
    g, n, fit = _fit(data)
    data.unpersist()
    rows = []
    for i, term in enumerate(["intercept", "x1", "x2"]):
        se = math.sqrt(fit.s2 * fit.xtx_inv[i, i]) if n > fit.p else None
        est = float(fit.beta[i])
        rows.append((term, est, se, est / se if se else None, n, fit.r2, fit.adj_r2 if n > fit.p else None))
    return spark.createDataFrame(
        rows, "term string, estimate double, std_error double, t_value double, n bigint, r2 double, adj_r2 double"
    )


def _diagnostics(data: DataFrame, fit) -> DataFrame:
    """Per-row fit, leverage and deletion statistics; null where the fit leaves them undefined.

    Deletion statistics need n > p + 1 rows (one residual degree of freedom
    after removing a row); with fewer rows they come back null.
    """
    X1, X2, Y = _xy()
    n, p = fit.n, fit.p
    pred = linear(fit.beta, [X1, X2])
    h = quadratic_form(fit.xtx_inv, [X1, X2])
    out = data.select(
        "provider_id", "y", pred.alias("predicted"), (Y - pred).alias("residual"), h.alias("leverage")
    )
    e, lev = F.col("residual"), F.col("leverage")
    if n <= p + 1:
        null = F.lit(None).cast("double")
        return out.withColumn("rstudent", null).withColumn("cooks_d", null).withColumn("dffits", null)
    s2 = fit.sse / (n - p)
    s_i2 = (F.lit(fit.sse) - e * e / (F.lit(1.0) - lev)) / F.lit(float(n - p - 1))
    rstudent = F.try_divide(e, F.sqrt(s_i2) * F.sqrt(F.lit(1.0) - lev))
    return out.withColumn("rstudent", rstudent).withColumn(
        "cooks_d", F.try_divide(e * e * lev, F.lit(p * s2) * (F.lit(1.0) - lev) * (F.lit(1.0) - lev))
    ).withColumn("dffits", F.col("rstudent") * F.sqrt(F.try_divide(lev, F.lit(1.0) - lev)))


def influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leverage, residual, studentized residual, DFFITS and Cook's distance per provider."""
    data = regression_data(spark, data_dir).cache()
    _, _, fit = _fit(data)
    return _diagnostics(data, fit).select("provider_id", "leverage", "residual", "rstudent", "dffits", "cooks_d")


def coefficient_changes(data: DataFrame, fit) -> DataFrame:
    """How far each coefficient moves, in standard errors, when a row is left out (provider_id, term, dfbetas).

    Leaving out row i changes the coefficients by (X'X)^-1 x_i e_i / (1 - h_i),
    so one inverse matrix serves every row and nothing is fitted again. Null
    where the fit without the row has no error left to estimate.
    """
    xs = [F.lit(1.0), F.col("x1"), F.col("x2")]
    terms = ["intercept", "x1", "x2"]
    e = F.col("y") - linear(fit.beta, xs[1:])
    left = F.lit(1.0) - quadratic_form(fit.xtx_inv, xs[1:])
    spare = fit.n - 1 - fit.p
    s_i = F.sqrt((F.lit(fit.sse) - e * e / left) / F.lit(float(spare))) if spare > 0 else F.lit(None).cast("double")
    rows = []
    for j, term in enumerate(terms):
        pull = sum((F.lit(float(c)) * x for c, x in zip(fit.xtx_inv[j], xs)), F.lit(0.0))
        value = F.try_divide(pull * e, left * s_i * F.lit(math.sqrt(fit.xtx_inv[j, j])))
        rows.append(F.struct(F.lit(term).alias("term"), F.when(F.abs(value) < 1e-9, 0.0).otherwise(value).alias("dfbetas")))
    return data.select("provider_id", F.explode(F.array(*rows)).alias("_s")).select("provider_id", "_s.term", "_s.dfbetas")


def dfbetas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each provider's pull on each coefficient of the log-log charge regression."""
    data = regression_data(spark, data_dir).cache()
    return coefficient_changes(data, _fit(data)[2])


def regression_outliers(data: DataFrame) -> DataFrame:
    g, n, fit = _fit(data)
    p = fit.p
    d = _diagnostics(data, fit)
    cut = 2.0 * p / n if n else 0.0
    cls = F.when(F.col("rstudent").isNotNull(), F.concat(
        F.when(F.col("rstudent") > 2, F.lit("high")).when(F.col("rstudent") < -2, F.lit("low")).otherwise(F.lit("mid")),
        F.lit("_"),
        F.when(F.col("leverage") > F.lit(cut), F.lit("leverage")).otherwise(F.lit("plain")),
    ))
    d = d.withColumn("outlier_class", cls)
    high = row_index(
        d.where(F.col("rstudent") > 2).select("provider_id", "rstudent"),
        [F.col("rstudent").desc(), F.col("provider_id").asc()],
        "high_rank",
    ).select("provider_id", F.col("high_rank").cast("int"))
    return d.join(high, "provider_id", "left").select(
        "provider_id", "y", "predicted", "residual", "leverage", "rstudent", "outlier_class", "high_rank"
    )


def provider_regression_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-log regression diagnostics with six outlier classes and a rank of high residuals."""
    data = regression_data(spark, data_dir).cache()
    return regression_outliers(data)


def vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance inflation of x1 and x2 (each regressed on the other with intercept)."""
    X1, X2, Y = _xy()
    g, n = cross_products(regression_data(spark, data_dir), [X1, X2])
    rows = []
    for term, target, other in [("x1", 1, 2), ("x2", 2, 1)]:
        r2 = fit_from_gram(g, [other], target, n).r2
        rows.append((term, 1.0 / (1.0 - r2) if r2 < 1 else float("inf")))
    return spark.createDataFrame(rows, "term string, vif double")


def white_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """White's test: n R^2 of squared residuals on the inputs, their squares and cross product."""
    X1, X2, Y = _xy()
    data = regression_data(spark, data_dir).cache()
    _, n, fit = _fit(data)
    e2 = (Y - linear(fit.beta, [X1, X2])) ** 2
    terms = [X1, X2, X1 * X1, X2 * X2, X1 * X2]
    g, n = cross_products(data, terms + [e2])
    aux = fit_from_gram(g, [1, 2, 3, 4, 5], 6, n)
    df = matrix_rank(g[:6, :6]) - 1
    stat = n * aux.r2
    data.unpersist()
    return spark.createDataFrame([(float(stat), int(df), chi2_sf(stat, df))], "statistic double, df int, p_value double")


def partial_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial regression residuals (y and the input, each on the other input) per provider and input."""
    X1, X2, Y = _xy()
    data = regression_data(spark, data_dir).cache()
    g, n = cross_products(data, [X1, X2, Y])
    parts = []
    for term, xi, other, xcol, ocol in [("x1", 1, 2, X1, X2), ("x2", 2, 1, X2, X1)]:
        fy = fit_from_gram(g, [other], 3, n)
        fx = fit_from_gram(g, [other], xi, n)
        parts.append(
            data.select(
                "provider_id",
                F.lit(term).alias("term"),
                (Y - linear(fy.beta, [ocol])).alias("y_resid"),
                (xcol - linear(fx.beta, [ocol])).alias("x_resid"),
            )
        )
    return parts[0].unionByName(parts[1])


def regression_bands(spark: SparkSession, data_dir: str, alpha: float = 0.1) -> DataFrame:
    """Confidence limits for the mean and for single predictions of y from x1 (one input)."""
    f = provider_features(spark, data_dir)
    data = f.where("ave_charge > 0 AND ave_payment > 0").select(
        "provider_id", F.log("ave_payment").alias("x"), F.log("ave_charge").alias("y")
    ).cache()
    g, n = cross_products(data, [F.col("x"), F.col("y")])
    fit = fit_from_gram(g, [1], 2, n)
    xbar = g[0, 1] / n
    sxx = g[1, 1] - n * xbar * xbar
    s = math.sqrt(fit.sse / (n - 2))
    t = t_quantile(1.0 - alpha / 2.0, n - 2)
    pred = F.lit(float(fit.beta[0])) + F.lit(float(fit.beta[1])) * F.col("x")
    h = F.lit(1.0 / n) + (F.col("x") - F.lit(xbar)) ** 2 / F.lit(sxx)
    half_mean = F.lit(t * s) * F.sqrt(h)
    half_pred = F.lit(t * s) * F.sqrt(F.lit(1.0) + h)
    return data.select(
        "provider_id", "x", "y", pred.alias("predicted"),
        (pred - half_mean).alias("lower_mean"), (pred + half_mean).alias("upper_mean"),
        (pred - half_pred).alias("lower_pred"), (pred + half_pred).alias("upper_pred"),
    )




def provider_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """How dear each provider is for the same procedures, whatever mix it bills.

    1.2 means a fifth above the average of the providers it can be compared
    with: those of its ``block``, which share procedures directly or through others.
    """
    charge = F.col("ave_provider_charge")
    cells = all_procs(spark, data_dir).where((charge > 0) & (charge < float("inf"))).select(
        F.col("provider_id").alias("row"), F.col("procedure_code").alias("column"), F.log(charge).alias("value"))
    return row_effects(cells).select(
        F.col("row").alias("provider_id"), F.col("n").alias("n_procedures"), "block", F.exp("effect").alias("price_index"))
