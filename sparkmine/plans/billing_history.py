"""How billed procedures arrive over time, and in which order patients receive them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.ml.sequences import frequent_chains
from sparkmine.plans.patients import procedures

# DuckDB statement: billings per service month known before 2015, scaled by how much earlier months still grew.
BILLING_COMPLETION_SQL = """
WITH b AS (SELECT service_date, min(received_at) AS received_at FROM patient_procedures GROUP BY id, global_proc_id, service_date),
m AS (SELECT date_trunc('month', service_date) AS month, received_at,
             greatest(date_diff('month', date_trunc('month', service_date), date_trunc('month', received_at)), 0) AS lag,
             date_diff('month', date_trunc('month', service_date), TIMESTAMPTZ '2014-12-01 00:00:00+00') AS age
      FROM b WHERE service_date < TIMESTAMPTZ '2015-01-01 00:00:00+00'),
s AS (SELECT unnest(range(1, (SELECT max(age) + 1 FROM m))) AS step),
f AS (SELECT step, CASE WHEN count(*) FILTER (lag < step) = 0 THEN 1.0 ELSE count(*) / count(*) FILTER (lag < step) END AS growth
      FROM m JOIN s ON age >= step AND lag <= step GROUP BY step),
k AS (SELECT month, age, count(*) FILTER (received_at < TIMESTAMPTZ '2015-01-01 00:00:00+00') AS n_known, count(*) AS n_final
      FROM m GROUP BY month, age)
SELECT CAST(month AS DATE) AS service_month, n_known,
       n_known * coalesce((SELECT product(growth) FROM f WHERE step > age), 1.0) AS n_expected, n_final
FROM k
"""


def utc_month(at: Column) -> Column:
    """Months since January 1970 in UTC, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(at) / 86_400_000_000).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1 - 1970 * 12


def completion(billed: DataFrame, as_of: str = "2015-01-01") -> DataFrame:
    """Known, expected and final number of billings per service month before ``as_of``, the first day of a month.

    A billing (id, global_proc_id, service_date) arrives with its earliest
    record. For every number of months since the service, the growth of the
    months old enough to show it is applied to those that are not (a chain
    ladder). Nothing that arrives from ``as_of`` on changes the expectation. After
    the first aggregation all tables have the size of a calendar.
    """
    year, month, _ = map(int, as_of.split("-"))
    now = (year - 1970) * 12 + month - 1
    arrived = billed.groupBy("id", "global_proc_id", "service_date").agg(F.min("received_at").alias("received_at"))
    counts = (
        arrived.select(utc_month(F.col("service_date")).alias("month"), utc_month(F.col("received_at")).alias("arrival"))
        .where(F.col("month") < now)
        .groupBy("month", "arrival")
        .agg(F.count("*").alias("n"))
        .withColumns({"age": now - 1 - F.col("month"), "lag": F.greatest(F.col("arrival") - F.col("month"), F.lit(0))})
    )
    known = counts.where(F.col("arrival") < now)
    first_step = F.greatest("lag", F.lit(1))
    steps = known.where(F.col("age") >= first_step).select("n", "lag", F.explode(F.sequence(first_step, "age")).alias("step"))
    before = F.sum(F.when(F.col("lag") < F.col("step"), F.col("n")))
    growth = steps.groupBy("step").agg(F.coalesce(F.sum("n") / before, F.lit(1.0)).alias("growth"))
    # What a month of age step - 1 still has to grow by.
    ahead = growth.select((F.col("step") - 1).alias("age"), F.product("growth").over(Window.orderBy(F.col("step").desc())).alias("factor"))
    months = counts.groupBy("month", "age").agg(
        F.coalesce(F.sum(F.when(F.col("arrival") < now, F.col("n"))), F.lit(0)).alias("n_known"), F.sum("n").alias("n_final"))
    return months.join(ahead, "age", "left").select(
        F.add_months(F.lit("1970-01-01").cast("date"), F.col("month")).alias("service_month"), "n_known",
        (F.col("n_known") * F.coalesce("factor", F.lit(1.0))).alias("n_expected"), "n_final")


def billing_completion(spark: SparkSession, data_dir: str, as_of: str = "2015-01-01") -> DataFrame:
    """How many billed procedures of recent months are still to arrive."""
    return completion(procedures(spark, data_dir), as_of)


def procedure_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders in which at least 2% of the patients receive two or three procedures, for care-path review."""
    events = procedures(spark, data_dir).select(F.col("id").alias("entity"), F.col("global_proc_id").alias("item"), F.col("service_date").alias("at"))
    return frequent_chains(events).select(
        F.col("first").alias("first_proc"), F.col("second").alias("second_proc"), F.col("third").alias("third_proc"),
        F.col("n").alias("n_patients"), "support", "confidence")


# DuckDB statement: chains of two or three procedures on rising dates, held by at least 2% of the patients.
PROCEDURE_SEQUENCES_SQL = """
WITH v AS (SELECT DISTINCT id, global_proc_id AS p, service_date AS d FROM patient_procedures),
s AS (SELECT id, p, min(d) AS first, max(d) AS last FROM v GROUP BY id, p),
t AS (SELECT count(DISTINCT id) AS n FROM v),
one AS (SELECT p, count(*) AS n FROM s GROUP BY p),
two AS (SELECT x.p AS a, y.p AS b, count(*) AS n FROM s x JOIN s y ON x.id = y.id AND x.first < y.last GROUP BY 1, 2
        HAVING 100 * count(*) >= 2 * (SELECT n FROM t)),
-- The earliest b after the first a, for patients with a frequent chain a, b.
m AS (SELECT x.id, x.p AS a, v.p AS b, min(v.d) AS d FROM s x JOIN v ON x.id = v.id AND v.d > x.first JOIN two ON two.a = x.p AND two.b = v.p
      GROUP BY 1, 2, 3),
three AS (SELECT m.a, m.b, z.p AS c, count(*) AS n FROM m JOIN two ON two.a = m.b JOIN s z ON z.id = m.id AND z.p = two.b AND z.last > m.d
          GROUP BY 1, 2, 3 HAVING 100 * count(*) >= 2 * (SELECT n FROM t)),
u AS (SELECT a, b, NULL AS c, two.n, one.n AS shorter FROM two JOIN one ON one.p = a
      UNION ALL SELECT a, b, c, three.n, two.n FROM three JOIN two USING (a, b))
SELECT CAST(a AS INTEGER) AS first_proc, CAST(b AS INTEGER) AS second_proc, CAST(c AS INTEGER) AS third_proc, u.n AS n_patients,
       100 * u.n / t.n AS support, u.n / shorter AS confidence
FROM u, t WHERE 10 * u.n >= shorter
"""
