"""Patient billing jobs: encodings, usage profiles, ordered histories and lookups.

``patient_procedures`` is the largest table and its patient activity is
heavy-tailed, so per-patient ordered work uses the chunked window operators,
and per-key picks use partial aggregates (``max_by``) rather than windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.functions.keys import hash_normal, hash_uniform, natural_sort_key
from sparkmine.operators.ordering import lag_values, running_sums, sessions, top_k
from sparkmine.sources.sinks import write_job_table
from sparkmine.sources.tables import read_table

PROC_COLS = ["id", "global_proc_id", "count", "service_date", "received_at"]


def procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patient_procedures")


def level_codes(df: DataFrame, col: str) -> DataFrame:
    """(value, code): 1-based position of each distinct non-null value in natural order.

    Numbering runs over the distinct levels of one column, a dimension-sized set.
    """
    levels = df.select(F.col(col).alias("value")).where(F.col("value").isNotNull()).distinct()
    w = Window.orderBy(natural_sort_key(F.col("value")), F.col("value"))
    return levels.select("value", F.row_number().over(w).cast("int").alias("code"))


def with_codes(df: DataFrame, cols: list[str], suffix: str = "_code") -> DataFrame:
    out = df
    for c in cols:
        codes = level_codes(df, c).withColumnRenamed("value", c).withColumnRenamed("code", c + suffix)
        out = out.join(codes, c, "left")
    return out


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and income bands as integer codes in natural sort order."""
    p = read_table(spark, data_dir, "patients")
    return with_codes(p, ["age", "income"]).select("id", "age_code", "income_code")


def history_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review flag and standardized natural-order codes of gender, age and income per patient id."""
    p = read_table(spark, data_dir, "patients")
    reviewed = read_table(spark, data_dir, "reviewed_patients").select("id").distinct().withColumn("review_flag", F.lit(1))
    ids = p.select("id").unionByName(reviewed.select("id")).distinct()
    base = ids.join(p, "id", "left").join(reviewed, "id", "left").withColumn(
        "review_flag", F.coalesce("review_flag", F.lit(0)).cast("int")
    )
    coded = with_codes(base, ["gender", "age", "income"])
    stats = coded.agg(
        *[F.avg(f"{c}_code").alias(f"m_{c}") for c in ["gender", "age", "income"]],
        *[F.stddev_samp(f"{c}_code").alias(f"s_{c}") for c in ["gender", "age", "income"]],
    ).first()
    cols = []
    for c in ["gender", "age", "income"]:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        code = F.col(f"{c}_code")
        z = F.lit(0.0) if not s else (code - F.lit(m)) / F.lit(s)
        cols.append(F.when(code.isNotNull(), z).cast("double").alias(f"encoded_{c}"))
    return coded.select("id", "review_flag", *cols)


def patient_history_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review flag and standardized demographic codes, written as ``patient_history_std``."""
    return write_job_table(spark, history_encoding(spark, data_dir), "patient_history_encode", "patient_history_std")


# DuckDB statement: constants in place of missing demographics.
FILL_MISSING_SQL = """
SELECT id, coalesce(gender, 'U') AS gender, coalesce(age, 'unknown') AS age, coalesce(income, 'unknown') AS income
FROM patients
"""


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constant replacements for missing demographics."""
    p = read_table(spark, data_dir, "patients")
    return p.fillna({"gender": "U", "age": "unknown", "income": "unknown"}).select("id", "gender", "age", "income")


# DuckDB statement: the 1000 patients with the smallest seeded md5 uniform, ties by id.
SAMPLE_N_SQL = """
SELECT id, gender, age, income FROM patients ORDER BY (CAST(('0x' || substr(md5('12345:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) + 0.5) / 4294967296.0, id LIMIT 1000
"""


def sample_n(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 12345) -> DataFrame:
    """Exactly n patients with the smallest seeded hash uniform (ties by id)."""
    p = read_table(spark, data_dir, "patients").withColumn("_u", hash_uniform("id", seed))
    return top_k(p, [F.col("_u").asc(), F.col("id").asc()], n).select("id", "gender", "age", "income")


# DuckDB statement: seeded md5 uniforms and Box-Muller normals per patient.
FN_RANDOM_SQL = """
SELECT id, (CAST(('0x' || substr(md5('12345:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) + 0.5) / 4294967296.0 AS u,
       sqrt(-2 * ln((CAST(('0x' || substr(md5('12345:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) + 0.5) / 4294967296.0)) * cos(2 * pi() * (CAST(('0x' || substr(md5('12345:' || CAST(id AS VARCHAR) || ':2'), 1, 8)) AS BIGINT) + 0.5) / 4294967296.0) AS normal
FROM patients
"""


def fn_random(spark: SparkSession, data_dir: str, seed: int = 12345) -> DataFrame:
    """Seeded uniform and normal draws per patient, independent of partitioning."""
    p = read_table(spark, data_dir, "patients")
    return p.select("id", hash_uniform("id", seed).alias("u"), hash_normal("id", seed).alias("normal"))


# DuckDB statement: reviewed ids with no patient row, and how often each is listed.
UNKNOWN_REVIEWED_IDS_SQL = """
SELECT r.id, CAST(count(*) AS INTEGER) AS n_listed FROM reviewed_patients r
WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.id = r.id) GROUP BY r.id
"""


def unknown_reviewed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewed ids with no patient record, with how often each is listed."""
    r = read_table(spark, data_dir, "reviewed_patients")
    p = read_table(spark, data_dir, "patients")
    return r.join(p, "id", "left_anti").groupBy("id").agg(F.count(F.lit(1)).cast("int").alias("n_listed"))


# DuckDB statement: every id known to any of the three tables, with membership flags.
UNION_DISTINCT_SQL = """
WITH ids AS (SELECT id FROM patients UNION SELECT id FROM reviewed_patients UNION SELECT id FROM patient_procedures)
SELECT ids.id,
  CAST(EXISTS (SELECT 1 FROM patients p WHERE p.id = ids.id) AS INTEGER) AS in_patients,
  CAST(EXISTS (SELECT 1 FROM reviewed_patients r WHERE r.id = ids.id) AS INTEGER) AS in_reviewed,
  CAST(EXISTS (SELECT 1 FROM patient_procedures q WHERE q.id = ids.id) AS INTEGER) AS in_procedures
FROM ids
"""


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every id known from demographics, reviews or billing, with where it was seen (one shuffle)."""
    parts = [
        read_table(spark, data_dir, "patients").select("id", F.lit(1).alias("a"), F.lit(0).alias("b"), F.lit(0).alias("c")),
        read_table(spark, data_dir, "reviewed_patients").select("id", F.lit(0).alias("a"), F.lit(1).alias("b"), F.lit(0).alias("c")),
        procedures(spark, data_dir).select("id", F.lit(0).alias("a"), F.lit(0).alias("b"), F.lit(1).alias("c")),
    ]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return u.groupBy("id").agg(
        F.max("a").cast("int").alias("in_patients"), F.max("b").cast("int").alias("in_reviewed"), F.max("c").cast("int").alias("in_procedures")
    )


def usage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    pp = procedures(spark, data_dir).distinct()
    late = F.col("received_at") > F.col("service_date") + F.expr("INTERVAL 90 DAYS")
    act = pp.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("global_proc_id").alias("n_procs"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("total_count"),
        F.min("service_date").alias("first_service"),
        F.max("service_date").alias("last_service"),
        F.sum(late.cast("long")).alias("late_rows"),
    )
    return act


# DuckDB statement: billing activity per patient with demographics and review status.
PATIENT_USAGE_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT * FROM patient_procedures),
act AS (SELECT id, count(*) AS n_rows, count(DISTINCT global_proc_id) AS n_procs,
               sum(coalesce("count", 0)) AS total_count, min(service_date) AS first_service,
               max(service_date) AS last_service,
               count(*) FILTER (WHERE received_at > service_date + INTERVAL 90 DAY) AS late_rows
        FROM d GROUP BY id),
ids AS (SELECT id FROM patients UNION SELECT id FROM d)
SELECT ids.id, coalesce(n_rows, 0) AS n_rows, coalesce(n_procs, 0) AS n_procs, coalesce(total_count, 0) AS total_count,
       first_service, last_service, coalesce(late_rows, 0) AS late_rows, p.gender, p.age, p.income,
       CAST(EXISTS (SELECT 1 FROM reviewed_patients r WHERE r.id = ids.id) AS INTEGER) AS review_flag
FROM ids LEFT JOIN act USING (id) LEFT JOIN patients p USING (id)
"""


def patient_usage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing activity per patient joined with demographics and review status."""
    p = read_table(spark, data_dir, "patients")
    reviewed = read_table(spark, data_dir, "reviewed_patients").select("id").distinct().withColumn("rf", F.lit(1))
    act = usage_profile(spark, data_dir)
    out = act.join(p, "id", "full").join(reviewed, "id", "left")
    return out.select(
        "id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["n_rows", "n_procs", "total_count"]],
        "first_service", "last_service",
        F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"),
        "gender", "age", "income",
        F.coalesce("rf", F.lit(0)).cast("int").alias("review_flag"),
    )


# DuckDB statement: per patient the sorted distinct procedure ids as text.
COLLECT_VALUES_SQL = """
SELECT id, string_agg(CAST(global_proc_id AS VARCHAR), ' ' ORDER BY global_proc_id) AS procs,
       CAST(count(*) AS INTEGER) AS n_procs
FROM (SELECT DISTINCT id, global_proc_id FROM patient_procedures) GROUP BY id
"""


def collect_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient the distinct procedure ids in ascending order, space-separated, with their number.

    A patient's distinct ids are bounded by the catalog, so the per-id set is small.
    """
    pp = procedures(spark, data_dir).select("id", "global_proc_id").distinct()
    g = pp.groupBy("id").agg(F.sort_array(F.collect_list("global_proc_id")).alias("p"))
    return g.select("id", F.array_join(F.transform("p", lambda x: x.cast("string")), " ").alias("procs"), F.size("p").cast("int").alias("n_procs"))


# DuckDB statement: per procedure usage counts, plus the overall row.
PROCEDURE_USAGE_SUMMARY_SQL = """
SELECT global_proc_id, count(*) AS n_rows, sum("count") AS total_count, avg("count") AS mean_count,
       max("count") AS max_count, count(DISTINCT id) AS n_patients
FROM patient_procedures GROUP BY global_proc_id
UNION ALL
SELECT NULL, count(*), sum("count"), avg("count"), max("count"), count(DISTINCT id) FROM patient_procedures
"""


def procedure_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per procedure and overall: rows, total, mean and max count, distinct patients."""
    pp = procedures(spark, data_dir)
    return pp.rollup("global_proc_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("count").alias("total_count"),
        F.avg("count").alias("mean_count"),
        F.max("count").alias("max_count"),
        F.count_distinct("id").alias("n_patients"),
    )


# DuckDB statement: share of billed rows per procedure, shares under 2.5% pooled as 'other'.
SHARE_SUMMARY_SQL = """
WITH t AS (SELECT count(*) AS total FROM patient_procedures),
p AS (SELECT global_proc_id, count(*) AS n, 100.0 * count(*) / (SELECT total FROM t) AS pct
      FROM patient_procedures GROUP BY global_proc_id)
SELECT CASE WHEN pct < 2.5 THEN 'other' ELSE CAST(global_proc_id AS VARCHAR) END AS label, sum(n) AS n, sum(pct) AS pct
FROM p GROUP BY 1
"""


def share_summary(spark: SparkSession, data_dir: str, other_pct: float = 2.5) -> DataFrame:
    """Share of rows per procedure, small shares pooled as 'other'."""
    pp = procedures(spark, data_dir)
    counts = pp.groupBy("global_proc_id").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    pct = F.lit(100.0) * F.col("n") / F.lit(float(total))
    labelled = counts.select(
        F.when(pct < other_pct, F.lit("other")).otherwise(F.col("global_proc_id").cast("string")).alias("label"), "n"
    )
    return labelled.groupBy("label").agg(F.sum("n").alias("n")).select(
        "label", "n", (F.lit(100.0) * F.col("n") / F.lit(float(total))).alias("pct")
    )


# DuckDB statement: previous service date and day gap per patient over distinct rows.
LAG_COLUMN_SQL = """
SELECT id, global_proc_id, service_date, received_at, prev_service_date,
       CAST(date_diff('day', prev_service_date, service_date) AS INTEGER) AS gap_days
FROM (SELECT *, lag(service_date) OVER (PARTITION BY id ORDER BY service_date, global_proc_id, received_at)
                AS prev_service_date
      FROM (SELECT DISTINCT * FROM patient_procedures))
"""


def lag_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous service date per patient and the whole days since it."""
    pp = procedures(spark, data_dir).distinct()
    out = lag_values(pp, ["id"], ["service_date", "global_proc_id", "received_at", F.col("count").asc_nulls_first()],
                     {"prev_service_date": "service_date"})
    gap = F.floor((F.unix_micros("service_date") - F.unix_micros("prev_service_date")) / F.lit(86400000000)).cast("int")
    return out.select("id", "global_proc_id", "service_date", "received_at", "prev_service_date", gap.alias("gap_days"))


# DuckDB statement: cumulative billed count and row number per patient.
RUNNING_TOTAL_SQL = """
SELECT id, service_date, global_proc_id, "count",
  sum(coalesce("count", 0)) OVER w AS running_count, count(*) OVER w AS running_rows
FROM patient_procedures
WINDOW w AS (PARTITION BY id ORDER BY service_date, global_proc_id, received_at, "count" NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative billed count and rows per patient over service dates (all rows)."""
    pp = procedures(spark, data_dir)
    order = ["service_date", "global_proc_id", "received_at", F.col("count").asc_nulls_first()]
    out = running_sums(pp, ["id"], order, {
        "running_count": F.coalesce(F.col("count"), F.lit(0)),
        "running_rows": F.lit(1).cast("long"),
    })
    return out.select("id", "service_date", "global_proc_id", "count",
                      F.col("running_count").cast("long"), F.col("running_rows").cast("long"))


def latest_versions(pp: DataFrame) -> DataFrame:
    """One row per (id, global_proc_id, service_date): the latest received wins.

    Ties on received_at prefer a non-null count, then the larger one. Exact
    repeats count once in ``n_versions``.
    """
    rows = pp.select(*PROC_COLS).distinct()
    key = ["id", "global_proc_id", "service_date"]
    rank = F.struct(F.col("received_at"), F.col("count").isNotNull(), F.col("count"))
    return rows.groupBy(*key).agg(
        F.max_by(F.struct("count", "received_at"), rank).alias("w"),
        F.count(F.lit(1)).cast("int").alias("n_versions"),
    ).select(*key, "w.count", "w.received_at", "n_versions")


# DuckDB statement: the latest received version per (patient, procedure, service date).
DEDUPE_LATEST_PROCEDURES_SQL = """
WITH d AS (SELECT DISTINCT * FROM patient_procedures)
SELECT id, global_proc_id, service_date, "count", received_at, CAST(n_versions AS INTEGER) AS n_versions FROM (
  SELECT *, row_number() OVER (PARTITION BY id, global_proc_id, service_date
                               ORDER BY received_at DESC, "count" DESC NULLS LAST) AS r,
         count(*) OVER (PARTITION BY id, global_proc_id, service_date) AS n_versions
  FROM d) WHERE r = 1
"""


def dedupe_latest_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest received version of each billed procedure record."""
    return latest_versions(procedures(spark, data_dir))


# DuckDB statement: runs of billed procedures without a gap of more than 30 days.
CARE_EPISODES_SQL = f"""
WITH s AS (SELECT *, service_date - lag(service_date) OVER (PARTITION BY id ORDER BY service_date) > INTERVAL 30 DAY AS opens
           FROM ({DEDUPE_LATEST_PROCEDURES_SQL})),
e AS (SELECT *, 1 + count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY service_date) AS episode FROM s),
g AS (SELECT id, episode, min(service_date) AS start_date, max(service_date) AS end_date, count(DISTINCT service_date) AS n_days,
             count(DISTINCT global_proc_id) AS n_procs, CAST(coalesce(sum("count"), 0) AS BIGINT) AS total_count FROM e GROUP BY id, episode)
SELECT id, CAST(episode AS INTEGER) AS episode, start_date, end_date, n_days, n_procs, total_count,
       CAST(date_diff('day', lag(end_date) OVER (PARTITION BY id ORDER BY episode), start_date) AS INTEGER) AS days_since_previous
FROM g
"""


def episodes(billed: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Episodes of care per patient: billed procedures with no more than ``max_gap_days`` between one and the next."""
    day = 86_400_000_000
    numbered = sessions(billed, ["id"], F.unix_micros("service_date"), max_gap_days * day, "episode")
    found = numbered.groupBy("id", "episode").agg(
        F.min("service_date").alias("start_date"), F.max("service_date").alias("end_date"),
        F.count_distinct("service_date").alias("n_days"), F.count_distinct("global_proc_id").alias("n_procs"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("total_count"))
    earlier = F.lag("end_date").over(Window.partitionBy("id").orderBy("episode"))
    gap = F.floor((F.unix_micros("start_date") - F.unix_micros(earlier)) / day).cast("int")
    return found.withColumn("days_since_previous", gap)


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's billed procedures as episodes of care, for readmission and case review."""
    return episodes(dedupe_latest_procedures(spark, data_dir))


# DuckDB statement: billed rows of reviewed patients, numbered per patient.
SEMI_JOIN_REVIEWED_SQL = """
SELECT id, row_number() OVER (PARTITION BY id ORDER BY service_date, global_proc_id, received_at, "count" NULLS FIRST)
         AS seq, global_proc_id, service_date, "count"
FROM patient_procedures q WHERE id IN (SELECT id FROM reviewed_patients)
"""


def semi_join_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed rows of reviewed patients, numbered per patient."""
    pp = procedures(spark, data_dir).join(read_table(spark, data_dir, "reviewed_patients"), "id", "left_semi")
    out = running_sums(pp, ["id"], ["service_date", "global_proc_id", "received_at", F.col("count").asc_nulls_first()],
                       {"seq": F.lit(1).cast("long")})
    return out.select("id", F.col("seq").cast("long"), "global_proc_id", "service_date", "count")


# DuckDB statement: every billed row with its catalog code and type.
STRICT_LOOKUP_SQL = """
SELECT q.id, q.global_proc_id, q.service_date, q."count", c.procedure_code, c.proc_type
FROM patient_procedures q JOIN procedure_catalog c ON c.global_proc_id = q.global_proc_id
"""


def strict_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog code and type for every billed row; fails when a lookup is missing or ambiguous."""
    pp = procedures(spark, data_dir)
    cat = read_table(spark, data_dir, "procedure_catalog")
    dup = cat.groupBy("global_proc_id").count().where("count > 1").limit(1).count()
    if dup:
        raise ValueError("strict_lookup: a catalog id occurs more than once")
    missing = pp.select("global_proc_id").distinct().join(cat, "global_proc_id", "left_anti").limit(1).count()
    if missing:
        raise ValueError("strict_lookup: a billed procedure id is not in the catalog")
    return pp.join(cat, "global_proc_id", "inner").select(
        "id", "global_proc_id", "service_date", "count", "procedure_code", "proc_type"
    )


# Pairs of patient and procedure billed from 2014 on but never before.
EXCEPT_ROWS_SQL = """
SELECT id, global_proc_id FROM patient_procedures WHERE service_date >= TIMESTAMP '2014-01-01'
EXCEPT
SELECT id, global_proc_id FROM patient_procedures WHERE service_date < TIMESTAMP '2014-01-01'
"""


def new_procedures(spark: SparkSession, data_dir: str, cutoff: str = "2014-01-01 00:00:00 UTC") -> DataFrame:
    """Distinct (id, global_proc_id) billed at or after ``cutoff`` that no earlier record has; nulls equal nulls."""
    rows = procedures(spark, data_dir)
    limit = F.lit(cutoff).cast("timestamp")
    pairs = lambda when: rows.where(when).select("id", "global_proc_id")
    return pairs(F.col("service_date") >= limit).subtract(pairs(F.col("service_date") < limit))
