"""Provider billing jobs: ingest, price leader boards and the provider profile.

``all_procs`` is the cleaned fact table every later provider job starts from:
the raw charge rows without exact repeats, joined to the fixed procedure
catalog by exact code text. The catalog is small and fixed, so Spark's
size-checked automatic broadcast handles that join; no hint is forced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmine.operators.ordering import top_k
from sparkmine.sources.sinks import write_job_table
from sparkmine.sources.tables import read_table

# Declared schema of raw provider charge rows.
PROVIDER_CHARGES_SCHEMA = T.StructType(
    [
        T.StructField("provider_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zip", T.IntegerType()),
        T.StructField("ref_region", T.StringType()),
        T.StructField("procedure_code", T.StringType()),
        T.StructField("proc_type", T.StringType()),
        T.StructField("num_service", T.LongType()),
        T.StructField("ave_provider_charge", T.DoubleType()),
        T.StructField("ave_medicare_payment", T.DoubleType()),
    ]
)

ALL_PROCS_COLUMNS = [
    "provider_id", "procedure_code", "global_proc_id", "proc_type", "name", "address", "city",
    "state", "zip", "ref_region", "num_service", "ave_provider_charge", "ave_medicare_payment",
]


def read_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw provider charge rows under the declared schema."""
    return spark.read.schema(PROVIDER_CHARGES_SCHEMA).parquet(f"{data_dir}/provider_charges.parquet")


def distinct_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider charges with exact repeated rows collapsed."""
    return read_charges(spark, data_dir).distinct()


def split_all_procs(charges: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows with catalog ids, quarantined rows with a reason).

    A row is quarantined when its code is not in the catalog, or when its key
    (provider_id, procedure_code) carries two different contents.
    """
    rows = charges.distinct()
    versions = rows.groupBy("provider_id", "procedure_code").agg(F.count(F.lit(1)).alias("_versions"))
    cat = catalog.select("procedure_code", "global_proc_id", F.lit(1).alias("_known"))
    tagged = (
        rows.join(versions, ["provider_id", "procedure_code"])
        .join(cat, "procedure_code", "left")
        .withColumn(
            "reason",
            F.when(F.col("_known").isNull(), F.lit("unknown_code")).when(
                F.col("_versions") > 1, F.lit("conflicting_key")
            ),
        )
    )
    clean = tagged.where(F.col("reason").isNull()).select(*ALL_PROCS_COLUMNS)
    quarantine = tagged.where(F.col("reason").isNotNull()).drop("_known", "_versions", "global_proc_id")
    return clean, quarantine


def all_procs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean provider charge rows joined to the catalog (not written)."""
    clean, _ = split_all_procs(read_charges(spark, data_dir), read_table(spark, data_dir, "procedure_catalog"))
    return clean


# DuckDB statement of the all-procedures table: distinct rows with a catalog
# code, minus every key that carries two different contents.
INGEST_PROVIDER_CHARGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM provider_charges),
conflict AS (SELECT provider_id, procedure_code FROM d GROUP BY provider_id, procedure_code HAVING count(*) > 1)
SELECT d.provider_id, d.procedure_code, c.global_proc_id, d.proc_type, d.name, d.address, d.city, d.state,
       d.zip, d.ref_region, d.num_service, d.ave_provider_charge, d.ave_medicare_payment
FROM d JOIN procedure_catalog c ON d.procedure_code = c.procedure_code
WHERE NOT EXISTS (SELECT 1 FROM conflict k WHERE k.provider_id = d.provider_id AND k.procedure_code = d.procedure_code)
"""


def ingest_provider_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, de-duplicate, attach catalog ids, quarantine bad rows and write ``all_procs``."""
    clean, quarantine = split_all_procs(
        read_charges(spark, data_dir), read_table(spark, data_dir, "procedure_catalog")
    )
    write_job_table(spark, quarantine, "ingest_provider_charges", "quarantine")
    return write_job_table(spark, clean, "ingest_provider_charges", "all_procs")


# ---------------------------------------------------------------- leader boards

def provider_wins(procs: DataFrame, value: Column) -> DataFrame:
    """Wins per provider: procedures on which it has the highest ``value``."""
    winners = procs.where(value.isNotNull()).groupBy("global_proc_id").agg(
        F.max_by("provider_id", F.struct(value, F.negative("provider_id"))).alias("provider_id")
    )
    return winners.groupBy("provider_id").agg(F.count(F.lit(1)).alias("wins"))


def region_wins(procs: DataFrame) -> DataFrame:
    """Wins per region: procedures on which the region's mean charge is the highest."""
    means = (
        procs.where(F.col("ref_region").isNotNull())
        .groupBy("global_proc_id", "ref_region")
        .agg(F.avg("ave_provider_charge").alias("m"))
    )
    # Ties go to the lowest region text: rank inside each procedure's few regions.
    w = Window.partitionBy("global_proc_id").orderBy(F.col("m").desc(), F.col("ref_region").asc())
    winners = means.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    return winners.groupBy("ref_region").agg(F.count(F.lit(1)).alias("wins"))


def dispersion(procs: DataFrame) -> DataFrame:
    """Per procedure with two or more rows: 100 x sample sd / mean of the charge."""
    return (
        procs.groupBy("global_proc_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.stddev_samp("ave_provider_charge").alias("sd"),
            F.avg("ave_provider_charge").alias("mean"),
        )
        .where("n >= 2")
        .select("global_proc_id", F.try_divide(F.lit(100.0) * F.col("sd"), F.col("mean")).alias("cv"))
    )


def _board(name: str, df: DataFrame, subject: Column, score: Column, k: int) -> DataFrame:
    scored = df.select(subject.cast("string").alias("subject"), score.cast("double").alias("score"))
    top = top_k(scored.where(F.col("score").isNotNull()), [F.col("score").desc(), F.col("subject").asc()], k)
    return top.select(F.lit(name).alias("board"), F.col("rank").cast("int"), "subject", "score")


def price_boards(procs: DataFrame, k: int = 3) -> DataFrame:
    """The four top-k boards as one long table."""
    gap = F.col("ave_provider_charge") - F.col("ave_medicare_payment")
    boards = [
        _board("dispersion", dispersion(procs), F.col("global_proc_id"), F.col("cv"), k),
        _board("charge", provider_wins(procs, F.col("ave_provider_charge")), F.col("provider_id"), F.col("wins"), k),
        _board("gap", provider_wins(procs, gap), F.col("provider_id"), F.col("wins"), k),
        _board("region_mean", region_wins(procs), F.col("ref_region"), F.col("wins"), k),
    ]
    out = boards[0]
    for b in boards[1:]:
        out = out.unionByName(b)
    return out


# DuckDB statement of the four leader boards over the all-procedures table.
PROCEDURE_PRICE_BOARDS_SQL = """
WITH d AS (SELECT DISTINCT * FROM provider_charges),
conflict AS (SELECT provider_id, procedure_code FROM d GROUP BY provider_id, procedure_code HAVING count(*) > 1),
procs AS (
  SELECT d.*, c.global_proc_id FROM d JOIN procedure_catalog c ON d.procedure_code = c.procedure_code
  WHERE NOT EXISTS (SELECT 1 FROM conflict k WHERE k.provider_id = d.provider_id AND k.procedure_code = d.procedure_code)
),
disp AS (
  SELECT CAST(global_proc_id AS VARCHAR) AS subject,
         100.0 * stddev_samp(ave_provider_charge) / avg(ave_provider_charge) AS score
  FROM procs GROUP BY global_proc_id HAVING count(*) >= 2
),
charge_win AS (
  SELECT provider_id FROM (
    SELECT provider_id, row_number() OVER (PARTITION BY global_proc_id ORDER BY ave_provider_charge DESC, provider_id) AS r
    FROM procs) WHERE r = 1
),
gap_win AS (
  SELECT provider_id FROM (
    SELECT provider_id, row_number() OVER (PARTITION BY global_proc_id
           ORDER BY ave_provider_charge - ave_medicare_payment DESC, provider_id) AS r
    FROM procs WHERE ave_medicare_payment IS NOT NULL) WHERE r = 1
),
region_win AS (
  SELECT ref_region FROM (
    SELECT ref_region, row_number() OVER (PARTITION BY global_proc_id ORDER BY m DESC, ref_region) AS r
    FROM (SELECT global_proc_id, ref_region, avg(ave_provider_charge) AS m FROM procs
          WHERE ref_region IS NOT NULL GROUP BY global_proc_id, ref_region)) WHERE r = 1
),
boards AS (
  SELECT 'dispersion' AS board, subject, score FROM disp
  UNION ALL SELECT 'charge', CAST(provider_id AS VARCHAR), CAST(count(*) AS DOUBLE) FROM charge_win GROUP BY provider_id
  UNION ALL SELECT 'gap', CAST(provider_id AS VARCHAR), CAST(count(*) AS DOUBLE) FROM gap_win GROUP BY provider_id
  UNION ALL SELECT 'region_mean', ref_region, CAST(count(*) AS DOUBLE) FROM region_win GROUP BY ref_region
)
SELECT board, CAST(rank AS INTEGER) AS rank, subject, score FROM (
  SELECT board, subject, score, row_number() OVER (PARTITION BY board ORDER BY score DESC, subject) AS rank
  FROM boards WHERE score IS NOT NULL) WHERE rank <= 3
"""


def procedure_price_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four top-3 boards, each written as its own table."""
    procs = all_procs(spark, data_dir).cache()
    boards = price_boards(procs).cache()
    parts = []
    for name in ["dispersion", "charge", "gap", "region_mean"]:
        parts.append(write_job_table(spark, boards.where(F.col("board") == name), "procedure_price_boards", name))
    procs.unpersist()
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- provider profile

def procedure_level(code: Column, proc_type: Column) -> Column:
    """Complexity level of a procedure code.

    Outpatient 'LEVEL n' rules apply in order and the last match wins, so
    'LEVEL III' (which also contains 'LEVEL I' and 'LEVEL II') gives 3.
    Inpatient codes start at 6 and add one each for 'W CC' and 'W MCC'.
    """
    up = F.upper(code)
    rules = [
        (1, ["LEVEL I", "LEVEL 1"]),
        (2, ["LEVEL II", "LEVEL 2"]),
        (3, ["LEVEL III", "LEVEL 3"]),
        (4, ["LEVEL IV", "LEVEL 4"]),
        (5, ["LEVEL V", "LEVEL 5"]),
    ]
    # Each later rule wraps the chain, so the outermost test is the last rule: the last match wins.
    chain = F.lit(0)
    for value, needles in rules:
        hit = up.contains(needles[0]) | up.contains(needles[1])
        chain = F.when(hit, F.lit(value)).otherwise(chain)
    inpatient = F.lit(6) + up.contains("W CC").cast("int") + up.contains("W MCC").cast("int")
    return F.when(proc_type == F.lit("IN"), inpatient).otherwise(chain).cast("int")


def feature_summary(procs: DataFrame) -> DataFrame:
    """Per provider: counts, mean charge, payment and services, level mean/max, services per level."""
    lv = procs.withColumn("level", procedure_level(F.col("procedure_code"), F.col("proc_type")))
    aggs = [
        F.count(F.lit(1)).alias("n_procedures"),
        F.avg("ave_provider_charge").alias("ave_charge"),
        F.avg("ave_medicare_payment").alias("ave_payment"),
        F.avg("num_service").alias("ave_num_service"),
        F.avg("level").alias("ave_level"),
        F.max("level").cast("int").alias("max_level"),
    ] + [
        F.coalesce(F.sum(F.when(F.col("level") == i, F.col("num_service"))), F.lit(0)).cast("long").alias(f"level{i}")
        for i in range(8)
    ]
    return lv.groupBy("provider_id").agg(*aggs)


def provider_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider profile computed from the cleaned charges (not written)."""
    return feature_summary(all_procs(spark, data_dir))


def provider_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider profile for outlier search, written as ``provider_summary``."""
    return write_job_table(spark, provider_features(spark, data_dir), "provider_feature_summary", "provider_summary")
