"""Row-level provider charge queries: picks, reshapes, derived columns and scalar functions.

All start from provider charges with exact repeated rows collapsed unless
noted; the promise that rows equal in (provider_id, procedure_code) are copies
makes that pair a key afterwards.
"""

from __future__ import annotations

import math
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmine.operators import profile, reshape
from sparkmine.operators.ordering import row_index, top_k as top_k_rows
from sparkmine.plans.claims import all_procs, distinct_charges, read_charges
from sparkmine.session import output_dir
from sparkmine.sources.files import read_delimited, write_delimited
from sparkmine.sources.keyed import upsert
from sparkmine.sources.sinks import materialize as materialize_table
from sparkmine.plans.claims import ingest_provider_charges
from sparkmine.sources.tables import read_table
from sparkmine.sources.text import read_lines, write_lines


def _charge() -> F.Column:
    return F.col("ave_provider_charge")


def _payment() -> F.Column:
    return F.col("ave_medicare_payment")


# DuckDB statement: per code the distinct row with the highest charge, lowest provider on ties.
FIRST_PER_GROUP_SQL = """
SELECT procedure_code, provider_id, name, state, num_service, ave_provider_charge, ave_medicare_payment FROM (
  SELECT *, row_number() OVER (PARTITION BY procedure_code ORDER BY ave_provider_charge DESC, provider_id) AS r
  FROM (SELECT DISTINCT * FROM provider_charges)) WHERE r = 1
"""


def first_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per procedure code the whole row of the provider charging most (ties: lowest provider_id).

    ``max_by`` is a partial aggregate: each task keeps one candidate per code,
    so a very popular code never has to sit in one task.
    """
    d = distinct_charges(spark, data_dir)
    cols = ["provider_id", "name", "state", "num_service", "ave_provider_charge", "ave_medicare_payment"]
    best = d.groupBy("procedure_code").agg(
        F.max_by(F.struct(*cols), F.struct(_charge(), F.negative("provider_id"))).alias("r")
    )
    return best.select("procedure_code", *[F.col(f"r.{c}").alias(c) for c in cols])


# DuckDB statement: the three charge measures of each distinct row as (name, value) rows.
MELT_SQL = """
WITH d AS (SELECT DISTINCT * FROM provider_charges)
SELECT provider_id, procedure_code, 'num_service' AS _DIM_, CAST(num_service AS DOUBLE) AS _MEASURE_ FROM d
UNION ALL SELECT provider_id, procedure_code, 'ave_provider_charge', ave_provider_charge FROM d
UNION ALL SELECT provider_id, procedure_code, 'ave_medicare_payment', ave_medicare_payment FROM d
"""


def melt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge measures to rows: one per provider, procedure and measure (nulls kept)."""
    d = distinct_charges(spark, data_dir)
    return reshape.melt(d, ["provider_id", "procedure_code"], exclude=["zip"])


# DuckDB statement: mean charge and payment per provider with inpatient and outpatient side by side.
MELT_CAST_SQL = """
WITH m AS (SELECT provider_id, proc_type, avg(ave_provider_charge) AS charge, avg(ave_medicare_payment) AS payment
           FROM (SELECT DISTINCT * FROM provider_charges) GROUP BY provider_id, proc_type),
l AS (SELECT provider_id, proc_type, 'charge' AS _DIM_, charge AS v FROM m
      UNION ALL SELECT provider_id, proc_type, 'payment', payment FROM m)
SELECT provider_id, _DIM_, max(v) FILTER (WHERE proc_type = 'IN') AS "IN", max(v) FILTER (WHERE proc_type = 'OUT') AS "OUT"
FROM l GROUP BY provider_id, _DIM_
"""


def melt_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean charge and payment per provider as rows, inpatient/outpatient as columns."""
    d = distinct_charges(spark, data_dir)
    means = d.groupBy("provider_id", "proc_type").agg(
        F.avg(_charge()).alias("charge"), F.avg(_payment()).alias("payment")
    )
    return reshape.melt_cast(means, ["provider_id"], "proc_type", ["charge", "payment"], ["IN", "OUT"])


# DuckDB statement: state and city cut from fixed positions of the region label.
SEPARATE_FIXED_SQL = """
SELECT provider_id, substr(ref_region, 1, 2) AS region_state, substr(ref_region, 6, 40) AS region_city
FROM (SELECT DISTINCT provider_id, ref_region FROM provider_charges)
"""


def separate_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region label 'ST - City' split by fixed positions into state and city."""
    d = read_charges(spark, data_dir).select("provider_id", "ref_region").distinct()
    out = reshape.separate_fixed(d, "ref_region", ["region_state", "region_city"], [1, 6], [2, 40])
    return out.distinct()


# DuckDB statement: the 100 most expensive distinct charge rows.
TOP_K_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, provider_id, procedure_code, ave_provider_charge FROM (
  SELECT provider_id, procedure_code, ave_provider_charge,
         row_number() OVER (ORDER BY ave_provider_charge DESC, provider_id, procedure_code) AS rank
  FROM (SELECT DISTINCT * FROM provider_charges)) WHERE rank <= 100
"""


def top_k(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most expensive charge rows."""
    d = distinct_charges(spark, data_dir)
    ranked = top_k_rows(d, [_charge().desc(), F.col("provider_id").asc(), F.col("procedure_code").asc()], k)
    return ranked.select("rank", "provider_id", "procedure_code", "ave_provider_charge")


def histogram(spark: SparkSession, data_dir: str, bin_width: float = 1000.0) -> DataFrame:
    """Histogram of charges with a fitted normal count per bin."""
    return profile.histogram(distinct_charges(spark, data_dir), "ave_provider_charge", bin_width)


# DuckDB statement: quartiles, whiskers and outlier counts of distinct charges per state.
BOX_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM provider_charges),
q AS (SELECT state, count(*) AS n, quantile_cont(ave_provider_charge, 0.25) AS q1,
             quantile_cont(ave_provider_charge, 0.5) AS median, quantile_cont(ave_provider_charge, 0.75) AS q3
      FROM d GROUP BY state)
SELECT q.state, q.n, q1, median, q3,
       min(ave_provider_charge) FILTER (WHERE ave_provider_charge >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(ave_provider_charge) FILTER (WHERE ave_provider_charge <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE ave_provider_charge < q1 - 1.5 * (q3 - q1)
                           OR ave_provider_charge > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN d ON d.state = q.state GROUP BY q.state, q.n, q1, median, q3
"""


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of charges per state."""
    out = profile.box_summary(distinct_charges(spark, data_dir), "state", "ave_provider_charge")
    return out.select("state", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers")


def _ln(c):
    return F.when(c > 0, F.log(c))


# DuckDB statement: natural logs of the positive charge, payment and service counts.
LOG_TRANSFORM_SQL = """
SELECT provider_id, procedure_code,
       CASE WHEN ave_provider_charge > 0 THEN ln(ave_provider_charge) END AS log_charge,
       CASE WHEN ave_medicare_payment > 0 THEN ln(ave_medicare_payment) END AS log_payment,
       CASE WHEN num_service > 0 THEN ln(num_service) END AS log_services
FROM (SELECT DISTINCT * FROM provider_charges)
"""


def log_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural logs of charge, payment and services (null for non-positive input)."""
    d = distinct_charges(spark, data_dir)
    return d.select(
        "provider_id", "procedure_code",
        _ln(_charge()).alias("log_charge"), _ln(_payment()).alias("log_payment"), _ln(F.col("num_service")).alias("log_services"),
    )


def routes() -> list[tuple[str, F.Column]]:
    """Route names and their conditions, in output order."""
    return [
        ("inpatient", F.col("proc_type") == "IN"),
        ("outpatient", F.col("proc_type") == "OUT"),
        ("no_payment", _payment().isNull()),
        ("payment_above_charge", _payment() > _charge()),
        ("no_region", F.col("ref_region").isNull()),
    ]


# DuckDB statement: every (route, row) pair whose condition holds.
ROUTE_ROWS_SQL = """
WITH d AS (SELECT DISTINCT * FROM provider_charges)
SELECT DISTINCT route, provider_id, procedure_code FROM (
  SELECT 'inpatient' AS route, provider_id, procedure_code FROM d WHERE proc_type = 'IN'
  UNION ALL SELECT 'outpatient', provider_id, procedure_code FROM d WHERE proc_type = 'OUT'
  UNION ALL SELECT 'no_payment', provider_id, procedure_code FROM d WHERE ave_medicare_payment IS NULL
  UNION ALL SELECT 'payment_above_charge', provider_id, procedure_code FROM d WHERE ave_medicare_payment > ave_provider_charge
  UNION ALL SELECT 'no_region', provider_id, procedure_code FROM d WHERE ref_region IS NULL)
"""


def route_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row goes to every named route whose condition holds (one pass, no re-scan per route)."""
    d = distinct_charges(spark, data_dir)
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in routes()])
    routed = d.select(F.explode(F.filter(names, lambda x: x.isNotNull())).alias("route"), "provider_id", "procedure_code")
    return routed.distinct()


# DuckDB statement: every row numbered under the mixed-direction order.
SORT_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY state ASC NULLS FIRST, ave_medicare_payment DESC NULLS LAST, provider_id,
                          procedure_code) AS position,
       state, ave_medicare_payment, provider_id, procedure_code
FROM provider_charges
"""


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows sorted by state, payment descending (nulls last), provider and code, numbered."""
    d = read_charges(spark, data_dir).select("state", "ave_medicare_payment", "provider_id", "procedure_code")
    order = [F.col("state").asc_nulls_first(), _payment().desc_nulls_last(), F.col("provider_id").asc(), F.col("procedure_code").asc()]
    return row_index(d, order, "position").select("position", "state", "ave_medicare_payment", "provider_id", "procedure_code")


# DuckDB statement: payment ratio, total charge and price band per distinct charge row.
DERIVE_COLUMNS_SQL = """
SELECT provider_id, procedure_code,
       CASE WHEN ave_provider_charge <> 0 THEN ave_medicare_payment / ave_provider_charge END AS pay_ratio,
       ave_provider_charge * num_service AS total_charge,
       CASE WHEN ave_provider_charge >= 10000 THEN 'high' WHEN ave_provider_charge >= 1000 THEN 'mid' ELSE 'low' END
         AS band
FROM (SELECT DISTINCT * FROM provider_charges)
"""


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment ratio, total charge and a price band per provider and procedure."""
    d = distinct_charges(spark, data_dir)
    return d.select(
        "provider_id", "procedure_code",
        F.when(_charge() != 0, _payment() / _charge()).alias("pay_ratio"),
        (_charge() * F.col("num_service")).alias("total_charge"),
        F.when(_charge() >= 10000, "high").when(_charge() >= 1000, "mid").otherwise("low").alias("band"),
    )


def fn_text_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case, trim, search, replace and word functions on provider names."""
    d = read_charges(spark, data_dir).select("provider_id", "name").distinct()
    words = F.filter(F.split(F.col("name"), " "), lambda w: w != "")
    trimmed = F.trim(F.col("name"))
    return d.select(
        "provider_id", "name",
        F.upper("name").alias("upper_name"),
        trimmed.alias("trimmed"),
        F.length(trimmed).cast("int").alias("n_chars"),
        F.instr(F.col("name"), "Center").cast("int").alias("pos_center"),
        F.regexp_replace("name", "[aeiou]", "").alias("no_vowels"),
        F.replace(F.col("name"), F.lit("Hospital"), F.lit("Hall")).alias("hall_name"),
        F.size(words).cast("int").alias("n_words"),
        F.coalesce(F.try_element_at(words, F.lit(2)), F.lit("")).alias("word2"),
    )


def fn_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-padded ids, two-decimal and currency text, and text parsed back to numbers."""
    d = distinct_charges(spark, data_dir)
    r2 = F.round(_charge().cast("decimal(20,4)"), 2)
    text2 = r2.cast("decimal(20,2)").cast("string")
    return d.select(
        "provider_id", "procedure_code",
        F.lpad(F.col("provider_id").cast("string"), 10, "0").alias("padded_id"),
        text2.alias("charge_2dp"),
        F.concat(F.lit("$"), F.format_number(r2.cast("double"), 2)).alias("charge_currency"),
        F.concat_ws(" @ ", "procedure_code", "state").alias("label"),
        text2.cast("double").alias("parsed"),
    )


def fn_math(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log, power, floor, ceiling, rounding, modulo and trigonometry on charges."""
    d = distinct_charges(spark, data_dir)
    angle = _charge() / F.lit(1000.0) * F.lit(math.pi)
    return d.select(
        "provider_id", "procedure_code",
        F.when(_charge() > 0, F.log(_charge())).alias("ln_c"),
        F.pow(_charge(), 2).alias("sq"),
        F.floor(_charge()).cast("long").alias("fl"),
        F.ceil(_charge()).cast("long").alias("ce"),
        F.round(_charge(), 1).alias("r1"),
        F.pmod(F.col("num_service"), F.lit(7)).cast("long").alias("m7"),
        F.sin(angle).alias("s"),
        F.cos(angle).alias("co"),
    )


def match_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inpatient and outpatient rows of each provider side by side by position (sequential merge).

    With m left and n right rows a provider yields max(m, n) rows; past the end
    of the shorter side its last row repeats, and the right side's charge
    overwrites the left's where both exist.
    """
    d = distinct_charges(spark, data_dir)
    wl = Window.partitionBy("provider_id").orderBy("procedure_code")
    left = d.where(F.col("proc_type") == "IN").select(
        "provider_id", F.row_number().over(wl).alias("seq"), F.col("procedure_code").alias("in_code"), _charge().alias("lcharge")
    )
    right = d.where(F.col("proc_type") == "OUT").select(
        "provider_id", F.row_number().over(wl).alias("seq"), F.col("procedure_code").alias("out_code"), _charge().alias("rcharge")
    )
    lastl = left.groupBy("provider_id").agg(F.max("seq").alias("m"), F.max_by("in_code", "seq").alias("last_in"))
    lastr = right.groupBy("provider_id").agg(F.max("seq").alias("n"), F.max_by("out_code", "seq").alias("last_out"))
    merged = (
        left.join(right, ["provider_id", "seq"], "full")
        .join(lastl, "provider_id", "left")
        .join(lastr, "provider_id", "left")
    )
    m = F.coalesce(F.col("m"), F.lit(0))
    n = F.coalesce(F.col("n"), F.lit(0))
    return merged.select(
        "provider_id",
        F.col("seq").cast("int"),
        F.when(F.col("seq") <= m, F.col("in_code")).otherwise(F.col("last_in")).alias("in_code"),
        F.when(F.col("seq") <= n, F.col("out_code")).otherwise(F.col("last_out")).alias("out_code"),
        F.when(F.col("seq") <= n, F.col("rcharge")).otherwise(F.col("lcharge")).alias("charge"),
    )


def large_center_flag(name) -> F.Column:
    """+1 when the upper-cased, trimmed name marks a large centre, else -1."""
    up = F.upper(F.trim(name))
    hit = up.contains("MEDICAL CENTER") | (up.contains("REGIONAL") & ~up.contains("CLINIC")) | up.contains("HEALTH SYSTEM")
    return F.when(hit, F.lit(1)).otherwise(F.lit(-1))


# DuckDB statement: +1 when the trimmed, upper-cased name matches a large-centre rule, else -1.
KEYWORD_FLAG_SQL = """
SELECT provider_id,
       CASE WHEN n LIKE '%MEDICAL CENTER%' OR (n LIKE '%REGIONAL%' AND n NOT LIKE '%CLINIC%') OR n LIKE '%HEALTH SYSTEM%'
            THEN 1 ELSE -1 END AS large_flag
FROM (SELECT provider_id, upper(trim(max(name))) AS n FROM provider_charges GROUP BY provider_id)
"""


def keyword_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """+1/-1 large-centre flag per provider from keyword rules on its name."""
    d = read_charges(spark, data_dir).groupBy("provider_id").agg(F.max("name").alias("name"))
    return d.select("provider_id", large_center_flag(F.col("name")).cast("int").alias("large_flag"))


# DuckDB statement: dense keys over the codes of both tables in binary order, with fact row counts.
SURROGATE_KEYS_SQL = """
WITH codes AS (SELECT procedure_code FROM provider_charges UNION SELECT procedure_code FROM procedure_catalog)
SELECT c.procedure_code, CAST(row_number() OVER (ORDER BY c.procedure_code COLLATE "C") AS INTEGER) AS proc_key,
       (SELECT count(*) FROM provider_charges f WHERE f.procedure_code = c.procedure_code) AS n_fact_rows,
       CAST(EXISTS (SELECT 1 FROM procedure_catalog k WHERE k.procedure_code = c.procedure_code) AS INTEGER) AS in_catalog
FROM codes c
"""


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense integer key per procedure code seen in charges or the catalog, in binary order."""
    facts = read_charges(spark, data_dir).groupBy("procedure_code").agg(F.count(F.lit(1)).alias("n_fact_rows"))
    cat = read_table(spark, data_dir, "procedure_catalog").select("procedure_code", F.lit(1).alias("in_catalog")).distinct()
    codes = facts.join(cat, "procedure_code", "full").where(F.col("procedure_code").isNotNull())
    keyed = row_index(codes, [F.col("procedure_code").asc()], "proc_key")
    return keyed.select(
        "procedure_code", F.col("proc_key").cast("int"),
        F.coalesce("n_fact_rows", F.lit(0)).cast("long").alias("n_fact_rows"),
        F.coalesce("in_catalog", F.lit(0)).cast("int").alias("in_catalog"),
    )


# DuckDB statement: first and second token of the code split at runs of blanks and hyphens.
SEPARATE_DELIMITED_SQL = """
SELECT global_proc_id, proc_type, substr(t[1], 1, 4) AS code_number, substr(t[2], 1, 100) AS description
FROM (SELECT global_proc_id, proc_type,
             list_filter(regexp_split_to_array(procedure_code, '[ -]+'), lambda x: x <> '') AS t FROM procedure_catalog)
"""


def separate_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog codes split at runs of ' ' or '-' into number (4 chars) and description (100)."""
    cat = read_table(spark, data_dir, "procedure_catalog")
    out = reshape.separate_delimited(cat, "procedure_code", ["code_number", "description"], [4, 100], " -")
    return out.select("global_proc_id", "proc_type", "code_number", "description")


# DuckDB statement: the number at the front of each catalog code, 99 when it does not parse.
COERCE_NUMERIC_SQL = """
SELECT global_proc_id,
       coalesce(TRY_CAST(regexp_replace(split_part(procedure_code, ' - ', 1), '\\s', '', 'g') AS DOUBLE), 99.0)
         AS code_number
FROM procedure_catalog
"""


def coerce_numeric(spark: SparkSession, data_dir: str, default: float = 99.0) -> DataFrame:
    """The number before ' - ' in each catalog code, blanks removed; the default when invalid."""
    cat = read_table(spark, data_dir, "procedure_catalog")
    text = F.regexp_replace(F.substring_index(F.col("procedure_code"), " - ", 1), r"\s", "")
    parsed = F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), text.try_cast("double"))
    return cat.select("global_proc_id", F.coalesce(parsed, F.lit(default)).alias("code_number"))


# Columns of the provider charge export and their declared types.
CHARGE_EXPORT_SCHEMA = (
    "provider_id bigint, name string, procedure_code string, num_service bigint, "
    "ave_provider_charge double, ave_medicare_payment double"
)


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider charges exported as quoted CSV (replacing earlier files) and read back under a declared schema."""
    cols = [c.split(" ")[0] for c in CHARGE_EXPORT_SCHEMA.split(", ")]
    path = output_dir(spark, "csv_round_trip")
    write_delimited(read_charges(spark, data_dir).select(*cols), path)
    return read_delimited(spark, path, T.StructType.fromDDL(CHARGE_EXPORT_SCHEMA))


def write_ranked_lines(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The provider ids of the ``n`` most expensive charge rows, written one per line and read back numbered.

    Only the ``n`` ranked values are written, as one file, so the single
    writing task is bounded by ``n``, not by the table.
    """
    ranked = top_k(spark, data_dir, k=n)
    path = output_dir(spark, "write_ranked_lines")
    write_lines(ranked, "provider_id", [F.col("rank").asc()], path)
    back = read_lines(spark, path, max_len=None)
    return back.select(F.col("line_no").cast("int"), F.col("text").alias("value"))


def materialize(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The all-procedures table at ``path``, built and written atomically only when no complete copy exists.

    Without a path, each source folder has a table of its own.
    """
    target = path or output_dir(spark, f"all_procs_{sha256(data_dir.encode()).hexdigest()[:16]}")
    table = materialize_table(spark, target, lambda: all_procs(spark, data_dir))
    return table.select("provider_id", "procedure_code", "global_proc_id")


def charge_sources(spark: SparkSession, parts: dict[str, DataFrame]) -> DataFrame:
    """Inpatient and outpatient charge extracts appended into one table tagged by ``source``."""
    return reshape.concat_tagged(parts, "source")


# Key of the provider charge table that takes batches by upsert.
CHARGE_KEY = ["provider_id", "procedure_code"]


def apply_charge_batches(spark: SparkSession, path: str, batches: list[DataFrame]) -> DataFrame:
    """Upsert each batch in order into the keyed charge table at ``path``; return the final table."""
    out = None
    for b in batches:
        out = upsert(spark, path, b, CHARGE_KEY)
    return out


def provider_state_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each provider's charge against the median charge for the same procedure in its state.

    The exact median comes from a partial aggregation of value counts; a median of 0 gives no ratio.
    """
    charges = ingest_provider_charges(spark, data_dir).select("provider_id", "procedure_code", "state", "ave_provider_charge")
    group = ["state", "procedure_code"]
    middle = charges.groupBy(*group).agg(F.count("*").alias("n_providers"), F.expr("percentile(ave_provider_charge, 0.5)").alias("median_charge"))
    ratio = F.when(F.col("median_charge") != 0, F.col("ave_provider_charge") / F.col("median_charge"))
    return charges.join(middle, group).select(
        "provider_id", "procedure_code", "state", "ave_provider_charge", "n_providers", "median_charge", ratio.alias("charge_ratio")
    )
