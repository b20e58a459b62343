"""Provider distance outliers and the combined per-provider risk report.

Both start from the provider profile (one row per provider), so every step
is keyed by provider_id: the joins are equi-joins on that key and the only
driver-side values are a handful of column means, deviations and centres.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.ml.cluster import fit_kmeans, label_column, relabel_by_centre
from sparkmine.operators.features import column_stats, zscore
from sparkmine.operators.ordering import row_index
from sparkmine.plans.claims import all_procs, provider_features, provider_wins
from sparkmine.plans.digit_models import codes_and_error, fit_autoencoder
from sparkmine.plans.provider_models import regression_data, regression_outliers
from sparkmine.plans.provider_tables import keyword_flag

# Profile columns that span the standardized space of the distance ranking.
DISTANCE_FEATURES = ["ave_charge", "ave_payment", "ave_num_service", "ave_level"] + [f"level{i}" for i in range(8)]


def distance_outliers(profile: DataFrame, n: int = 10, keep_ids=(), k: int = 5, seed: int = 12345) -> DataFrame:
    """Distance of each provider from the mean profile in z-scores, its rank, a farthest flag and a cluster.

    z uses the mean and sample standard deviation over providers; a constant
    feature scores 0 and a missing value counts as 0 after scoring. The rank
    is a distributed global sort (descending distance, then provider_id).
    Clusters come from k-means on the z vectors, numbered 1..k by centre.
    """
    stats = column_stats(profile, DISTANCE_FEATURES)
    z = [F.coalesce(zscore(F.col(c), stats[c]["mean"], stats[c]["sd"]), F.lit(0.0)) for c in DISTANCE_FEATURES]
    scored = profile.select("provider_id", F.array(*z).alias("z")).withColumn(
        "distance", F.sqrt(F.aggregate("z", F.lit(0.0), lambda acc, v: acc + v * v))
    )
    ranked = row_index(scored, [F.col("distance").desc(), F.col("provider_id").asc()], "rank")
    ranked = ranked.withColumn("rank", F.col("rank").cast("int"))
    far = (F.col("rank") <= n) | F.col("provider_id").isin([int(i) for i in keep_ids]) if keep_ids else F.col("rank") <= n
    ranked = ranked.withColumn("is_farthest", F.when(far, 1).otherwise(0))
    n_rows = ranked.count()
    if n_rows < 2:
        return ranked.select("provider_id", "distance", "rank", "is_farthest", F.lit(1).alias("cluster"))
    _, centres, labelled = fit_kmeans(ranked, "z", min(k, n_rows), seed=seed)
    return labelled.select(
        "provider_id", "distance", "rank", "is_farthest", label_column(relabel_by_centre(centres)).alias("cluster")
    )


def provider_distance_outliers(spark: SparkSession, data_dir: str, n: int = 10, keep_ids=()) -> DataFrame:
    """Providers ranked by distance from the average standardized profile, farthest marked, clustered."""
    return distance_outliers(provider_features(spark, data_dir).cache(), n, keep_ids)


def provider_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider: charge and gap wins, regression outlier class, distance rank and large-centre flag."""
    procs = all_procs(spark, data_dir).cache()
    profile = provider_features(spark, data_dir).cache()
    gap = F.col("ave_provider_charge") - F.col("ave_medicare_payment")
    charge = provider_wins(procs, F.col("ave_provider_charge")).select("provider_id", F.col("wins").alias("charge_wins"))
    gaps = provider_wins(procs, gap).select("provider_id", F.col("wins").alias("gap_wins"))
    outliers = regression_outliers(regression_data(spark, data_dir).cache()).select("provider_id", "outlier_class")
    distance = distance_outliers(profile).select("provider_id", F.col("rank").alias("distance_rank"))
    return (
        profile.select("provider_id")
        .join(charge, "provider_id", "left")
        .join(gaps, "provider_id", "left")
        .join(outliers, "provider_id", "left")
        .join(distance, "provider_id", "left")
        .join(keyword_flag(spark, data_dir), "provider_id", "left")
        .select(
            "provider_id",
            F.coalesce("charge_wins", F.lit(0)).cast("long").alias("charge_wins"),
            F.coalesce("gap_wins", F.lit(0)).cast("long").alias("gap_wins"),
            "outlier_class",
            F.col("distance_rank").cast("int"),
            F.col("large_flag").cast("int"),
        )
    )


def provider_autoencoder(spark: SparkSession, data_dir: str, rounds: int = 400) -> DataFrame:
    """Autoencoder (50, 25, 2, 25, 50; tanh, linear code and output; decay 0.1) on z-scored provider profiles.

    Returns each provider's 2-D code and its mean squared reconstruction error.
    """
    profile = provider_features(spark, data_dir)
    stats = column_stats(profile, DISTANCE_FEATURES)
    z = F.array(*[F.coalesce(zscore(F.col(c), stats[c]["mean"], stats[c]["sd"]), F.lit(0.0)) for c in DISTANCE_FEATURES])
    rows = profile.select("provider_id", z.alias("z")).cache()
    net = fit_autoencoder(rows, F.col("z"), F.col("z"), (50, 25, 2, 25, 50), decay=0.1, rounds=rounds)
    return codes_and_error(net, rows, F.col("z"), F.col("z"), ["provider_id"], "reconstruction_error")
