"""What drives loan default: the application details linked to it directly, and its Markov blanket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.ml import dependence
from sparkmine.ml.bayes import MISSING
from sparkmine.operators import features as fx
from sparkmine.plans.loans import loans

# Measured details, filled with their mean and cut into equal-width bins; each value of the others is a level.
BINNED = ["loan", "mortdue", "value", "yoj", "clage", "clno", "debtinc"]
LEVELS = ["reason", "job", "delinq", "derog", "ninq"]


def default_levels(applications: DataFrame, bins: int = 5) -> DataFrame:
    """(bad, every detail as a level); a missing category is a level of its own. Unlabelled rows are left out."""
    means = fx.column_stats(applications, BINNED)
    filled = applications.where("bad IS NOT NULL").select(
        "bad", *[F.coalesce(F.col(c).cast("double"), F.lit(means[c]["mean"]).cast("double")).alias(c) for c in BINNED],
        *[F.coalesce(F.col(c).cast("string"), F.lit(MISSING)).alias(c) for c in LEVELS])
    cut = fx.equal_width_bins(filled, BINNED, bins)
    return filled.select("bad", *[cut[c].alias(c) for c in BINNED], *LEVELS)


def default_drivers(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Details linked to loan default directly, not merely through another detail."""
    counted = dependence.profiles(default_levels(loans(spark, data_dir)), "bad", BINNED + LEVELS)
    found = dependence.direct_neighbours(counted, "bad", BINNED + LEVELS, alpha)
    counted.unpersist()
    return spark.createDataFrame([tuple(r.values()) for r in found],
                                 "column_name string, g2 double, df int, dependent int, separated_by string, selected int")


def default_markov_blanket(spark: SparkSession, data_dir: str) -> DataFrame:
    """The details that together tell all there is to know about loan default, with the steps that found them."""
    counted = dependence.profiles(default_levels(loans(spark, data_dir)), "bad", BINNED + LEVELS)
    found = dependence.markov_blanket(counted, "bad", BINNED + LEVELS)
    counted.unpersist()
    return spark.createDataFrame([tuple(r.values()) for r in found],
                                 "column_name string, grow_step int, shrink_step int, in_blanket int, gain double")
