"""Statistics over the indicators: sketches, quantiles, correlation, trend.

The sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for
quantiles) are Spark's built-in mergeable aggregates: each task builds a small
summary of its rows and only summaries cross the shuffle, so a district
holding a large share of all rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygauge.functions import keys as K
from citygauge.operators.tables import densify

KEY = "arrondissement"

# Relative standard deviation of the distinct-count sketch: 0.5% keeps six
# standard deviations within 3% of the exact count.
DISTINCT_RSD = 0.005
# Quantile sketch accuracy: relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10000


def approx_tree_counts(trees: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct tree ids per district (0 exactly when none)."""
    keyed = trees.select(K.key_from_label(F.col("arrondissement")).alias(KEY), "idbase").where(
        F.col(KEY).isNotNull()
    )
    est = keyed.groupBy(KEY).agg(F.approx_count_distinct("idbase", rsd).cast("double").alias("approx_trees"))
    return densify(K.district_domain(trees.sparkSession, KEY), est, KEY, {"approx_trees": 0.0})


def green_area_quantiles(spaces: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of space area per district."""
    measured = spaces.where(F.col(KEY).isNotNull() & F.col("area_m2").isNotNull())
    q = F.percentile_approx("area_m2", [0.5, 0.9], accuracy)
    return measured.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_spaces"), q.alias("q")).select(
        KEY, "n_spaces", F.col("q")[0].alias("median_m2"), F.col("q")[1].alias("p90_m2")
    )


def pearson(pairs: DataFrame, x: str, y: str) -> DataFrame:
    """One row: number of pairs and Pearson's r (NULL when undefined).

    Pairs with a NULL member are ignored.  r is NULL with fewer than two
    pairs or when either variable is constant.
    """
    valid = pairs.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    return valid.agg(
        F.count(F.lit(1)).alias("n"),
        F.corr(F.col(x).cast("double"), F.col(y).cast("double")).alias("r_raw"),
        F.var_pop(F.col(x).cast("double")).alias("vx"),
        F.var_pop(F.col(y).cast("double")).alias("vy"),
    ).select(
        F.col("n").cast("long"),
        F.when(
            (F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0) & ~F.isnan(F.col("r_raw")),
            F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("r_raw"))),
        ).alias("r"),
    )


def green_density_correlation(density_vs_green: DataFrame) -> DataFrame:
    return pearson(density_vs_green, "green_area_km2", "tree_density")


def cooling_density_correlation(cooling: DataFrame, trees: DataFrame) -> DataFrame:
    pairs = cooling.select(KEY, "cooling_space_count").join(
        trees.select(KEY, "tree_density"), on=KEY, how="inner"
    )
    return pearson(pairs, "cooling_space_count", "tree_density")


def linear_forecast(history: DataFrame, x: str = "year", y: str = "avg_code_qual") -> DataFrame:
    """Ordinary least-squares trend and the forecast for the next year.

    One row: training rows, next year, slope and forecast.  Slope and forecast
    are NULL with fewer than two rows or when all years are equal.
    """
    train = history.where(F.col(y).isNotNull() & F.col(x).isNotNull())
    fit = train.agg(
        F.count(F.lit(1)).alias("n"),
        F.max(x).alias("last"),
        F.regr_slope(F.col(y).cast("double"), F.col(x).cast("double")).alias("slope"),
        F.regr_intercept(F.col(y).cast("double"), F.col(x).cast("double")).alias("intercept"),
        F.var_pop(F.col(x).cast("double")).alias("vx"),
    )
    defined = (F.col("n") >= 2) & (F.col("vx") > 0)
    next_year = (F.col("last") + 1).cast("int")
    return fit.select(
        F.col("n").cast("long"),
        next_year.alias("next_year"),
        F.when(defined, F.col("slope")).alias("slope"),
        F.when(defined, F.col("intercept") + F.col("slope") * next_year).alias("forecast"),
    )
