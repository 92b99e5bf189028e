"""Daily delay profiles of links, and grouping links whose profiles look alike."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopdelta.operators.quantiles import exact_order_stats
from hopdelta.params import SECONDS_PER_DAY
from hopdelta.session import checkpoint_root

LINK = ["ip1", "ip2"]
HOURS = list(range(24))


def daily_profiles(samples: DataFrame) -> DataFrame:
    """Each link's exact median sample per UTC hour of day, scaled to zero mean and unit spread.

    Only the shape is kept: a link that is uniformly slower has the same
    profile.  Missing hours sit at the link's mean (0).
    """
    hod = (F.pmod(F.col("timestamp"), F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int")
    hourly = exact_order_stats(samples.select(*LINK, hod.alias("hod"), "rtt_diff"), LINK + ["hod"], "rtt_diff", {})
    link = Window.partitionBy(*LINK)
    scaled = hourly.select(
        *LINK,
        "hod",
        "median",
        F.count(F.lit(1)).over(link).alias("hours"),
        F.avg("median").over(link).alias("mu"),
        F.stddev_pop("median").over(link).alias("sd"),
    )
    z = F.when(F.col("sd") > 0, (F.col("median") - F.col("mu")) / F.col("sd")).otherwise(F.lit(0.0))
    wide = scaled.select(*LINK, "hod", "hours", z.alias("z")).groupBy(*LINK, "hours").pivot("hod", HOURS).agg(
        F.first("z")
    )
    return wide.select(
        *LINK,
        F.col("hours").cast("int").alias("hours_observed"),
        F.array(*[F.coalesce(F.col(str(h)), F.lit(0.0)) for h in HOURS]).alias("profile"),
    )


def link_profile_clusters(samples: DataFrame, k: int = 6, seed: int = 7, min_hours: int = 12) -> DataFrame:
    """Cluster links by the shape of their daily profile with k-means.

    Returns ``ip1, ip2, cluster, hours_observed, distance, profile`` where
    ``distance`` is the Euclidean distance to the cluster centre.  Links observed
    in fewer than ``min_hours`` hours of the day have too little shape to compare:
    they stay, with a null ``cluster`` and ``distance``.
    """
    checkpoint_root(samples.sparkSession)
    profiles = daily_profiles(samples).checkpoint()
    cols = [f"h{h}" for h in HOURS]
    flat = profiles.select("*", *[F.col("profile")[h].alias(f"h{h}") for h in HOURS])
    vectors = VectorAssembler(inputCols=cols, outputCol="features").transform(flat)
    shaped = F.col("hours_observed") >= F.lit(min_hours)
    known = vectors.where(shaped)
    if known.isEmpty():
        none = F.lit(None)
        return profiles.select(
            *LINK, none.cast("int").alias("cluster"), "hours_observed", none.cast("double").alias("distance"), "profile"
        )
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(known)
    centres = model.clusterCenters()
    assigned = model.transform(vectors)
    centre_of = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    own = F.get(centre_of, F.col("cluster"))
    dist = F.sqrt(
        F.aggregate(
            F.zip_with("profile", own, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
        )
    )
    return assigned.select(
        *LINK,
        F.when(shaped, F.col("cluster").cast("int")).alias("cluster"),
        "hours_observed",
        F.when(shaped, dist).alias("distance"),
        "profile",
    )
