"""Per-host behaviour features and the models built on them: k-means
behaviour clusters and a robot classifier trained on hosts the lookup labels.

Features come from one aggregation of the typed records per host plus the
host text itself; models are Spark ML pipelines, trained and applied on the
one-row-per-host table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.timecols import seconds_between, utc_hour_of_day
from loglens.operators.logs import parse_access_log, request_hosts
from loglens.operators.lookup import UNKNOWN_LOCATION, unique_lookup
from loglens.session import materialize

ROBOT_LABEL = "Robot"
# Hosts whose SHA-256 digest starts with a byte below this value are held
# out of training (about a fifth), to measure the classifier on unseen hosts.
HOLDOUT_FIRST_BYTE_BELOW = 52

# Words that mark automated clients in a user agent or a host name.
AUTOMATION_PATTERN = r"(?i)(bot|crawl|spider|slurp|fetch|scan|probe|curl|wget|python|java|go-http|monitor)"

FEATURES = [
    "log_requests", "url_ratio", "robots_share", "error_share", "automated_agent_share",
    "automated_name", "referrer_share", "night_share", "hour_spread", "log_mean_bytes",
    "head_share", "agents", "log_mean_gap", "ip_address",
]


def host_features(log: DataFrame) -> DataFrame:
    """One row per host of the request counts (as ``requests_per_host``) with
    behaviour features; hosts without well-formed records get zeros."""
    rows = parse_access_log(log, ["host", "url", "status", "bytes", "method", "referrer",
                                     "user_agent", "event_time"]).select(
        "host", "url", "status", "bytes", "method", "referrer", "user_agent", "event_time",
        utc_hour_of_day(F.col("event_time")).alias("hour"))
    per_host = rows.groupBy("host").agg(
        F.count(F.lit(1)).alias("_n"),
        F.countDistinct("url").alias("_urls"),
        F.avg((F.col("url").startswith("/robots.txt")).cast("double")).alias("robots_share"),
        F.avg((F.col("status") >= 400).cast("double")).alias("error_share"),
        F.avg(F.coalesce(F.col("user_agent").rlike(AUTOMATION_PATTERN), F.lit(False)).cast("double"))
        .alias("automated_agent_share"),
        F.avg((F.col("referrer").isNotNull() & (F.col("referrer") != "-")).cast("double")).alias("referrer_share"),
        F.avg((F.col("hour") < 6).cast("double")).alias("night_share"),
        F.stddev_pop("hour").alias("hour_spread"),
        F.log1p(F.avg("bytes")).alias("log_mean_bytes"),
        F.avg((F.col("method") == "HEAD").cast("double")).alias("head_share"),
        F.approx_count_distinct("user_agent").alias("agents"),
        seconds_between(F.max("event_time"), F.min("event_time")).alias("_span"))
    counts = request_hosts(log).groupBy("host").agg(F.count(F.lit(1)).alias("requests"))
    host = F.col("host")
    feats = counts.join(per_host, "host", "left").select(
        "host", "requests",
        F.log1p("requests").alias("log_requests"),
        (F.coalesce(F.col("_urls"), F.lit(0)) / F.greatest(F.col("_n"), F.lit(1))).alias("url_ratio"),
        "robots_share", "error_share", "automated_agent_share",
        host.rlike(AUTOMATION_PATTERN).cast("double").alias("automated_name"),
        "referrer_share", "night_share", "hour_spread", "log_mean_bytes", "head_share",
        F.col("agents").cast("double").alias("agents"),
        F.log1p(F.coalesce(F.col("_span"), F.lit(0.0)) / F.greatest(F.col("_n"), F.lit(1))).alias("log_mean_gap"),
        host.rlike(r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$").cast("double").alias("ip_address"))
    return feats.fillna(0.0, subset=FEATURES)


def _assembled() -> list:
    return [VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)]


def host_behavior_clusters(log: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Each requesting host's k-means cluster (0..k-1) over standardized
    behaviour features, with the features that describe it."""
    feats = materialize(host_features(log), "host-features")
    model = Pipeline(stages=_assembled() + [KMeans(k=k, seed=seed, featuresCol="features",
                                                    predictionCol="cluster")]).fit(feats)
    return model.transform(feats).select(
        "host", F.col("cluster").cast("int"), "requests", "url_ratio", "robots_share", "error_share",
        "automated_agent_share", "night_share")


def holdout(host) -> "F.Column":
    """True for hosts kept out of training: SHA-256 first byte below 52."""
    return F.conv(F.substring(F.sha2(host, 256), 1, 2), 16, 10).cast("int") < HOLDOUT_FIRST_BYTE_BELOW


def labelled_hosts(features: DataFrame, lookup: DataFrame) -> DataFrame:
    """Hosts with a usable label: 1.0 for 'Robot', 0.0 for a real country."""
    labels = unique_lookup(lookup).where(~F.col("country").isin(UNKNOWN_LOCATION, ""))
    return (features.join(labels, "host")
            .withColumn("label", (F.col("country") == ROBOT_LABEL).cast("double")))


def robot_host_classifier(log: DataFrame, lookup: DataFrame, seed: int = 3) -> DataFrame:
    """Robot score in [0, 1] and decision for every requesting host, from a
    random forest trained on labelled hosts outside the hold-out. The forest
    averages many trees, so scores are graded and a few hosts whose label
    contradicts their behaviour do not flip the model."""
    feats = materialize(host_features(log), "host-features")
    train = labelled_hosts(feats, lookup).where(~holdout(F.col("host")))
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=100, maxDepth=5, seed=seed)
    model = Pipeline(stages=_assembled() + [forest]).fit(train)
    scored = model.transform(feats)
    score = vector_to_array(F.col("probability"))[1]
    return scored.select("host", score.alias("robot_score"), (score >= 0.5).alias("is_robot"))
