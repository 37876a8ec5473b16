"""Learning on flights with Spark MLlib: on-time prediction and airport clustering.

Training and scoring run as distributed MLlib jobs over typed flights;
features are built with built-in column functions, never per-row Python.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerolith.operators.aggregate import mean, pct
from aerolith.operators.prepare import prepare_flights
from aerolith.session import materialize, settings
from aerolith.sources.tables import read_flight_rows

# Share of usable flights (by date) used for training; the rest is scored.
TRAIN_SHARE = 0.8
# Numeric inputs known before arrival; missing values become 0 plus a flag.
NUMERIC_FEATURES = ["num_dep_delay", "num_taxi_out", "num_o_prcp", "num_o_wspd", "num_d_prcp",
                    "num_d_wspd", "num_distance"]
CATEGORICAL_FEATURES = ["OP_CARRIER", "ORIGIN", "DEST"]
# Training holds its rows as vectors, many times their size on disk, so a task gets a small file's rows only.
SMALL_FILES = {"spark.sql.files.maxRecordsPerFile": "500000"}
SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "16m"}


def date_cutoff(usable: DataFrame, share: float = TRAIN_SHARE):
    """Smallest flight instant T with at least ``share`` of usable rows strictly before it.

    Rows are first counted per distinct instant, so the ordered window runs
    over the calendar, not over the flights.
    """
    per = usable.groupBy("fl_ts").agg(F.count(F.lit(1)).alias("c"))
    before = Window.orderBy("fl_ts").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per.select("fl_ts", F.coalesce(F.sum("c").over(before), F.lit(0)).alias("before"),
                        F.sum("c").over(Window.partitionBy()).alias("n"))
    return ranked.where(F.col("before") >= F.lit(share) * F.col("n")).agg(F.min("fl_ts")).first()[0]


def _features(fl: DataFrame) -> DataFrame:
    cols = {}
    for c in NUMERIC_FEATURES:
        v = F.col(c)
        ok = v.isNotNull() & ~F.isnan(v)
        cols[f"f_{c}"] = F.when(ok, v).otherwise(F.lit(0.0))
        cols[f"m_{c}"] = F.when(ok, F.lit(0.0)).otherwise(F.lit(1.0))
    t = F.col("CRS_DEP_TIME").try_cast("int")
    cols["f_hour"] = F.coalesce((t / 100).cast("int"), F.lit(-1)).cast("double")
    cols["f_month"] = F.coalesce(F.col("month"), F.lit(0)).cast("double")
    cols["f_weekday"] = F.coalesce(F.weekday("fl_day"), F.lit(-1)).cast("double")
    cols["f_late15"] = F.when(F.col("num_dep_delay") > 15, F.lit(1.0)).otherwise(F.lit(0.0))
    for c in CATEGORICAL_FEATURES:
        cols[f"k_{c}"] = F.coalesce(F.col(c), F.lit("<null>"))
    return fl.withColumns(cols)


def _pipeline() -> Pipeline:
    numeric = [f"f_{c}" for c in NUMERIC_FEATURES] + [f"m_{c}" for c in NUMERIC_FEATURES] + [
        "f_hour", "f_month", "f_weekday", "f_late15"]
    indexer = StringIndexer(inputCols=[f"k_{c}" for c in CATEGORICAL_FEATURES],
                            outputCols=[f"i_{c}" for c in CATEGORICAL_FEATURES], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"i_{c}" for c in CATEGORICAL_FEATURES],
                            outputCols=[f"o_{c}" for c in CATEGORICAL_FEATURES], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=numeric + [f"o_{c}" for c in CATEGORICAL_FEATURES],
                                outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, regParam=1e-4)
    return Pipeline(stages=[indexer, encoder, assembler, scaler, model])


def predict_on_time_arrival_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the earliest 80% of usable flights by date; score the rest.

    The label is the arrival on-time flag; arrival delay, taxi-in and air
    time are never features.  Returns one row per scored flight with the
    predicted probability of arriving on time.
    """
    fl = prepare_flights(read_flight_rows(spark, tables_dir))
    a = F.col("num_arr_delay")
    usable = fl.where(F.col("fl_ts").isNotNull() & a.isNotNull() & ~F.isnan(a))
    # Features are derived once and kept in the shared folder: the cutoff,
    # the indexers and every training iteration read this copy, not the raw text.
    keep = ["source_file", "FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", "fl_ts", "on_time_arr"]
    featured = _features(usable).withColumn("label", F.col("on_time_arr").cast("double"))
    with settings(spark, SMALL_FILES):
        data = materialize(featured.select(*keep, "label", *[c for c in featured.columns
                                                             if c.startswith(("f_", "m_", "k_"))]), "arrival-features")
    cutoff = date_cutoff(data)
    with settings(spark, SMALL_SPLITS):
        model = _pipeline().fit(data.where(F.col("fl_ts") < F.lit(cutoff)))
    scored = model.transform(data.where(F.col("fl_ts") >= F.lit(cutoff)))
    return scored.select(
        "source_file", "FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST",
        F.col("on_time_arr").alias("actual"),
        vector_to_array("probability")[1].alias("p_on_time"))


# Number of delay-profile clusters shown on the operations dashboard.
PROFILE_CLUSTERS = 4


def cluster_airports_by_delay_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group origin airports by their delay, punctuality and taxi profile.

    Profile per airport: mean departure delay, departure punctuality, mean
    taxi-out and taxi-in, and the spread of monthly mean departure delay
    (seasonality).  Features are standardised and clustered with k-means.
    """
    fl = prepare_flights(read_flight_rows(spark, tables_dir)).where(F.col("ORIGIN").isNotNull())
    monthly = fl.where(F.col("year").isNotNull()).groupBy("ORIGIN", "year", "month").agg(
        mean("num_dep_delay").alias("m"))
    spread = monthly.groupBy("ORIGIN").agg(F.stddev_pop("m").alias("monthly_delay_spread"))
    profile = fl.groupBy("ORIGIN").agg(
        F.count(F.lit(1)).alias("flights"), mean("num_dep_delay").alias("avg_dep_delay"),
        pct("on_time_dep").alias("on_time_dep_pct"), mean("num_taxi_out").alias("avg_taxi_out"),
        mean("num_taxi_in").alias("avg_taxi_in"))
    prof = profile.join(spread, "ORIGIN", "left")
    feats = ["avg_dep_delay", "on_time_dep_pct", "avg_taxi_out", "avg_taxi_in", "monthly_delay_spread"]
    clean = prof.withColumns({f"x_{c}": F.when(F.col(c).isNotNull() & ~F.isnan(c), F.col(c)).otherwise(F.lit(0.0))
                              for c in feats})
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=[f"x_{c}" for c in feats], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=PROFILE_CLUSTERS, seed=7),
    ])
    out = pipe.fit(clean).transform(clean)
    return out.select("ORIGIN", F.col("cluster").cast("int"), "flights", *feats)
