"""Learning which candidate pairs are the same object.

Candidate pairs join every detection of a later catalog to the seed-catalog
detections in its match box. Features describe the geometry of the pair and
the competition around it (how many candidates the detection has, how much
farther this one is than the nearest), plus the brightness difference. A
logistic regression from Spark ML is trained on pairs whose seed lies in an
even-numbered field and scores the pairs of odd-numbered fields, so training
and scoring are both distributed and the scored pairs are held out. Pairs with
an unknown object teach nothing but are scored. Scoring is a column expression
over the fitted coefficients, so tasks receive numbers and not the model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skymesh.functions.spatial import DEFAULT_RADIUS
from skymesh.operators.boxjoin import box_join
from skymesh.plans.inputs import clean
from skymesh.session import Scratch, work_dir
from skymesh.sources.detections import over_clean

LATER_CATALOGS = (2, 3, 4, 5)
FEATURES = ["distance", "abs_dra", "abs_ddecl", "n_cand", "rank", "excess", "seed_cand", "dmag", "mag_known", "cat"]


def candidate_pairs(spark: SparkSession, data_dir: str, radius: float = DEFAULT_RADIUS, seed_catalog: int = 1) -> DataFrame:
    """Pairs (detection of a later catalog, seed detection) in the match
    box, with features and the truth label."""
    c = clean(spark, data_dir, "detection_id", "catalog_id", "object_id", "ra", "decl", "mag", "field_id")
    c = Scratch(spark, "pair-records").save(c.withColumn("mag", F.nanvl("mag", F.lit(None).cast("double"))), "records")
    seeds = c.where(F.col("catalog_id") == seed_catalog).select(
        F.col("detection_id").alias("seed_id"), "ra", "decl",
        F.col("object_id").alias("seed_object"), F.col("mag").alias("seed_mag"), F.col("field_id").alias("seed_field"),
    )
    later = c.where(F.col("catalog_id").isin(*LATER_CATALOGS))
    pairs = box_join(
        seeds, later, radius, left_key="seed_id", right_key="detection_id",
        left_cols=("seed_object", "seed_mag", "seed_field"), right_cols=("catalog_id", "object_id", "mag"),
    ).select(
        "detection_id", "seed_id", "seed_field", "catalog_id", "distance", "dra", "ddecl",
        F.abs(F.col("mag") - F.col("seed_mag")).alias("dmag"), (F.col("object_id") == F.col("seed_object")).alias("same"),
    )
    per_det = Window.partitionBy("detection_id")
    per_seed_cat = Window.partitionBy("seed_id", "catalog_id")
    dmag = F.col("dmag")
    return pairs.select(
        "detection_id",
        "seed_id",
        "seed_field",
        "distance",
        F.abs("dra").alias("abs_dra"),
        F.abs("ddecl").alias("abs_ddecl"),
        F.count(F.lit(1)).over(per_det).cast("double").alias("n_cand"),
        F.row_number().over(per_det.orderBy("distance", "seed_id")).cast("double").alias("rank"),
        (F.col("distance") - F.min("distance").over(per_det)).alias("excess"),
        F.count(F.lit(1)).over(per_seed_cat).cast("double").alias("seed_cand"),
        F.coalesce(dmag, F.lit(0.0)).alias("dmag"),
        dmag.isNotNull().cast("double").alias("mag_known"),
        F.col("catalog_id").cast("double").alias("cat"),
        F.col("same").cast("double").alias("label"),
    )


def match_pair_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each held-out candidate pair (seed in an odd field)
    is the same object, from a model trained on even fields. The pairs are found once and
    written, as training reads them several times."""
    pairs = Scratch(spark, "pair-classifier").save(candidate_pairs(spark, data_dir), "pairs")
    train = pairs.where((F.col("seed_field") % 2 == 0) & F.col("label").isNotNull())
    test = pairs.where(F.col("seed_field") % 2 != 0)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=1e-4),
        ]
    ).fit(train)
    spread, fitted = model.stages[1].std, model.stages[2]
    weights = [float(w / s) if s else 0.0 for w, s in zip(fitted.coefficients, spread)]
    score = F.lit(float(fitted.intercept))
    for name, weight in zip(FEATURES, weights):
        score = score + F.lit(weight) * F.col(name)
    return test.select("detection_id", "seed_id", (1 / (1 + F.exp(-score))).alias("probability"))


def pair_features(spark: SparkSession, data_dir: str, out_dir: str | None = None, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Plain features of every candidate pair, for inspection and for other
    models; writes the table. Differences are detection minus seed. ``label``
    alone looks at the true objects; it is null where one is unknown."""
    c = clean(spark, data_dir, "detection_id", "catalog_id", "object_id", "ra", "decl", "mag", "field_id", "obs_time")
    c = c.withColumn("mag", F.nanvl("mag", F.lit(None).cast("double")))
    own = ["object_id", "mag", "obs_time"]
    seeds = c.where("catalog_id = 1").withColumnsRenamed({"detection_id": "seed_id", **{n: f"seed_{n}" for n in own}})
    pairs = box_join(
        c.where(F.col("catalog_id").isin(*LATER_CATALOGS)), seeds, radius, left_key="detection_id", right_key="seed_id",
        left_cols=["catalog_id", *own], right_cols=[*(f"seed_{n}" for n in own), "field_id"],
    )
    features = pairs.select(
        "detection_id", "seed_id", "catalog_id", "dra", "ddecl", "distance",
        (F.col("mag") - F.col("seed_mag")).alias("dmag"),
        ((F.unix_micros("obs_time") - F.unix_micros("seed_obs_time")) / 86_400_000_000).alias("days_apart"),
        F.count(F.lit(1)).over(Window.partitionBy("detection_id")).alias("n_seeds"),
        F.count(F.lit(1)).over(Window.partitionBy("seed_id", "catalog_id")).alias("n_rivals"),
        (F.col("field_id") % 2 == 0).alias("is_train"),
        (F.col("object_id") == F.col("seed_object_id")).cast("int").alias("label"),
    )
    out = (out_dir or work_dir(spark, "pair-features")).rstrip("/")
    features.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


PAIR_FEATURES_SQL = over_clean("""
SELECT d.detection_id, s.detection_id AS seed_id, d.catalog_id, d.ra - s.ra AS dra, d.decl - s.decl AS ddecl,
       sqrt((d.ra - s.ra) * (d.ra - s.ra) + (d.decl - s.decl) * (d.decl - s.decl)) AS distance,
       CASE WHEN NOT isnan(d.mag) AND NOT isnan(s.mag) THEN d.mag - s.mag END AS dmag,
       (epoch_us(d.obs_time) - epoch_us(s.obs_time)) / 86400000000 AS days_apart,
       count(*) OVER (PARTITION BY d.detection_id) AS n_seeds,
       count(*) OVER (PARTITION BY s.detection_id, d.catalog_id) AS n_rivals,
       s.field_id % 2 = 0 AS is_train,
       CAST(d.object_id = s.object_id AS INTEGER) AS label
FROM clean d JOIN clean s ON abs(d.ra - s.ra) <= 0.003 AND abs(d.decl - s.decl) <= 0.003
    AND s.ra BETWEEN d.ra - 0.0031 AND d.ra + 0.0031
WHERE d.catalog_id BETWEEN 2 AND 5 AND s.catalog_id = 1
""")
"""Plain SQL for pair_features over a ``detections`` view."""
