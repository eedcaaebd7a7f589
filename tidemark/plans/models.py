"""Model-ready feature table, train/test split, baselines and a boosted model.

The feature table has one row per older listing observation and 46 columns:
identifiers, prices and tiers, market-position ratios, categorical codes,
popularity weights, content sizes and calendar / freshness features.  The
split is a hash of the listing id, so it is seeded, reproducible and
independent of row order and partitioning, and all rows of a listing land
on the same side.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import dates as D
from tidemark.functions import keys as K
from tidemark.functions import price as P
from tidemark.functions import text as X
from tidemark.operators import features as FE
from tidemark.operators.profile import one_row, value_counts
from tidemark.operators.quantiles import exact_quantiles
from tidemark.plans.records import canonical_listings
from tidemark.session import run_dir
from tidemark.sources.sinks import export_table, write_document, write_json_lines, write_lines
from tidemark.sources.tables import read_table, zoned_timestamps

TRAIN_SHARE = 80
GBT_PARAMS = {"maxIter": 100, "maxDepth": 6, "stepSize": 0.1, "lossType": "squared", "seed": 42}
TOP_FEATURES = 10
SAMPLE_ROWS = 100

FEATURE_COLUMNS = [
    "guid", "listing_id", "url", "title", "price_original", "currency", "price_kes", "price_tier",
    "price_tier_encoded", "price_delta", "relative_price_ratio", "category", "category_encoded",
    "category_popularity", "subcategory", "subcategory_encoded", "location", "location_type",
    "location_type_encoded", "domain", "domain_encoded", "domain_popularity", "description", "seller_name",
    "image_count", "has_images", "image_rich", "title_length", "title_word_count", "has_description",
    "description_length", "timestamp", "crawl_source", "crawl_source_encoded", "first_seen", "days_listed",
    "days_since_posting", "freshness_score", "is_weekend", "hour_of_day", "day_of_week", "month", "quarter",
    "season", "season_encoded", "currency_encoded",
]

ROLES = {
    "identifier": ["guid", "listing_id", "url"],
    "target": ["price_kes", "price_tier_encoded", "relative_price_ratio"],
    "temporal": ["timestamp", "first_seen", "days_listed", "days_since_posting", "freshness_score", "is_weekend",
                 "hour_of_day", "day_of_week", "month", "quarter", "season_encoded"],
    "text": ["title", "description", "seller_name", "location"],
}


def split_column(guid: str = "guid"):
    """'train' for 80 of 100 hash buckets of the listing id, else 'test'."""
    return F.when(K.sha1_mod(guid, 100) < TRAIN_SHARE, F.lit("train")).otherwise(F.lit("test"))


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded, order-free 80/20 split of observations by listing id hash."""
    lr = read_table(spark, root, "listing_records")
    return zoned_timestamps(lr.select("guid", "timestamp", split_column().alias("split")))


TRAIN_TEST_SPLIT_SQL = """
SELECT guid, timestamp, CASE WHEN ('0x' || substr(sha1(guid), 1, 8))::BIGINT % 100 < 80 THEN 'train' ELSE 'test' END AS split
FROM listing_records
"""


def _priced_split(spark: SparkSession, root: str) -> DataFrame:
    rows = FE.base_price(read_table(spark, root, "listing_records"), read_table(spark, root, "fx_rates"))
    return rows.filter(F.col("base").isNotNull()).withColumn("split", split_column())


def rmse_baseline(spark: SparkSession, root: str) -> DataFrame:
    """RMSE on the test split of predicting the base price by the train mean
    of the category (global train mean for unseen categories)."""
    rows = _priced_split(spark, root)
    train, test = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")
    cat_mean = train.groupBy("category").agg(F.avg("base").alias("_cm"))
    pred = (test.join(cat_mean, "category", "left")
                .withColumn("_gm", train.select(F.avg("base")).scalar())
                .withColumn("_p", F.coalesce("_cm", "_gm")))
    return pred.agg(F.count(F.lit(1)).alias("n_test"),
                    F.sqrt(F.avg(F.pow(F.col("base") - F.col("_p"), 2))).alias("rmse"))


RMSE_BASELINE_SQL = """
WITH b AS (SELECT l.category, coalesce(l.price_kes, l.price_original * coalesce(f.rate, 1.0)) AS base,
                  CASE WHEN ('0x' || substr(sha1(l.guid), 1, 8))::BIGINT % 100 < 80 THEN 'train' ELSE 'test' END AS split
           FROM listing_records l LEFT JOIN fx_rates f ON f.currency = l.currency),
v AS (SELECT * FROM b WHERE base IS NOT NULL),
cm AS (SELECT category, avg(base) AS m FROM v WHERE split = 'train' GROUP BY category)
SELECT count(*) AS n_test,
       sqrt(avg(power(v.base - coalesce(cm.m, (SELECT avg(base) FROM v WHERE split = 'train')), 2))) AS rmse
FROM v LEFT JOIN cm ON cm.category = v.category WHERE v.split = 'test'
"""


# ---------------------------------------------------------------------------

def feature_frame(lr: DataFrame, fx: DataFrame, weights: DataFrame) -> DataFrame:
    """The 46-column feature table of older listing observations."""
    rows = FE.base_price(lr, fx, "base")
    rows = rows.withColumn("price_kes", F.col("base")).drop("base")
    rows = rows.withColumn("price_tier", P.price_tier("price_kes"))
    # Per-listing history: first sighting and price change (one join).
    hist = canonical_listings(lr).select("guid", F.col("price_change").alias("price_delta"))
    first = lr.filter(F.col("timestamp").isNotNull()).groupBy("guid").agg(F.min("timestamp").alias("first_seen"))
    rows = rows.join(hist, "guid", "left").join(first, "guid", "left")
    # Market position: ratio to the exact category median of the base price.
    med = exact_quantiles(rows, ["category"], "price_kes", {"median": 0.5}).select("category", F.col("median").alias("_med"))
    rows = rows.join(med, "category", "left").withColumn(
        "relative_price_ratio",
        F.when(F.col("price_kes").isNotNull() & F.col("_med").isNotNull() & (F.col("_med") != 0),
               P.round_half_up(F.col("price_kes") / F.col("_med"), 2)).otherwise(F.lit(1.0))).drop("_med")
    rows = FE.popularity(rows, weights)
    masked, _ = X.mask_contacts("description")
    # Sizes are those of the texts as given, before contacts are masked.
    rows = (rows.withColumn("location_type", FE.location_type("location"))
                .select("*", *FE.content_columns(), *FE.calendar_columns())
                .withColumn("description", masked))
    rows = FE.days_since(rows)
    rows = rows.withColumn("days_listed", D.whole_days(F.col("first_seen"), F.col("timestamp")))
    # Cut the lineage before the code-table joins read the rows again.
    rows = rows.checkpoint(eager=True)
    rows = FE.encode_many(rows, ["price_tier", "category", "subcategory", "location_type", "domain",
                                 "crawl_source", "season", "currency"])
    return rows.select(*FEATURE_COLUMNS)


def feature_table_frame(spark: SparkSession, root: str) -> DataFrame:
    return feature_frame(read_table(spark, root, "listing_records"), read_table(spark, root, "fx_rates"),
                         read_table(spark, root, "popularity_weights"))


def statistics_lines(ft: DataFrame) -> DataFrame:
    """Long-form statistics report (section, name, value) of a feature table."""
    def vc(col: str) -> DataFrame:
        v = value_counts(ft, col)
        return v.select(F.lit(f"distribution:{col}").alias("section"),
                        F.coalesce(F.col(col).cast("string"), F.lit("NULL")).alias("name"),
                        F.format_string("%d (%.2f%%)", F.col("n"), F.col("pct")).alias("value"))
    counts = ft.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("guid").alias("listings"),
                    F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    counts_l = counts.select(F.explode(F.array(
        *[F.struct(F.lit("counts").alias("section"), F.lit(c).alias("name"), F.col(c).cast("string").alias("value"))
          for c in counts.columns])).alias("r")).select("r.*")
    price = ft.filter(F.col("price_kes").isNotNull())
    pstats = price.agg(F.avg("price_kes").alias("mean"), F.stddev_samp("price_kes").alias("std"),
                       F.min("price_kes").alias("min"), F.max("price_kes").alias("max"))
    pmed = exact_quantiles(price, [], "price_kes", {"median": 0.5})
    pall = one_row([pstats, pmed.select("median")], ["mean", "median", "std", "min", "max"])
    price_l = pall.select(F.explode(F.array(
        *[F.struct(F.lit("price_kes").alias("section"), F.lit(c).alias("name"),
                   F.format_string("%.2f", F.col(c)).alias("value")) for c in pall.columns])).alias("r")).select("r.*")
    temporal = ft.agg(*[F.avg(c).alias(c) for c in ("days_listed", "days_since_posting", "freshness_score",
                                                    "is_weekend")])
    temporal_l = temporal.select(F.explode(F.array(
        *[F.struct(F.lit("temporal_means").alias("section"), F.lit(c).alias("name"),
                   F.format_string("%.4f", F.col(c)).alias("value")) for c in temporal.columns])).alias("r")) \
        .select("r.*")
    parts = [counts_l, price_l, temporal_l] + [vc(c) for c in ("category", "domain", "price_tier", "location_type",
                                                               "season")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def v1_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Build the 46-column feature table and export it (Parquet, CSV), with a
    metadata document and a statistics report beside it."""
    out = run_dir(spark, "feature_table")
    ft = feature_table_frame(spark, root)
    export_table(ft, f"{out}/table")
    table = spark.read.parquet(f"{out}/table/parquet")
    meta = table.agg(F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("first_ts"),
                     F.max("timestamp").alias("last_ts")).first().asDict()
    meta.update({"columns": table.columns, "dtypes": dict(table.dtypes),
                 "roles": {r: cols for r, cols in ROLES.items()}})
    write_document(spark, meta, f"{out}/metadata")
    report = statistics_lines(table)
    write_lines(report.select(F.concat_ws("\t", "section", "name", "value")), f"{out}/report")
    return zoned_timestamps(table)


def statistics_report(spark: SparkSession, root: str) -> DataFrame:
    """Human-readable statistics of the feature table, written as text lines."""
    out = run_dir(spark, "statistics_report")
    report = statistics_lines(feature_table_frame(spark, root))
    write_lines(report.select(F.concat_ws("\t", "section", "name", "value")), f"{out}/report")
    return spark.read.option("sep", "\t").schema("section string, name string, value string").csv(f"{out}/report")


def column_role(name: str, dtype: str) -> str:
    """identifier, target, temporal or text by name; else encoded for codes,
    numeric for numbers, and text for the remaining (label) strings."""
    for role, cols in ROLES.items():
        if name in cols:
            return role
    if name.endswith("_encoded"):
        return "encoded"
    if dtype in ("int", "bigint", "double", "float"):
        return "numeric"
    return "text"


def feature_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Role, type and filled count of every feature table column."""
    ft = feature_table_frame(spark, root)
    filled = ft.agg(*[F.count(c).alias(c) for c in ft.columns])
    long = filled.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("n_filled"))
                                             for c in ft.columns])).alias("r")).select("r.*")
    roles = spark.createDataFrame([(c, t, column_role(c, t), i) for i, (c, t) in enumerate(ft.dtypes)],
                                  "column string, dtype string, role string, position int")
    return roles.join(long, "column").select("position", "column", "dtype", "role", "n_filled")


# Model inputs: the numeric and encoded columns of the calendar, content,
# popularity, freshness and label-code features.
MODEL_FEATURES = [
    "is_weekend", "hour_of_day", "day_of_week", "month", "quarter", "epoch",
    "has_images", "image_rich", "title_length", "title_word_count", "has_description", "description_length",
    "domain_popularity", "category_popularity", "days_since_posting", "freshness_score",
    "category_encoded", "subcategory_encoded", "domain_encoded", "currency_encoded", "crawl_source_encoded",
]
# Candidate minimum leaf sizes in rows, whatever the size of the table; the one with
# the lowest error on held-out listings of the train split is used for the final fit.
LEAF_SIZES = (8, 30, 80)
VALIDATION_BUCKETS = 16


def model_features(ft: DataFrame) -> list[str]:
    return [c for c in MODEL_FEATURES if c in ft.columns]


def _rmse(pred: DataFrame) -> float:
    return pred.agg(F.sqrt(F.avg(F.pow(F.col("label") - F.col("prediction"), 2)))).first()[0]


def _gbt(feats: list[str], min_leaf: int) -> Pipeline:
    return Pipeline(stages=[VectorAssembler(inputCols=feats, outputCol="features"),
                            GBTRegressor(featuresCol="features", labelCol="label",
                                         minInstancesPerNode=max(1, min_leaf), **GBT_PARAMS)])


def choose_min_leaf(train: DataFrame, feats: list[str]) -> int:
    """Minimum leaf size chosen on listings held out of the train split.

    The hold-out is a second hash of the listing id, so every row of a listing
    is on one side and a tree cannot score by memorising a listing's price.
    """
    fold = K.sha1_mod(F.concat(F.lit("validation:"), F.col("guid")), 100) < VALIDATION_BUCKETS
    fit, held = train.filter(~fold), train.filter(fold)
    if fit.isEmpty() or held.isEmpty():
        return 1
    return min(LEAF_SIZES, key=lambda leaf: _rmse(_gbt(feats, leaf).fit(fit).transform(held)))


def gbt_price_model(spark: SparkSession, root: str) -> DataFrame:
    """Gradient-boosted regression of the base price; top feature importances.

    Squared error, 100 rounds, depth 6, step 0.1; NULL features are 0.  The
    fitted pipeline and the importance table are written to the shared
    folder.  Test error is the RMSE over the test split.
    """
    out = run_dir(spark, "gbt_price_model")
    ft = (feature_table_frame(spark, root).filter(F.col("price_kes").isNotNull())
          .withColumn("epoch", D.epoch_seconds("timestamp")))
    feats = model_features(ft)
    data = (ft.select("guid", F.col("price_kes").alias("label"), *[F.col(c).cast("double").alias(c) for c in feats])
              .fillna(0.0, subset=feats).withColumn("split", split_column()))
    data = data.checkpoint(eager=True)
    train, test = data.filter(F.col("split") == "train"), data.filter(F.col("split") == "test")
    model = _gbt(feats, choose_min_leaf(train, feats)).fit(train)
    model.write().overwrite().save(f"{out}/model")
    rmse = _rmse(model.transform(test))
    imp = model.stages[-1].featureImportances.toArray().tolist()
    table = spark.createDataFrame(list(zip(feats, [float(x) for x in imp])), "feature string, importance double")
    # The importance table has one row per feature (a schema-sized frame).
    top = (table.withColumn("rank", F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature"))))
                .filter(F.col("rank") <= TOP_FEATURES)
                .withColumn("test_rmse", F.lit(rmse).cast("double")))
    top = top.select("feature", "importance", F.col("rank").cast("int"), "test_rmse")
    top.coalesce(1).write.mode("overwrite").parquet(f"{out}/importance")
    return spark.read.parquet(f"{out}/importance")


def export_sample(spark: SparkSession, root: str) -> DataFrame:
    """The first 100 canonical listings by id, written as JSON lines."""
    out = run_dir(spark, "export_sample")
    canon = canonical_listings(read_table(spark, root, "listing_records"))
    sample = canon.select("guid", "title", "price_original", "currency", "timestamp").orderBy("guid").limit(SAMPLE_ROWS)
    write_json_lines(sample, f"{out}/sample")
    return zoned_timestamps(spark.read.schema(sample.schema).json(f"{out}/sample"))


EXPORT_SAMPLE_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY guid ORDER BY timestamp DESC NULLS LAST,
                                   price_original DESC NULLS LAST, url DESC, title DESC) AS rn
           FROM listing_records WHERE guid IS NOT NULL)
SELECT guid, title, price_original, currency, timestamp FROM r WHERE rn = 1 ORDER BY guid LIMIT 100
"""
