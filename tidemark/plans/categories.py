"""Name the category of a listing from its text and attributes."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import nonempty
from tidemark.plans.models import split_column
from tidemark.session import run_dir
from tidemark.sources.tables import read_table

TEXT_COLUMNS = ("title", "description", "seller_name")
NAMED_COLUMNS = ("location", "domain", "currency", "crawl_source")
FEATURE_SLOTS = 1 << 15
ITERATIONS = 20


def _named(column: str, terms: Column) -> Column:
    return F.transform(terms, lambda term: F.concat(F.lit(f"{column}: "), term))


def category_terms(texts: tuple[str, ...] = TEXT_COLUMNS, named: tuple[str, ...] = NAMED_COLUMNS) -> Column:
    """Terms that describe a listing: the words of its texts and their pairs, named attributes, and the size of its price.

    Terms carry the name of their column, so that equal words of two columns
    stay apart.  Missing values give no terms.
    """
    parts = []
    for column in texts:
        words = F.filter(F.split(F.lower(F.coalesce(F.col(column), F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
        rest = F.greatest(F.size(words) - 1, F.lit(0))
        pairs = F.zip_with(F.slice(words, 1, rest), F.slice(words, 2, rest), lambda a, b: F.concat(a, F.lit(" "), b))
        parts.append(_named(column, F.concat(words, pairs)))
    attributes = [F.concat(F.lit(f"{c}: "), nonempty(c)) for c in named]
    price = F.when(F.col("price_original") > 0, F.floor(2 * F.log10("price_original")).cast("string"))
    attributes += [F.concat(F.lit("price: "), F.col("currency"), F.lit(" "), price), F.concat(F.lit("images: "), F.col("image_count").cast("string"))]
    return F.concat(*parts, F.filter(F.array(*attributes), lambda a: a.isNotNull()))


def fit_category_model(rows: DataFrame) -> PipelineModel:
    """Multinomial regression on the hashed, weighted ``terms`` of the ``rows`` that have a category."""
    known = rows.filter(F.col("category").isNotNull())
    label = StringIndexer(inputCol="category", outputCol="label", stringOrderType="alphabetAsc").fit(known)
    counts = HashingTF(inputCol="terms", outputCol="counts", numFeatures=FEATURE_SLOTS, binary=True)
    model = LogisticRegression(featuresCol="weighted", labelCol="label", family="multinomial", regParam=0.001, maxIter=ITERATIONS)
    name = IndexToString(inputCol="prediction", outputCol="predicted", labels=label.labels)
    fitted = Pipeline(stages=[counts, IDF(inputCol="counts", outputCol="weighted"), model]).fit(label.transform(known))
    return PipelineModel(stages=[*fitted.stages, name])


def category_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Categories predicted for the test listings by a model of the train listings.

    The fitted pipeline is written to the shared folder and read back for the
    prediction.
    """
    folder = f"{run_dir(spark, 'category_prediction')}/model"
    # Written once, as fitting reads the terms several times.
    rows = (read_table(spark, root, "listing_records")
            .select("guid", F.col("timestamp").cast("timestamp").alias("timestamp"), "category", split_column().alias("split"), category_terms().alias("terms"))
            .checkpoint())
    fit_category_model(rows.filter("split = 'train'")).write().save(folder)
    return PipelineModel.load(folder).transform(rows.filter("split = 'test'")).select("guid", "timestamp", "category", "predicted")
