"""Brewery-type classifier: hashed tokens of the other listing fields, multinomial logistic regression.

Features are the name's last word, length and word count, the country, and
whether phone, website, second address line and coordinates are present. Training is distributed L-BFGS (gradients summed with a tree
aggregation over the rows); prediction is a map-only step.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


_FEATURES = 1 << 16


def _text(df: DataFrame) -> DataFrame:
    """Feature tokens from the fields that describe a listing (never its id or type).

    A few dense tokens generalize; the individual words of a name mostly do not,
    so only its last word (such as 'brewhouse' or 'ales') is kept.
    """
    name = F.coalesce(F.lower("name"), F.lit(""))

    def flag(label: str, col: str):
        return F.concat(F.lit(f" {label}_"), F.when(F.col(col).isNotNull(), "y").otherwise("n"))

    parts = [
        F.concat(F.lit("last_"), F.regexp_extract(name, r"(\w+)\W*$", 1)),
        F.concat(F.lit(" len_"), F.floor(F.length(name) / 5).cast("string")),
        F.concat(F.lit(" words_"), F.size(F.split(F.trim(name), r"\s+")).cast("string")),
        F.concat(F.lit(" country_"), F.regexp_replace(F.coalesce(F.lower("country"), F.lit("")), r"\s+", "_")),
        flag("phone", "phone"),
        flag("web", "website_url"),
        flag("a2", "address_2"),
        flag("geo", "latitude"),
    ]
    return df.withColumn("_text", F.concat(*parts))


def fit_type_model(train: DataFrame, label: str = "label") -> tuple[list[str], PipelineModel]:
    """Fit the classifier on rows with a known label; returns the label names and the model."""
    indexer = StringIndexer(inputCol=label, outputCol="_y", handleInvalid="skip").fit(train)
    stages = [
        RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=r"\s+", toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=_FEATURES),
        LogisticRegression(featuresCol="_tf", labelCol="_y", family="multinomial", regParam=0.01, maxIter=25),
    ]
    return list(indexer.labels), Pipeline(stages=stages).fit(_text(indexer.transform(train)))


def predict_types(fitted: tuple[list[str], PipelineModel], rows: DataFrame) -> DataFrame:
    """``(id, predicted_type, confidence)`` for each row."""
    labels, model = fitted
    scored = model.transform(_text(rows))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels)
    out = to_label.transform(scored)
    return out.select(
        "id",
        "predicted_type",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )
