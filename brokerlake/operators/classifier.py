"""Learn asset classes from rule-classified instrument names and predict the ones rules miss.

Training rows are instruments whose asset the word rules decide; the model predicts an asset for
instruments the rules leave unknown, with the model's probability as confidence, to suggest new
rules rather than to overwrite the rule-based dimension. Features are word tokens plus character
trigrams (so a compound such as 'Räntefond' shares features with 'fond'), hashed into a fixed
space, weighted by IDF, and fed to multinomial naive Bayes, which fits in one aggregation pass
however many instruments there are. Everything runs as Spark ML stages over the dimension rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 14


def _pipeline() -> Pipeline:
    words = RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    chars = RegexTokenizer(inputCol="_text", outputCol="_chars", pattern=".", gaps=False, toLowercase=True)
    trigrams = NGram(n=3, inputCol="_chars", outputCol="_trigrams")
    tf_words = HashingTF(inputCol="_words", outputCol="_tf_words", numFeatures=FEATURES)
    tf_chars = HashingTF(inputCol="_trigrams", outputCol="_tf_chars", numFeatures=FEATURES)
    assemble = VectorAssembler(inputCols=["_tf_words", "_tf_chars"], outputCol="_tf")
    idf = IDF(inputCol="_tf", outputCol="_features", minDocFreq=1)
    label = StringIndexer(inputCol="asset", outputCol="_label", handleInvalid="keep")
    nb = NaiveBayes(featuresCol="_features", labelCol="_label", modelType="multinomial", smoothing=0.1,
                    probabilityCol="_probability", predictionCol="_prediction")
    return Pipeline(stages=[words, chars, trigrams, tf_words, tf_chars, assemble, idf, label, nb])


def _prepare(dim: DataFrame) -> DataFrame:
    return dim.where(F.col("instrument_name").isNotNull()).withColumn("_text", F.col("instrument_name"))


def train_asset_model(labelled: DataFrame) -> PipelineModel:
    """Fit on dimension rows whose asset is known."""
    return _pipeline().fit(_prepare(labelled).where(F.col("asset").isNotNull()))


def predict_assets(model: PipelineModel, dim: DataFrame) -> DataFrame:
    """instrument_key, instrument_name, predicted_asset, confidence for each named row of `dim`."""
    labels = model.stages[-2].labels
    scored = model.transform(_prepare(dim).withColumn("asset", F.lit(None).cast("string")) if "asset" not in dim.columns
                             else _prepare(dim))
    to_label = IndexToString(inputCol="_prediction", outputCol="predicted_asset", labels=labels)
    return to_label.transform(scored).select(
        "instrument_key", "instrument_name", "predicted_asset",
        F.array_max(vector_to_array("_probability")).alias("confidence"),
    )


def instrument_asset_classifier(dim: DataFrame) -> DataFrame:
    """Predicted asset classes for the instruments whose asset the rules leave unknown.

    The dimension is materialized once, because fitting makes several passes over it.
    """
    rows = dim.select("instrument_key", "instrument_name", "asset").persist()
    model = train_asset_model(rows.where(F.col("asset").isNotNull()))
    return predict_assets(model, rows.where(F.col("asset").isNull()).drop("asset"))


def held_out_accuracy(dim: DataFrame, test_share: float = 0.2, seed: int = 7) -> float:
    """Share of held-out rule-labelled instruments whose predicted asset equals the rules' asset."""
    known = dim.where(F.col("asset").isNotNull() & F.col("instrument_name").isNotNull()).select(
        "instrument_key", "instrument_name", "asset"
    ).persist()
    train, test = known.randomSplit([1 - test_share, test_share], seed)
    model = train_asset_model(train)
    pred = predict_assets(model, test).join(test.select("instrument_key", "asset"), "instrument_key")
    row = pred.agg(F.avg((F.col("predicted_asset") == F.col("asset")).cast("double"))).first()
    return float(row[0] or 0.0)
