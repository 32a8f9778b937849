"""Assigning departments to conversations that have none, by what is said in them."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.text import norm_key
from chatlens.operators.turns import turn_arrays

FEATURES = 1 << 16
#: One conversation in this many is held out to measure a model.
HELD_OUT = 5


def spoken_words(transcripts: DataFrame) -> DataFrame:
    """``(id, department, words)`` of conversations with turns; a missing or blank department is NULL."""
    key = norm_key("department")
    words = F.regexp_extract_all(F.lower(F.array_join("_texts", " ")), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return turn_arrays(transcripts).where(F.size("_texts") > 0).select("id", F.when(key != "", key).alias("department"), words.alias("words"))


def fit_departments(labelled: DataFrame) -> PipelineModel:
    """Multinomial naive Bayes over hashed word counts: one pass, whatever the number of conversations."""
    names = StringIndexer(inputCol="department", outputCol="label", stringOrderType="alphabetAsc").fit(labelled)
    counts = HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES)
    bayes = NaiveBayes().fit(counts.transform(names.transform(labelled)))
    return PipelineModel([counts, bayes, IndexToString(inputCol="prediction", outputCol="predicted", labels=names.labels)])


def predict_departments(model: PipelineModel, words: DataFrame) -> DataFrame:
    """``(id, department, probability)`` by the model."""
    return model.transform(words).select("id", F.col("predicted").alias("department"),
                                         F.array_max(vector_to_array("probability")).alias("probability"))


def held_out_accuracy(labelled: DataFrame) -> DataFrame:
    """``(n, accuracy)`` on every fifth conversation, by a hash of its id, of a model learned from the others."""
    aside = F.pmod(F.xxhash64("id"), F.lit(HELD_OUT)) == 0
    train = labelled.where(~aside)
    if train.isEmpty():
        return labelled.sparkSession.createDataFrame([(0, None)], "n bigint, accuracy double")
    found = predict_departments(fit_departments(train), labelled.where(aside)).withColumnRenamed("department", "found")
    return found.join(labelled.select("id", "department"), "id").agg(
        F.count("*").alias("n"), F.avg((F.col("found") == F.col("department")).cast("double")).alias("accuracy"))
