"""A learned detector of personal data in prompts, as a second opinion beside the pattern rules.

A prompt is described by its words and by their shapes, in which all letters and all digits look alike, each
alone and with the words after it.  The features are hashed, and a logistic regression learns from logged
prompts which of them go with blocked ones.  The rules themselves take no part.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.operators.gate import BLOCKED, CLEARED
from tollgate.session import fresh_dir

FEATURES = 1 << 18
WORDS_TOGETHER = {"words": 2, "shapes": 4}
THRESHOLD = 0.5


def _words(text: Column) -> Column:
    """Lower-case words, with marks inside them and every digit as 0."""
    alike = F.regexp_replace(F.lower(text), r"(?U)\d", "0")
    found = F.regexp_extract_all(alike, F.lit(r"(?U)[\w@.-]+"), F.lit(0))
    return F.transform(found, lambda word: F.btrim(word, F.lit(".-")))


def _shape(word: Column) -> Column:
    """A word with each run of letters as 'a', and of an address only what follows the '@'."""
    return F.regexp_replace(F.regexp_replace(word, r"(?U)^.*@", "@"), r"(?U)[^\W\d]+", "a")


def with_features(prompts: DataFrame, text_col: str) -> DataFrame:
    """Add ``features``, a sparse vector of what occurs in the text.  Null counts as empty."""
    described = prompts.withColumn("words", _words(F.coalesce(text_col, F.lit(""))))
    described = described.withColumn("shapes", F.transform("words", _shape))
    grams = []
    for column, most in WORDS_TOGETHER.items():
        for n in range(1, most + 1):
            grams.append(f"{column}_{n}")
            described = NGram(n=n, inputCol=column, outputCol=grams[-1]).transform(described)
    tagged = F.flatten(F.array(*[F.transform(F.array_distinct(g), lambda x: F.concat(F.lit(g + " "), x)) for g in grams]))
    hashed = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features")
    return hashed.transform(described.withColumn("grams", tagged)).drop("words", "shapes", "grams", *grams)


def fit(log: DataFrame, rounds: int = 50, penalty: float = 1e-4) -> PipelineModel:
    """Learn from the prompts and decisions of a log."""
    folder = fresh_dir(log.sparkSession, "detector")
    examples = log.where(F.col("action").isin(BLOCKED, CLEARED)).select(
        "original_input", (F.col("action") == BLOCKED).cast("double").alias("label"))
    with_features(examples, "original_input").select("features", "label").write.parquet(folder)
    learner = LogisticRegression(maxIter=rounds, regParam=penalty, standardization=False)
    return learner.fit(log.sparkSession.read.parquet(folder))


def score(prompts: DataFrame, model: PipelineModel, text_col: str = "message") -> DataFrame:
    """Add ``score``, from 0 to 1: how likely the text holds personal data.  Null text gives null."""
    scored = model.transform(with_features(prompts, text_col))
    likely = F.when(F.col(text_col).isNotNull(), F.element_at(vector_to_array("probability"), 2))
    return scored.select(*prompts.columns, likely.alias("score"))
