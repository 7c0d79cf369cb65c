"""Document quality: a factorisation machine over hashed words and structure statistics.

A text becomes one sparse vector: its words, hashed into a fixed number of features and scaled to
unit length, and a few statistics of its structure.  The machine weighs each feature and, through
low-rank factors, each pair of features; the sum-of-squares identity scores all pairs in time
linear in the length of the vector.  Source, language and ids are never features.

A null text is an empty one, and gets a score like any other.
"""

from __future__ import annotations

from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_FEATURES = 4096
FACTORS = 4
TRAINING_DOCUMENTS = 20_000      # labelled documents that a model is fitted on, at most
KEEP_SCORE = 0.3


def _structure(text: Column, words: Column) -> dict[str, Column]:
    """Statistics of a text's form, each about between 0 and 1."""
    length = F.greatest(F.length(text), F.lit(1))
    count = F.greatest(F.size(words), F.lit(1))
    share = lambda pattern: 1 - F.length(F.regexp_replace(text, pattern, "")) / length
    return {
        "length": F.log10(length) / 5,
        "capitals": share(r"\p{Lu}+"),
        "digits": share(r"\d+"),
        "symbols": F.least(F.lit(1.0), 5 * share(r"[^\p{L}\p{N}\s]+")),
        "word_length": F.least(F.lit(1.0), length / count / 20),
        "distinct_words": F.size(F.array_distinct(words)) / count,
        "repeats": F.size(F.filter(F.zip_with(words, F.slice(words, F.lit(2), count),
                                              lambda word, following: word == following),
                                   lambda same: same)) / count,
    }


def features(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the vector ``features`` of each text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.withColumn("_words", F.split(F.lower(text), r"\s+"))
    structure = _structure(text, F.col("_words"))
    rows = rows.withColumns({f"_{name}": value for name, value in structure.items()})
    rows = HashingTF(inputCol="_words", outputCol="_counts", numFeatures=WORD_FEATURES).transform(rows)
    rows = Normalizer(inputCol="_counts", outputCol="_unit").transform(rows)
    rows = VectorAssembler(inputCols=[*(f"_{name}" for name in structure), "_unit"],
                           outputCol="features").transform(rows)
    return rows.select(*docs.columns, "features")


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
        most: int = TRAINING_DOCUMENTS, seed: int = 0) -> FMClassificationModel:
    """Fit on the documents that ``labels`` marks 0 or 1, or a sample of about ``most`` of them.

    The sample is drawn by a hash of the ids, so it is the same in every run.
    """
    marked = labels.where(F.col(label_col).isin(0, 1)).select(
        id_col, F.col(label_col).cast("double").alias("label"))
    share = most / max(marked.count(), most)
    draw = F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(1_000_000))
    sample = marked.where(draw < int(share * 1_000_000))
    # The sample holds about ``most`` rows of two numbers, so it can be broadcast at any scale.
    texts = docs.select(id_col, "text").join(F.broadcast(sample), id_col).select("text", "label")
    tasks = docs.sparkSession.sparkContext.defaultParallelism
    rows = features(texts).select("features", "label").repartition(tasks)
    return FMClassifier(factorSize=FACTORS, maxIter=60, stepSize=0.1, regParam=1e-4, tol=1e-5,
                        seed=seed).fit(rows)


def score(docs: DataFrame, model: FMClassificationModel, text_col: str = "text",
          score_col: str = "score") -> DataFrame:
    """Add ``score_col``, the probability that a text is good; a column of that name is replaced."""
    # As one struct, the columns of ``docs`` can't clash with those of the model.
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    found = vector_to_array("probability")[1]
    return (model.transform(features(rows))
            .select(F.col("row").withField(f"`{score_col}`", found).alias("row")).select("row.*"))
