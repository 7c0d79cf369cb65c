"""Toxicity by category: a chain of linear classifiers.

Categories are predicted one after another.  Each is a logistic regression over the telling words
that a text contains and the probabilities of the categories before it, so later categories learn
from earlier ones.  For training, those probabilities come from models that haven't seen the
document (out-of-fold), as they will for new texts.  Only whether a word occurs counts, so one word
tells as much in a long text as in a short one.

The first categories are two kinds of toxic documents, found in each language by which of its telling
words occur together; the last is toxicity as a whole.

Spark counts and selects the words; the models are small enough to be fitted in memory.  A null text
is an empty one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOCABULARY = 256
FOLDS = 3
TRAINING_DOCUMENTS = 20_000      # labelled documents that a chain is fitted on, about
PENALTY = 0.05
STEM_LETTERS = (5, 7)
MOST_STARS = 4
KINDS = ("kind_1", "kind_2")
LEAST_SHARE = 0.1                # of the toxic documents of a language that hold a telling word

_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class ToxicityChain:
    """Weights of one model per category: intercept, words, then the categories before it."""

    vocabulary: list[str]
    weights: dict[str, np.ndarray]

    def predict(self, present: np.ndarray) -> np.ndarray:
        """Probabilities (rows, categories) for a 0/1 matrix of the words that texts contain."""
        inputs = np.column_stack([np.ones(len(present)), present])
        for weights in self.weights.values():
            inputs = np.column_stack([inputs, _sigmoid(inputs @ weights)])
        return inputs[:, 1 + len(self.vocabulary):]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _regress(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression with a squared penalty, by Newton's method."""
    weights = np.zeros(inputs.shape[1])
    penalty = np.full(inputs.shape[1], PENALTY)
    for _ in range(25):
        p = _sigmoid(inputs @ weights)
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + np.diag(penalty)
        step = np.linalg.solve(curve, inputs.T @ (labels - p) - penalty * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_chain(vocabulary: list[str], present: np.ndarray, labels: dict[str, np.ndarray],
              seed: int = 0) -> ToxicityChain:
    """Fit the categories in the order of ``labels``, each on out-of-fold predictions of the
    categories before it."""
    inputs = np.column_stack([np.ones(len(present)), present])
    fold = np.random.Generator(np.random.PCG64(seed)).integers(0, FOLDS, len(present))
    weights = {}
    for category, label in labels.items():
        weights[category] = _regress(inputs, label)
        unseen = np.zeros(len(present))
        for k in range(FOLDS):
            unseen[fold == k] = _sigmoid(inputs[fold == k]
                                         @ _regress(inputs[fold != k], label[fold != k]))
        inputs = np.column_stack([inputs, unseen])
    return ToxicityChain(vocabulary, weights)


def tokens(text: str | None) -> set[str]:
    """The lower-case words of a text, and the stems they start with.

    Insults are often inflected or compounded, so it tells how many different words share a stem:
    a stem has a star for each of them, up to four, and also occurs with fewer stars.
    """
    words = set(_WORD.findall((text or "").lower()))
    stems = Counter(word[:n] for n in STEM_LETTERS for word in words if len(word) > n)
    return words.union(*([stem + "*" * k for stem, many in stems.items() if many >= k]
                         for k in range(1, MOST_STARS + 1)))


def _matrix(rows: Sequence[Iterable[str]], vocabulary: list[str]) -> np.ndarray:
    at = {token: i for i, token in enumerate(vocabulary)}
    found = np.zeros((len(rows), len(vocabulary)))
    for i, present in enumerate(rows):
        found[i, [at[token] for token in present]] = 1
    return found


def toxic_kinds(present: np.ndarray, toxic: np.ndarray, languages: np.ndarray) -> np.ndarray:
    """Which of the KINDS each document belongs to, as a 0/1 matrix; only toxic ones belong to any.

    The telling words of a language are split in two groups that occur together more than with each
    other.  A toxic document belongs to the group of which it holds the larger share, and to the other
    one too if it holds at least half as much of that.  The kind with more documents comes first.
    """
    kinds = np.zeros((len(present), len(KINDS)))
    for language in np.unique(languages[toxic == 1]):
        bad, good = (present[(languages == language) & (toxic == mark)] for mark in (1, 0))
        # Telling words are at least twice as common in toxic documents as in others.
        least = np.maximum(2 * good.sum(0) / max(len(good), 1), LEAST_SHARE)
        words = bad[:, bad.mean(0) >= least]
        held = np.ones((len(bad), len(KINDS)))
        if words.shape[1] > 1:
            # Without the means of words and documents, what is left is which words go together.
            rest = words - words.mean(0)
            rest -= rest.mean(1, keepdims=True)
            first = np.linalg.svd(rest, full_matrices=False)[2][0] > 0
            if 0 < first.sum() < len(first):
                shares = np.column_stack([words[:, first].mean(1), words[:, ~first].mean(1)])
                held = shares >= shares.max(1, keepdims=True) / 2
        kinds[(languages == language) & (toxic == 1)] = held[:, np.argsort(-held.sum(0), kind="stable")]
    return kinds


def _tokenizer():
    return F.arrow_udf(lambda texts: pa.array([list(tokens(text.as_py())) for text in texts],
                                              pa.list_(pa.string())), "array<string>")


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic",
        most: int = TRAINING_DOCUMENTS, seed: int = 0, lang_col: str = "lang") -> ToxicityChain:
    """Fit the KINDS of toxic documents and then toxicity as a whole, named ``toxic``.

    ``labels`` marks documents 0 or 1.  Of more than ``most`` marked documents a sample of about
    that many is used, drawn by a hash of their ids.
    """
    marked = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).alias("toxic"))
    share = most / max(marked.count(), most)
    sample = marked.where(F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(1_000_000))
                          < int(share * 1_000_000))
    # The sample has about ``most`` rows of two numbers, so it can be broadcast at any scale.
    rows = (docs.select(id_col, "text", F.coalesce(lang_col, F.lit("")).alias("language"))
                .join(F.broadcast(sample), id_col)
                .select(id_col, "toxic", "language", _tokenizer()("text").alias("tokens")))
    toxic = F.col("toxic")
    counts = (rows.select("toxic", F.explode("tokens").alias("token"))
              .groupBy("token").agg(F.sum(toxic).alias("bad"), F.sum(1 - toxic).alias("good")))
    bad = max(sample.where("toxic = 1").count(), 1)
    good = max(sample.where("toxic = 0").count(), 1)
    telling = F.abs(F.col("bad") / bad - F.col("good") / good)
    vocabulary = [r.token for r in counts.orderBy(telling.desc(), "token").limit(VOCABULARY).collect()]
    data = rows.select(id_col, "toxic", "language", F.array_intersect("tokens", F.lit(vocabulary)).alias("present")
                       ).toPandas().sort_values(id_col)
    is_toxic = data["toxic"].to_numpy(float)
    present = _matrix(data["present"], vocabulary)
    kinds = dict(zip(KINDS, toxic_kinds(present, is_toxic, data["language"].to_numpy(str)).T))
    return fit_chain(vocabulary, present, kinds | {"toxic": is_toxic}, seed)


def score(docs: DataFrame, chain: ToxicityChain, text_col: str = "text") -> DataFrame:
    """Add ``toxicity``, a struct with the probability of each category."""
    names = list(chain.weights)
    vocabulary = frozenset(chain.vocabulary)

    @F.arrow_udf(", ".join(f"{name} double" for name in names))
    def predict(texts: pa.Array) -> pa.Array:
        present = [tokens(text.as_py()) & vocabulary for text in texts]
        found = chain.predict(_matrix(present, chain.vocabulary))
        return pa.StructArray.from_arrays([pa.array(column) for column in found.T], names)

    return docs.withColumn("toxicity", predict(F.col(text_col)))
