"""Classify documents with a chain of linear models, one per category.

Each model sees the words of a text and the probabilities of the categories
before it.  In training, those probabilities come from models that did not see
the document (out of fold), so that later models learn how far to trust them.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.common import table
from .common import WORD_BYTES, per_batch, stage

# Categories in chain order, and the condition on a row of labels that makes it an example.
CATEGORIES = {"low_quality": "quality = 0", "toxic": "toxic = 1"}
# Labelled documents to learn from at most: those with the smallest hashes.
MAX_EXAMPLES = 10_000
FEATURES = 2000
FOLDS = 3
STEPS = 300
RATE = 0.5
# Prices of a word's weight to choose from.  They do not grow with the examples, so that words which tell only
# in a small part of them, such as those of one language, can earn a weight.
PRICES = (1.0, 5.0, 25.0)


def text_words(text: str | None) -> set[bytes]:
    return set(WORD_BYTES.findall((text or "").encode().lower()))


class Examples:
    """Documents as sets of word numbers, in one flat array."""

    def __init__(self):
        self.numbers: dict[bytes, int] = {}
        self.docs: list[np.ndarray] = []

    def add(self, text: str | None) -> None:
        self.docs.append(np.array([self.numbers.setdefault(w, len(self.numbers)) for w in text_words(text)], np.int64))

    def without_copies(self, targets: np.ndarray) -> np.ndarray:
        """The first row of each set of words with the same targets."""
        first: dict[tuple[bytes, bytes], int] = {}
        for i, (doc, labels) in enumerate(zip(self.docs, targets)):
            first.setdefault((np.sort(doc).tobytes(), labels.tobytes()), i)
        return np.array(list(first.values()), np.int64)

    def fit(self, rows: np.ndarray, extra: np.ndarray, target: np.ndarray,
            word_price: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Chosen words, their weights, weights of ``extra``, and bias, by penalised logistic regression.

        The words are those whose share of the examples differs most, in
        standard errors, between the two sides.
        """
        size = len(self.numbers) or 1
        flat = np.concatenate([self.docs[i] for i in rows] or [np.zeros(0, np.int64)])
        owner = np.repeat(np.arange(len(rows)), [len(self.docs[i]) for i in rows])
        yes = target[owner] > 0
        n1, n0 = max(target.sum(), 1), max((1 - target).sum(), 1)
        with_word, positive = np.bincount(flat, minlength=size), np.bincount(flat[yes], minlength=size)
        share = (with_word + 1) / (len(rows) + 2)
        apart = (positive / n1 - (with_word - positive) / n0) / np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0))
        apart[with_word < 3] = 0
        chosen = np.sort(np.argsort(-np.abs(apart), kind="stable")[:FEATURES])
        place = np.full(size, -1)
        place[chosen] = np.arange(len(chosen))
        keep = place[flat] >= 0
        word, owner = place[flat][keep], owner[keep]

        rate = min(max(target.mean() if len(target) else 0.0, 1e-6), 1 - 1e-6)
        weights, beside, bias = np.zeros(len(chosen)), np.zeros(extra.shape[1]), float(np.log(rate / (1 - rate)))
        # First find the few words that matter, at a price per weight.  Then fit the weights of those few freely.
        used = np.ones(len(chosen))
        for price in (word_price, 0.0) if len(rows) else ():
            state = [np.full_like(weights, 1e-8), np.full_like(beside, 1e-8), 1e-8]
            for _ in range(STEPS):
                error = sigmoid(np.bincount(owner, weights[word], len(rows)) + extra @ beside + bias) - target
                slopes = [used * (np.bincount(word, error[owner], len(chosen)) + 0.1 * weights),
                          extra.T @ error + 0.1 * beside, error.sum()]
                state = [s + g * g for s, g in zip(state, slopes)]
                weights, beside, bias = (
                    p - RATE * g / np.sqrt(s) for p, g, s in zip((weights, beside, bias), slopes, state))
                weights = np.sign(weights) * np.maximum(np.abs(weights) - RATE * price / np.sqrt(state[0]), 0)
            used = (weights != 0).astype(float)
        return chosen, weights, beside, float(bias)

    def predict(self, model: tuple, rows: np.ndarray, extra: np.ndarray) -> np.ndarray:
        chosen, weights, beside, bias = model
        full = np.zeros(len(self.numbers) or 1)
        full[chosen] = weights[: len(chosen)]
        return sigmoid(np.array([full[self.docs[i]].sum() for i in rows]) + extra @ beside + bias)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def log_loss(target: np.ndarray, found: np.ndarray) -> float:
    return -float(np.log(np.clip(np.where(target > 0, found, 1 - found), 1e-6, 1)).sum())


def train_chain(examples: Examples, targets: np.ndarray) -> list[dict]:
    """One model per column of ``targets``: weights by word, weights of earlier categories, and bias.

    Copies of one text count once.  The price of a weight is the one that
    predicts unseen documents best.
    """
    every = examples.without_copies(targets)
    n = len(every)
    fold, earlier, models = np.arange(n) % FOLDS, np.zeros((n, 0)), []
    words = list(examples.numbers)
    for target in targets[every].T:
        trials = []
        for price in PRICES:
            unseen = np.zeros(n)
            for k in range(FOLDS):
                inside, outside = fold != k, fold == k
                part = examples.fit(every[inside], earlier[inside], target[inside], price)
                unseen[outside] = examples.predict(part, every[outside], earlier[outside])
            trials.append((log_loss(target, unseen), price, unseen))
        _, price, unseen = min(trials, key=lambda t: t[:2])
        chosen, weights, beside, bias = examples.fit(every, earlier, target, price)
        models.append({"words": {words[i].decode(): w for i, w in zip(chosen.tolist(), weights.tolist()) if words and w},
                       "earlier": beside.tolist(), "bias": bias})
        earlier = np.column_stack([earlier, unseen])
    return models


def learn(examples: DataFrame, categories: list[str]) -> list[dict]:
    """Train the chain in one task on a bounded set of labelled texts (``text`` and a 0/1 column per category)."""

    def run(batches):
        seen, targets = Examples(), []
        for batch in batches:
            for text in batch.column(0):
                seen.add(text.as_py())
            targets.append(np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]]))
        known = np.concatenate(targets).astype(np.float64) if targets else np.zeros((0, len(categories)))
        yield pa.RecordBatch.from_pydict({"model": [json.dumps(train_chain(seen, known))]})

    trained = examples.select("text", *categories).coalesce(1).mapInArrow(run, "model string").first()
    # Without examples there may be no task at all.
    return json.loads(trained["model"]) if trained else train_chain(Examples(), np.zeros((0, len(categories))))


def classifier(models: list[dict]):
    weights = [{w.encode(): x for w, x in m["words"].items()} for m in models]

    def classify(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns: list[np.ndarray] = [np.zeros(len(batch)) for _ in models]
        for row, text in enumerate(batch.column(1)):
            words = text_words(text.as_py())
            for column, known in zip(columns, weights):
                column[row] = sum(known[w] for w in words & known.keys())
        for i, model in enumerate(models):
            columns[i] = sigmoid(columns[i] + sum(b * c for b, c in zip(model["earlier"], columns)) + model["bias"])
        return pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["doc_id", *(f"p{i}" for i in range(len(models)))])

    return classify


def classify(docs: DataFrame, labels: DataFrame, categories: dict[str, str] = CATEGORIES,
             max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """Probability of each category for each row of ``docs``.

    ``labels`` has ``doc_id`` and the columns that ``categories`` name; a
    condition that is null there counts as false.  Null texts are empty.
    Without labels, all probabilities are near 0.
    """
    chosen = labels.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples).select(
        "doc_id", *(F.coalesce(F.expr(c), F.lit(False)).cast("int").alias(k) for k, c in categories.items()))
    # Written first, so that the one task that learns reads no more than the examples.
    examples = stage(docs.select("doc_id", "text").join(stage(chosen, "chosen-labels"), "doc_id"), "examples")
    models = learn(examples, list(categories))
    probabilities = ", ".join(f"p{i} double" for i in range(len(models)))
    rows = per_batch(docs.select(F.col("doc_id").cast("long"), "text"), classifier, f"doc_id bigint, {probabilities}", models)
    return rows.withColumnsRenamed({f"p{i}": f"p_{k}" for i, k in enumerate(categories)})


def is_toxic() -> Column:
    return F.col("p_toxic") >= 0.5


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category probabilities of all documents, and which of them are toxic."""
    found = classify(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return found.withColumn("toxic", is_toxic())
