"""Toxicity categories predicted by a chain of classifiers.

Categories tend to occur together, so each one's linear model also sees the
probabilities of the categories before it. In training these come from models
that did not see the document (out-of-fold predictions), as a model's own
training rows would look more certain than new ones. Documents are represented
by which hashed words and runs of punctuation they hold. A model uses those whose
link to its category can't be chance, so that it doesn't learn rare words by heart.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewarden.llm.words import BASE, BLOCK_BYTES, WHITE, Words, list_column, mix, powers, text_blocks, text_bytes, word_places

BITS = 20
FOLDS = 4
LEAST_EVIDENCE = 20.0  # of the log-likelihood ratio test: one word in 100,000 reaches it by chance
LETTERS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
LETTER = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
LETTER[ord("A") : ord("Z") + 1] = LETTER[ord("a") : ord("z") + 1]


def hash_runs(texts: pa.Array, breaks: np.ndarray) -> Words:
    """Hash all runs between `breaks`. Unequal runs may share a hash, as features share places anyway."""
    data, at = text_bytes(texts)
    if len(data) == 0:
        return Words(np.zeros(0, dtype=np.uint64), np.zeros(len(at), dtype=np.int64))
    first, last = word_places(data, at, breaks)
    inverse = pow(BASE, -1, 1 << 64)
    hashes, total = np.zeros(len(first), dtype=np.uint64), np.uint64(0)
    scales = np.zeros(len(first), dtype=np.uint64)
    for start in range(0, len(data), BLOCK_BYTES):  # a word may go on in the next piece
        piece = data[start : start + BLOCK_BYTES]
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(LETTER[piece] * powers(BASE, len(piece)) * np.uint64(pow(BASE, start, 1 << 64)), out=sums[1:])
        sums += total
        total = sums[-1]
        opened, closed = (slice(*np.searchsorted(places, [start, start + len(piece)])) for places in (first, last))
        hashes[opened] -= sums[first[opened] - start]
        scales[opened] = powers(inverse, len(piece))[first[opened] - start] * np.uint64(pow(inverse, start, 1 << 64))
        hashes[closed] += sums[last[closed] - start + 1]
    return Words(mix(hashes * scales), np.searchsorted(first, at))


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features of all texts end to end without repeats, where each text's begin, and which texts have words."""
    pairs, filled = [], []
    for breaks in (~LETTERS, LETTERS | WHITE):  # words, then runs of punctuation
        words = hash_runs(texts, breaks)
        filled.append(np.diff(words.bounds) > 0)
        rows = np.repeat(np.arange(len(texts)), np.diff(words.bounds)).astype(np.uint64)
        pairs.append(rows << np.uint64(BITS) | words.hashes >> np.uint64(64 - BITS))
    found = np.unique(np.concatenate(pairs))
    return (found & np.uint64((1 << BITS) - 1)).astype(np.int64), np.searchsorted(found >> np.uint64(BITS), np.arange(len(texts) + 1).astype(np.uint64)), filled[0]


def evidence(features: np.ndarray, positive: np.ndarray, share: float) -> np.ndarray:
    """Per feature: the log-likelihood ratio of its texts' categories against the overall share."""
    held = np.bincount(features, minlength=1 << BITS).astype(float)
    hits = np.bincount(features, weights=positive, minlength=1 << BITS)
    with np.errstate(divide="ignore", invalid="ignore"):
        yes = np.where(hits > 0, hits * np.log(hits / (held * share)), 0)
        no = np.where(held > hits, (held - hits) * np.log((held - hits) / (held * (1 - share))), 0)
    return 2 * np.nan_to_num(yes + no, posinf=0)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of consecutive groups of values, zero for empty ones."""
    sums = np.concatenate([[0.0], np.cumsum(values)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Probabilities from log odds."""
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class LinearModel:
    """Logistic regression on hashed words and a few dense columns."""

    def __init__(self, dense: int):
        self.words, self.dense, self.bias = np.zeros(1 << BITS, dtype=np.float32), np.zeros(dense), 0.0

    def predict(self, features: np.ndarray, bounds: np.ndarray, dense: np.ndarray) -> np.ndarray:
        """Probabilities of the category."""
        return sigmoid(row_sums(self.words[features], bounds) + dense @ self.dense + self.bias)

    def fit(self, features: np.ndarray, bounds: np.ndarray, dense: np.ndarray, truth: np.ndarray, rows: np.ndarray, passes: int = 100, step: float = 0.3) -> LinearModel:
        """Train on the given rows by full-batch gradient steps scaled per feature.

        Rare words that tell a category apart get large steps (AdaGrad), common
        ones small steps; both classes weigh the same in total.
        """
        positive = max(truth[rows].sum(), 1)
        weight = np.zeros(len(truth))
        weight[rows] = np.where(truth[rows] > 0, 0.5 / positive, 0.5 / max(len(rows) - positive, 1))
        owner = np.repeat(np.arange(len(truth)), np.diff(bounds))
        seen = weight[owner] > 0
        telling = evidence(features[seen], truth[owner[seen]], truth[rows].mean()) > LEAST_EVIDENCE
        used, kept = np.flatnonzero(telling), telling[features]
        bounds = np.concatenate([[0], np.cumsum(kept)])[bounds]
        features, owner = np.searchsorted(used, features[kept]), owner[kept]

        # one vector holds the weights of words, then dense columns, then the bias
        weights, history = np.zeros(len(used) + dense.shape[1] + 1), 1e-8
        columns = np.column_stack([dense, np.ones(len(truth))])
        for _ in range(passes):
            chance = sigmoid(row_sums(weights[features], bounds) + columns @ weights[len(used) :])
            error = (chance - truth) * weight
            slope = np.concatenate([np.bincount(features, weights=error[owner], minlength=len(used)), error @ columns])
            history = history + slope**2
            weights -= step * slope / np.sqrt(history)
        self.words[used] = weights[: len(used)]
        self.dense, self.bias = weights[len(used) : -1], float(weights[-1])
        return self


class Chain:
    """One linear model per category, in order."""

    def __init__(self, models: list[LinearModel]):
        self.models = models

    def predict(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """One column of probabilities per category."""
        earlier = np.zeros((len(bounds) - 1, 0))
        for model in self.models:
            earlier = np.column_stack([earlier, model.predict(features, bounds, earlier)])
        return earlier


def train_chain(texts: pa.Array, truth: np.ndarray) -> Chain:
    """Fit the chain; `truth` has a column of 0 and 1 per category."""
    features, bounds, _ = text_features(texts)
    rows = np.arange(len(truth))
    earlier, models = np.zeros((len(truth), 0)), []
    for category in range(truth.shape[1]):
        wanted = truth[:, category].astype(float)
        models.append(LinearModel(earlier.shape[1]).fit(features, bounds, earlier, wanted, rows))
        if category + 1 < truth.shape[1]:
            unseen = np.zeros(len(truth))
            for fold in range(FOLDS):
                part = rows % FOLDS == fold
                model = LinearModel(earlier.shape[1]).fit(features, bounds, earlier, wanted, rows[~part])
                unseen[part] = model.predict(features, bounds, earlier)[part]
            earlier = np.column_stack([earlier, unseen])
    return Chain(models)


def train_on_sample(categories: list[str]):
    """One pickled chain from all rows of a bounded sample; none from no rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if batch.num_rows]
        if batches:
            sample = pa.Table.from_batches(batches).combine_chunks()
            truth = np.column_stack([sample.column(name).to_numpy().astype(float) for name in categories])
            yield pa.RecordBatch.from_pydict({"chain": [pickle.dumps(train_chain(sample.column("text"), truth))]})

    return run


def apply_chain(chain, categories: int):
    """Per document: a probability for each category, and whether it has words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            features, bounds, filled = text_features(block.column("text"))
            found = chain.value.predict(features, bounds)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), list_column(list(found), pa.float64()), pa.array(filled)], names=["doc_id", "chances", "filled"])

    return run


def classify(documents: DataFrame, labelled: DataFrame, categories: list[str], most_labelled: int = 6_000, limit: float = 0.5) -> DataFrame:
    """Predict categories for every document with a chain trained on labelled ones.

    `documents` has doc_id and text; `labelled` has doc_id and a 0/1 column for
    each category, in chain order; other columns are ignored. Trains on the
    documents of the at most `most_labelled` labels with the lowest hash of their doc_id.

    Returns one row for each input row: doc_id and, per category, its probability
    `<name>_score` and the flag `<name>`, set from `limit` on. Texts without
    words are never flagged. Rows with a null label are not trained on. Without
    usable labels all probabilities are 0.5 and nothing is flagged.
    """
    known = labelled.select("doc_id", *categories).dropna().dropDuplicates(["doc_id"])
    texts = documents.select("doc_id", "text")
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = F.broadcast(known.orderBy(*order).limit(most_labelled))  # bounded: a few numbers for each label
    sample = texts.join(chosen, "doc_id").orderBy(*order).limit(most_labelled)
    # trained in one task, since the driver has less memory to spare
    trained = sample.select("text", *categories).mapInArrow(train_on_sample(categories), "chain binary").collect()
    chain = pickle.loads(trained[0]["chain"]) if trained else Chain([LinearModel(k) for k in range(len(categories))])
    model = documents.sparkSession.sparkContext.broadcast(chain)
    kind = dict(texts.dtypes)["doc_id"]
    scored = texts.mapInArrow(apply_chain(model, len(categories)), f"doc_id {kind}, chances array<double>, filled boolean")
    columns = []
    for k, name in enumerate(categories):
        chance = F.get("chances", F.lit(k))
        columns += [chance.alias(f"{name}_score"), (F.col("filled") & (chance >= limit) & bool(trained)).alias(name)]
    return scored.select("doc_id", *columns)
