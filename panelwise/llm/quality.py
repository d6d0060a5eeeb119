"""Document quality from a conditional random field over lines.

A linear chain labels every line good or bad from features of the line and of
the lines beside it. Forward-backward gives each line's probability of being
good given the whole document; weighted by length these make the score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm.labels import training_sample
from panelwise.session import ship_package

UPPER, LOWER = bytes(range(65, 91)), bytes(range(97, 123))
DIGITS, STOPS, SPACES = b"0123456789", b".,;:?'\"()-", b" \t\r\x0b\x0c"
SIGNS = bytes(c for c in range(33, 127) if c not in UPPER + LOWER + DIGITS + STOPS)
#: Features of one line; those of the lines before and after follow them.
FEATURES = ("upper", "signs", "digits", "stops", "repeated words", "repeated pairs", "word length", "short", "repeated line")
#: Documents whose chains are worked out together, and their lines when scoring; a longer chain goes alone.
CHAINS, LINES = 256, 1 << 18
#: Lines of a chain when learning; a longer document teaches by several.
STRETCH = 400


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Length and features of each line that has any text."""
    rows, lengths, seen = [], [], set()
    for line in text.encode("utf-8", "surrogatepass").split(b"\n"):
        words = line.split()
        if not words:
            continue
        n, count = len(line), lambda kind, line=line: len(line) - len(line.translate(None, kind))
        pairs = set(zip(words, words[1:]))
        rows.append((count(UPPER) / n, count(SIGNS) / n, count(DIGITS) / n, count(STOPS) / n,
                     1 - len(set(words)) / len(words), 1 - (len(pairs) + 1) / len(words),
                     min(n / len(words), 40) / 10, 1 / len(words), float(line in seen)))
        lengths.append(n)
        seen.add(line)
    return np.array(lengths, "f8"), np.array(rows, "f8").reshape(-1, len(FEATURES))


def with_neighbours(lines: np.ndarray) -> np.ndarray:
    """Each line's features, those of the lines before and after it, and a constant."""
    padded = np.pad(lines, ((1, 1), (0, 0)))
    return np.hstack([lines, padded[:-2], padded[2:], np.ones((len(lines), 1))])


def chain_marginals(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over padded chains.

    ``scores`` (chains x lines) favours good over bad, ``moves`` the steps from
    label to label. Returns the probability that each line is good, and the
    expected number of steps of each kind.
    """
    n, steps = scores.shape
    node = np.stack([np.zeros_like(scores), scores], axis=2)
    node = np.exp(node - node.max(axis=2, keepdims=True))
    move = np.exp(moves - moves.max())
    ahead, back = np.empty((n, steps, 2)), np.ones((n, steps, 2))
    ahead[:, 0] = node[:, 0] / node[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, steps):
        new = ahead[:, t - 1] @ move * node[:, t]
        ahead[:, t] = new / new.sum(axis=1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        new = (back[:, t + 1] * node[:, t + 1]) @ move.T
        back[:, t] = np.where((t + 1 < lengths)[:, None], new / new.sum(axis=1, keepdims=True), 1)
    both = ahead * back
    pairs = ahead[:, :-1, :, None] * move * (node * back)[:, 1:, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    inside = np.arange(1, steps) < lengths[:, None]
    return both[:, :, 1] / both.sum(axis=2), pairs[inside].sum(axis=0)


@dataclass
class LineModel:
    """Weights of a line's features (scaled) and of the steps between labels."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    moves: np.ndarray

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Length-weighted probability of good lines; a text without words scores 0."""
        parts = [line_features(t or "") for t in texts]
        scores = np.zeros(len(texts))
        order = [i for i in np.argsort([len(p[0]) for p in parts], kind="stable") if len(parts[i][0])]
        while order:
            together = max(1, min(CHAINS, LINES // len(parts[order[-1]][0])))
            some, order = order[-together:], order[:-together]
            sizes = np.array([len(parts[i][0]) for i in some])
            node = np.zeros((len(some), sizes.max()))
            for row, i in enumerate(some):
                node[row, :sizes[row]] = ((with_neighbours(parts[i][1]) - self.mean) / self.scale) @ self.weights
            good, _ = chain_marginals(node, sizes, self.moves)
            for row, i in enumerate(some):
                scores[i] = np.average(good[row, :sizes[row]], weights=parts[i][0])
        return np.clip(scores, 0, 1)


def fit(docs: list[np.ndarray], labels: np.ndarray, rounds: int = 300, rate: float = 0.05, penalty: float = 1e-3) -> LineModel:
    """Fit the chain by gradient ascent; all lines of a document have its label.

    ``docs`` has each document's line features. Without both labels the model
    gives every line the label that there is.
    """
    parts = [np.split(x, range(STRETCH, len(x), STRETCH)) for x in map(with_neighbours, docs)]
    rows, labels = [x for some in parts for x in some], np.repeat(labels, [len(some) for some in parts])
    every = np.vstack([*rows, np.zeros((0, 3 * len(FEATURES) + 1))])
    mean, scale = (every.mean(axis=0), every.std(axis=0) + 1e-6) if len(every) else (np.zeros(every.shape[1]), np.ones(every.shape[1]))
    mean[-1], scale[-1] = 0, 1
    weights, moves = np.zeros(len(mean)), np.zeros((2, 2))
    if len(set(labels.tolist())) < 2:
        weights[-1] = 5.0 if labels.sum() or not len(labels) else -5.0
        return LineModel(mean, scale, weights, moves)
    order = np.argsort([len(r) for r in rows], kind="stable")
    batches = []
    for at in range(0, len(order), CHAINS):
        some = order[at:at + CHAINS]
        sizes = np.array([len(rows[i]) for i in some])
        x = np.zeros((len(some), sizes.max(), len(mean)))
        for row, i in enumerate(some):
            x[row, :sizes[row]] = (rows[i] - mean) / scale
        y = labels[some].astype("f8")
        kept = np.bincount(labels[some], np.maximum(sizes - 1, 0), 2)
        batches.append((x, sizes, np.arange(sizes.max()) < sizes[:, None], y[:, None], np.diag(kept)))
    n, speed, power = len(every), np.zeros(len(mean) + 4), np.zeros(len(mean) + 4)
    for turn in range(1, rounds + 1):
        up, steps = np.zeros(len(mean)), np.zeros((2, 2))
        for x, sizes, inside, y, kept in batches:
            good, expected = chain_marginals(x @ weights, sizes, moves)
            up += np.einsum("dl,dlf->f", np.where(inside, y - good, 0), x)
            steps += kept - expected
        slope = np.append(up, steps) / n - penalty * np.append(weights, moves)
        speed, power = 0.9 * speed + 0.1 * slope, 0.99 * power + 0.01 * slope**2
        step = rate * speed / (1 - 0.9**turn) / (np.sqrt(power / (1 - 0.99**turn)) + 1e-8)
        weights, moves = weights + step[:-4], moves + step[-4:].reshape(2, 2)
    return LineModel(mean, scale, weights, moves)


def learn(docs: DataFrame, labels: DataFrame, label: str = "quality", most_docs: int = 4000) -> LineModel:
    """Fit the model on a sample of about ``most_docs`` labelled documents that are not held out.

    Every line of these counts, but only its features reach the driver.
    """
    ship_package(docs.sparkSession)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [line_features(t)[1] for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "features": [f.ravel() for f in found]})

    rows = training_sample(docs, labels, label, most_docs).mapInPandas(
        features, "doc_id long, label int, features array<double>").where(F.size("features") > 0).toPandas()
    rows = rows.sort_values("doc_id")
    return fit([np.reshape(f, (-1, len(FEATURES))) for f in rows["features"]], rows["label"].to_numpy("i8"))


def scorer(spark: SparkSession, model: LineModel) -> Callable[[str], Column]:
    """A function of a text column: its quality from 0 to 1, and 0 for null and empty texts."""
    ship_package(spark)
    known = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(known.value.score(list(texts)))

    return scored


def score(docs: DataFrame, model: LineModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) to every row, in place of a column of that name."""
    return docs.withColumn("score", scorer(docs.sparkSession, model)("text"))
