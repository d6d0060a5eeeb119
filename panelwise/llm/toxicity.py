"""Toxicity from gradient-boosted trees over a few dense features.

Learning first finds a lexicon: words and word beginnings that labelled toxic
documents have far more often than others. Features are the lexicon's density,
how near second-person words stand to it, and rates of capitals, exclamation
marks and obfuscated words. Isotonic regression turns the trees' output into
probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.llm.labels import training_sample
from panelwise.session import materialize, ship_package

SECOND_PERSON = frozenset("you your yours du dich dir dein deine tu te toi vous votre vos usted tus ti".split())
EDGES = ".,;:!?\"'()[]{}<>#$%&*|-_"
#: Lengths of the word beginnings that the lexicon may hold.
BEGINNINGS = range(3, 9)
FEATURES = ("hits", "hit_rate", "distinct_hits", "near_you", "capitals", "exclamations", "obfuscated")


def terms(word: str) -> list[str]:
    """A word and its beginnings (marked by a star), as the lexicon holds them."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if n <= len(word))]


def text_features(text: str, lexicon: frozenset[str], known: dict[str, bool]) -> tuple[float, ...]:
    """The features of one text; ``known`` remembers which words the lexicon covers."""
    words = [w.strip(EDGES) for w in text.lower().split()]
    hits, you, obfuscated = [], [], 0
    for at, word in enumerate(words):
        hit = known.get(word)
        if hit is None:
            hit = known[word] = not lexicon.isdisjoint(terms(word)) if word else False
        if hit:
            hits.append(at)
        elif word in SECOND_PERSON:
            you.append(at)
        elif word and not word.isalnum() and word[0].isalpha() and word[-1].isalpha() and any(c in "*@$!1037" for c in word):
            obfuscated += 1
    n, size = max(1, len(words)), max(1, len(text))
    near = 0.0
    if hits and you:
        after = np.searchsorted(you, hits)
        gaps = [np.abs(np.take(you, np.clip(after + side, 0, len(you) - 1)) - hits).min() for side in (-1, 0)]
        near = float(np.exp(-min(gaps) / 5))
    return (float(len(hits)), len(hits) / n, float(len({words[i] for i in hits})), near,
            sum(map(str.isupper, text)) / size, text.count("!") / n, obfuscated / n)


@dataclass
class ToxicityModel:
    lexicon: frozenset[str]
    trees: object
    calibration: object


def learn_lexicon(sample: DataFrame, min_docs: int = 5, min_odds: float = 20.0) -> frozenset[str]:
    """Terms in at least ``min_docs`` toxic documents and ``min_odds`` times as likely there."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"], strict=True):
                words = {w.strip(EDGES) for w in text.lower().split()}
                found[label].update({t for w in words if w for t in terms(w)})
        for label in (0, 1):
            if found[label]:
                yield pd.DataFrame({"term": list(found[label]), "label": label, "docs": list(found[label].values())})

    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(totals) < 2:
        return frozenset()
    counts = sample.select("text", "label").mapInPandas(count, "term string, label int, docs long").groupBy("term").agg(
        F.sum(F.when(F.col("label") == 1, F.col("docs")).otherwise(0)).alias("toxic"),
        F.sum(F.when(F.col("label") == 0, F.col("docs")).otherwise(0)).alias("other"))
    odds = (F.col("toxic") / totals[1]) / ((F.col("other") + 0.5) / totals[0])
    return frozenset(r["term"] for r in counts.where((F.col("toxic") >= min_docs) & (odds >= min_odds)).select("term").collect())


def add_features(docs: DataFrame, lexicon: frozenset[str]) -> DataFrame:
    """Add the columns of ``FEATURES``; a null text is an empty one."""
    ship_package(docs.sparkSession)
    known = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf(", ".join(f"{name} double" for name in FEATURES))
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            seen: dict[str, bool] = {}
            yield pd.DataFrame([text_features(t or "", known.value, seen) for t in texts], columns=FEATURES)

    return docs.withColumn("_features", features("text"))


def _assembled(featured: DataFrame) -> DataFrame:
    flat = featured.select("*", "_features.*").drop("_features")
    return VectorAssembler(inputCols=list(FEATURES), outputCol="_vector").transform(flat)


def learn(docs: DataFrame, labels: DataFrame, label: str = "toxic", most_docs: int = 8000) -> ToxicityModel:
    """Fit on a sample of about ``most_docs`` labelled documents that are not held out.

    Three quarters give the lexicon, all give the trees, and the last quarter,
    which the lexicon has not seen, calibrates. With one label only, the model
    scores 0.
    """
    ship_package(docs.sparkSession)
    sample = materialize(training_sample(docs, labels, label, most_docs), "toxicity-sample")
    last = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(4)) == 0
    lexicon = learn_lexicon(sample.where(~last))
    if not lexicon:
        return ToxicityModel(lexicon, None, None)
    rows = materialize(add_features(sample, lexicon).select("doc_id", "label", "_features"), "toxicity-features")
    rows = _assembled(rows.withColumn("label", F.col("label").cast("double"))).coalesce(1).cache()
    trees = GBTClassifier(featuresCol="_vector", maxIter=15, maxDepth=3, stepSize=0.3, seed=1).fit(rows)
    scored = trees.transform(rows.where(last)).select("label", vector_to_array("probability")[1].alias("raw"))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label").fit(scored)
    rows.unpersist()
    return ToxicityModel(lexicon, trees, calibration)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the document is toxic, of every row."""
    narrow = docs.select("doc_id", "text")
    if model.trees is None:
        return narrow.select("doc_id", F.lit(0.0).alias("score"))
    rows = _assembled(add_features(narrow, model.lexicon).drop("text"))
    raw = model.trees.transform(rows).select("doc_id", vector_to_array("probability")[1].alias("raw"))
    return model.calibration.transform(raw).select(
        "doc_id", F.least(F.lit(1.0), F.greatest(F.lit(0.0), "prediction")).alias("score"))
