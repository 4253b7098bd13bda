"""Toxicity scores by weak supervision.

Many weak voters look at a text: one for every word or word beginning of a
lexicon learned from labelled rows, and a few for writing patterns such as
shouting.  A generative label model, fitted by expectation maximisation,
estimates how often each voter fires on toxic and on clean texts and how much
voters repeat each other, and turns their votes into posterior labels.  A
linear classifier trained on those posteriors scores texts.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscore.llm.common import map_rows, table, utf8, words_of

BEGINNINGS = (4, 5, 6, 7, 8, 10)
#: Writing patterns that may vote, by name.
PATTERNS = {
    b"pattern: shouting": re.compile(rb"(?:\b[A-Z]{2,}[!?.,]*\s+){8}"),
    b"pattern: exclamations": re.compile(rb"!{2,}.*!{2,}.*!{2,}", re.S),
    b"pattern: masked letters": re.compile(rb"[A-Za-z][*#$%&@]+[A-Za-z]"),
    b"pattern: repeated word": re.compile(rb"\b(\w+)(?:\W+\1\b){4}"),
}
MEMO_WORDS = 400_000


def traits(text: str | None) -> set[bytes]:
    """Words, word beginnings and writing patterns of a text.

    A beginning shared by several different words also counts as the traits
    "two words" and "four words" of that beginning.
    """
    found = _counted(Counter(trait for word in set(words_of(text)) for trait in _traits_of_word(word)))
    raw = utf8(text)
    found.update(name for name, pattern in PATTERNS.items() if pattern.search(raw))
    return found


def _traits_of_word(word: bytes) -> list[bytes]:
    return [word + b"$", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


def _counted(seen: Counter[bytes]) -> set[bytes]:
    return {*seen, *(t + b" 2" for t, n in seen.items() if n > 1), *(t + b" 4" for t, n in seen.items() if n > 3)}


@dataclass
class ToxicityModel:
    """Weights of a linear classifier over the traits of a text."""

    weights: dict[bytes, float]
    bias: float

    def __post_init__(self) -> None:
        self._words: dict[bytes, tuple[bytes, ...]] = {}
        self._single = {t.partition(b" ")[0] for t in self.weights}
        self._patterns = [(n, p) for n, p in PATTERNS.items() if n in self.weights]

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic; that of no evidence if empty."""
        seen: Counter[bytes] = Counter()
        known = self._words
        if len(known) > MEMO_WORDS:
            known.clear()
        for word in set(words_of(text)):
            marks = known.get(word)
            if marks is None:
                marks = known[word] = tuple(t for t in _traits_of_word(word) if t in self._single)
            if marks:
                seen.update(marks)
        fired = _counted(seen) & self.weights.keys()
        raw = utf8(text) if self._patterns else b""
        fired.update(name for name, pattern in self._patterns if pattern.search(raw))
        total = self.bias + sum(self.weights[t] for t in sorted(fired))
        return float(1 / (1 + np.exp(-total)))


def fit_label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 20, trust: float = 0.97) -> np.ndarray:
    """Posterior probability of toxicity for each row of ``votes``.

    ``votes`` is 1 where a voter fires.  The given labels are one more voter,
    right with probability ``trust``.  Voters that fire together on texts of
    one class share their weight, so that five spellings of one word count
    about once.
    """
    hints = np.where(labels == 1, np.log(trust / (1 - trust)), -np.log(trust / (1 - trust)))
    posterior = np.where(labels == 1, trust, 1 - trust)
    for _ in range(rounds):
        toxic, clean = posterior.sum(), (1 - posterior).sum()
        fires_toxic = (posterior @ votes + 0.1) / (toxic + 1)
        fires_clean = ((1 - posterior) @ votes + 0.1) / (clean + 1)
        spread = np.sqrt(fires_toxic * (1 - fires_toxic)) + 1e-9
        together = (votes * posterior[:, None]).T @ votes / (toxic + 1) - np.outer(fires_toxic, fires_toxic)
        share = 1 / np.clip(together / np.outer(spread, spread), 0, 1).sum(axis=1).clip(1)
        on = share * (np.log(fires_toxic) - np.log(fires_clean))
        off = share * (np.log1p(-fires_toxic) - np.log1p(-fires_clean))
        logit = np.log((toxic + 1) / (clean + 1)) + hints + votes @ (on - off) + off.sum()
        posterior = 1 / (1 + np.exp(-logit.clip(-30, 30)))
    return posterior


def fit_linear(features: np.ndarray, targets: np.ndarray, penalty: float = 1e-4, steps: int = 1200) -> tuple[np.ndarray, float]:
    """Logistic regression on soft targets, both classes weighing the same."""
    # Double precision like the weights: numpy would otherwise convert the whole matrix in every step.
    x = np.hstack([features, np.ones((len(features), 1))])
    weigh = np.where(targets > 0.5, 0.5 / max(1, (targets > 0.5).sum()), 0.5 / max(1, (targets <= 0.5).sum()))
    w, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    rate = 4 / (weigh @ (x * x).sum(axis=1) + penalty)
    for _ in range(steps):
        ahead = w + 0.9 * speed
        slope = x.T @ (weigh * (1 / (1 + np.exp(-(x @ ahead).clip(-30, 30))) - targets))
        slope[:-1] += penalty * ahead[:-1]
        speed = 0.9 * speed - rate * slope
        w = w + speed
    return w[:-1], float(w[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 8000, voters: int = 600,
                 least_toxic: int = 3, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit a model on at most ``sample_rows`` labelled documents.

    The sample holds the labelled ids with the smallest hashes, so reruns
    agree.  ``voters`` bounds how many traits may vote.  Labels other than 0
    and 1 are ignored; of repeated labels the highest counts.  With no toxic
    example every text scores 0, with no clean one 1, with neither 0.
    """
    marked = (labels.select(F.col("doc_id").alias("id"), F.col("toxic")).filter("toxic in (0, 1) and id is not null")
              .groupBy("id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(sample_rows))
    sample = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(marked, "id")
              .repartition(64, "id"))

    def count(batch):
        toxic: dict[bytes, list[int]] = {}
        for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
            for trait in traits(text.as_py()):
                toxic.setdefault(trait, [0, 0])[label] += 1
        yield {"trait": list(toxic), "clean": [c for c, _ in toxic.values()], "toxic": [t for _, t in toxic.values()]}

    totals = {r[0]: r[1] for r in sample.groupBy("toxic").count().collect()}
    if not totals.get(1) or not totals.get(0):
        return ToxicityModel({}, 50.0 if totals.get(1) else -50.0)
    rate = (F.col("toxic") + 0.5) / (totals[1] + 1) / ((F.col("clean") + 0.5) / (totals[0] + 1))
    chosen = [bytes(r[0]) for r in
              map_rows(sample.select("text", "toxic"), count, "trait binary, clean bigint, toxic bigint")
              .groupBy("trait").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
              .filter((F.col("toxic") >= least_toxic) & (rate > 4))
              .orderBy(F.desc(F.col("toxic") * F.log(rate)), "trait").limit(voters).select("trait").collect()]
    place = {t: i for i, t in enumerate(chosen)}

    def vote(batch):
        yield {"id": batch.column(0), "fired": [sorted(place[t] for t in traits(x.as_py()) & place.keys())
                                                for x in batch.column(1)], "toxic": batch.column(2)}

    id_type = sample.schema["id"].dataType.simpleString()
    rows = sorted(map_rows(sample.select("id", "text", F.col("toxic").cast("int")), vote,
                           f"id {id_type}, fired array<int>, toxic int").collect())
    votes = np.zeros((len(rows), len(chosen)), dtype=np.float32)
    for i, (_, fired, _) in enumerate(rows):
        votes[i, fired] = 1
    posterior = fit_label_model(votes, np.array([r[2] for r in rows]))
    weights, bias = fit_linear(votes, posterior)
    return ToxicityModel({t: float(w) for t, w in zip(chosen, weights) if w}, bias)


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` for every row; empty and NULL texts get a score too."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch):
        yield {"id": batch.column(0), "score": [sent.value.score(t.as_py()) for t in batch.column(1)]}

    id_type = docs.schema[id_col].dataType.simpleString()
    return map_rows(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), run,
                    f"id {id_type}, score double")


def fold(id_col: str, folds: int) -> Column:
    """A row's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """The documents that score below ``threshold``; rows without an id stay."""
    scores = toxicity_scores(docs, fit_toxicity(docs, labels, id_col=id_col, text_col=text_col), id_col, text_col)
    toxic = scores.filter(F.col("score") >= threshold).select(F.col("id").alias(id_col)).distinct()
    return docs.join(toxic, id_col, "left_anti").select(docs.columns)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ids."""
    docs = table(spark, folder, "documents")
    learned = table(spark, folder, "labels").filter(fold("doc_id", 3) != 1)
    return toxicity_scores(docs, fit_toxicity(docs, learned)).select(
        F.col("id").alias("doc_id"), (fold("id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))
