"""Toxicity scores by weak supervision.

Labelled texts yield a lexicon of words and word beginnings that toxic texts
use.  Parts of the lexicon, a few patterns and the annotator who gave the label
vote on each text.  A generative model of the votes estimates how accurate each voter is and which voters repeat
each other, and gives every voted text a posterior label.  A linear classifier
trained on the posteriors scores all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetflow.llm.store import id_fold, kept, read_table, sampled_share

WORD = re.compile(r"[^\W\d_]+")
# Word beginnings of these lengths stand for a word in all its forms.
STEMS = (4, 5, 6)
# Voters that need no labels: direct address with an insult's usual frame, shouting.
PATTERNS = (re.compile(r"\byou(?:'re| are) (?:an?|such an?|so) ", re.I), re.compile(r"\b[A-Z]{3,}(?:\W+[A-Z]{3,}){2}"),
            re.compile(r"[!?]{3}"))
LEXICON_VOTERS = 12
# How clear a term must be to count and to vote, as parts of the clearest term: the choices.
CLEARNESS = [(keep, vote) for keep in (0.1, 0.3, 0.5) for vote in (0.5, 0.7)]
FOLDS = 3


def terms(text: str | None) -> set[str]:
    """The text's words and the beginnings of its longer words (with a star)."""
    words = set(WORD.findall((text or "").lower()))
    return words | {w[:n] + "*" for w in words for n in STEMS if len(w) > n}


def model_votes(votes: np.ndarray, counts: np.ndarray, prior: float, rounds: int = 60
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Posterior of the toxic class for each distinct row of 0/1 votes.

    ``counts`` has the texts of each row.  Returns the posteriors, each voter's
    accuracy (balanced over the classes) and its weight: one over the number of
    voters that agree with it beyond what the class explains.
    """
    n = counts / max(counts.sum(), 1)

    def class_shares(posterior: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each voter votes on toxic and on other texts."""
        return tuple(np.clip((n @ (w[:, None] * votes) + 1e-4) / (n @ w + 2e-4), 1e-4, 1 - 1e-4)
                     for w in (posterior, 1 - posterior))

    def judge(p1: np.ndarray, p0: np.ndarray, weight: np.ndarray) -> np.ndarray:
        odds = (votes * np.log(p1 / p0) + (1 - votes) * np.log((1 - p1) / (1 - p0))) @ weight
        return 1 / (1 + np.exp(-np.clip(odds + np.log(prior / (1 - prior)), -30, 30)))

    posterior = np.clip(votes.mean(axis=1) * 4, 0.02, 0.98)
    for _ in range(rounds):
        p1, p0 = class_shares(posterior)
        posterior = judge(p1, p0, np.ones(votes.shape[1]))
    # Correlation of the votes that is left once the class is known.
    left = votes - (posterior[:, None] * p1 + (1 - posterior)[:, None] * p0)
    joint = left.T @ (n[:, None] * left)
    size = np.sqrt(np.maximum(np.diag(joint), 1e-4))
    alike = (np.abs(joint / np.outer(size, size)) > 0.5) | np.eye(len(size), dtype=bool)
    weight = 1 / alike.sum(axis=1)
    return judge(p1, p0, weight), (p1 + 1 - p0) / 2, weight


@dataclass
class ToxicityModel:
    """A linear classifier: the bias plus the weights of a text's terms."""

    weights: dict[str, float]
    bias: float
    accuracies: dict[str, float]

    def score(self, text: str | None) -> float:
        total = self.bias
        if self.weights:
            total += sum(map(self.weights.get, terms(text) & self.weights.keys()))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit_linear(rows: list[np.ndarray], target: np.ndarray, size: int, steps: int = 300,
               rate: float = 0.3, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on the terms present in each row, by full-batch Adagrad."""
    weights, bias = np.zeros(size), float(np.log((target.mean() + 1e-4) / (1 - target.mean() + 1e-4)))
    if not size:
        return weights, bias
    at, row = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    seen = np.full(size, 1e-8)
    for _ in range(steps):
        total = bias + np.bincount(row, weights[at], minlength=len(rows))
        miss = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - target
        slope = np.bincount(at, miss[row], minlength=size) / len(rows) + decay * weights
        seen += slope ** 2
        weights -= rate * slope / np.sqrt(seen)
    return weights, bias


@dataclass
class LabelledRows:
    """The terms (by number, the strongest first) and pattern votes of labelled texts."""

    terms: list[np.ndarray]
    patterns: np.ndarray
    labels: np.ndarray
    size: int

    def part(self, chosen: np.ndarray) -> LabelledRows:
        return LabelledRows([t for t, c in zip(self.terms, chosen) if c], self.patterns[chosen], self.labels[chosen], self.size)

    def flat(self) -> tuple[np.ndarray, np.ndarray]:
        """Every term with the number of its text."""
        return (np.concatenate([np.empty(0, dtype=np.int64), *self.terms]),
                np.repeat(np.arange(len(self.terms)), [len(t) for t in self.terms]))

    def fit(self, keep: float, vote: float, prior: float, steps: int = 300) -> tuple[np.ndarray, float, np.ndarray]:
        """Weights of all terms, the bias and the voters' accuracies.

        Terms at least ``keep`` times as clear as the clearest get a weight;
        those at least ``vote`` times as clear vote, dealt out by rank.
        """
        at, row = self.flat()
        gain = _clearness(np.bincount(at, self.labels[row], minlength=self.size), np.bincount(at, minlength=self.size),
                          self.labels.sum(), len(self.labels))
        clearest = gain.max(initial=0.0)
        kept_terms = (gain > keep * clearest) & (gain > 0)
        voter = np.where(kept_terms & (gain > vote * clearest), (np.cumsum(kept_terms) - 1) % LEXICON_VOTERS, -1)
        votes = np.zeros((len(self.labels), LEXICON_VOTERS))
        votes[row[voter[at] >= 0], voter[at[voter[at] >= 0]]] = 1
        ways, which, counts = np.unique(np.column_stack([votes, self.patterns, self.labels]), axis=0,
                                        return_inverse=True, return_counts=True)
        posterior, accuracy, _ = model_votes(ways, counts, prior)
        weights, bias = fit_linear([t[kept_terms[t]] for t in self.terms], posterior[which.ravel()], self.size, steps)
        return weights, bias, accuracy

    def loss(self, weights: np.ndarray, bias: float) -> float:
        """Summed log loss of the given labels."""
        at, row = self.flat()
        total = np.clip(bias + np.bincount(row, weights[at], minlength=len(self.labels)), -30, 30)
        return float(np.logaddexp(0, np.where(self.labels == 1, -total, total)).sum())


def _clearness(one: np.ndarray, every: np.ndarray, ones: float, n: int) -> np.ndarray:
    """Log ratio of each term's shares in both classes, less two standard errors."""
    has1, has0 = one + 0.5, every - one + 0.5
    return np.log(has1 / max(ones, 1)) - np.log(has0 / max(n - ones, 1)) - 2 * np.sqrt(1 / has1 + 1 / has0)


def choose_clearness(rows: LabelledRows, fold: np.ndarray, prior: float) -> tuple[float, float]:
    """The pair of CLEARNESS with the least loss on rows that its model hasn't seen.

    Each fold of the labelled rows is judged by a model of the others.
    """
    losses = dict.fromkeys(CLEARNESS, 0.0)
    for k in np.unique(fold):
        known, unseen = rows.part(fold != k), rows.part(fold == k)
        if 0 < known.labels.sum() < len(known.labels):
            for pair in CLEARNESS:
                losses[pair] += unseen.loss(*known.fit(*pair, prior, steps=100)[:2])
    return min(CLEARNESS, key=losses.get)


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", id_col: str = "doc_id",
                 max_rows: int = 20_000, max_terms: int = 3_000) -> ToxicityModel:
    """Learn from whole texts with label 0 or 1.

    About ``max_rows`` of the rows are used, chosen by a hash of the id, and the
    ``max_terms`` terms that tell the classes apart best.  How clear a term must
    be is chosen by cross-validation on the same rows.  Without both classes
    every text gets the same score.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                           F.col(label_col).cast("int").alias("label")).where("text is not null and label in (0, 1)")
    by_label = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    total = sum(by_label.values())
    if len(by_label) < 2:
        return ToxicityModel({}, 30.0 if by_label.get(1) else -30.0, {})
    prior = by_label[1] / total

    @F.pandas_udf("array<string>")
    def list_terms(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(terms(t)) for t in texts], dtype=object)

    sample = kept(rows.where(sampled_share("id", F.lit(min(1.0, max_rows / total)))), "toxicity")
    split = sample.groupBy().agg(F.sum("label").alias("one"), F.count("*").alias("all")).first()
    one, zero = max(split["one"] or 0, 1), max((split["all"] or 0) - (split["one"] or 0), 1)
    has1, has0 = F.col("one") + 0.5, F.col("all") - F.col("one") + 0.5
    # Log ratio of the term's shares in both classes, less two standard errors.
    gain = F.log(has1 / one) - F.log(has0 / zero) - 2 * F.sqrt(1 / has1 + 1 / has0)
    found = (sample.select("label", F.explode(list_terms("text")).alias("term"))
             .groupBy("term").agg(F.sum("label").alias("one"), F.count("*").alias("all"))
             .where(F.col("one") >= max(3, one // 200))
             .select("term", "one", gain.alias("gain"), (gain * F.sqrt("one")).alias("strength"))
             .where("gain > 0").orderBy(F.desc("strength"), "term").limit(max_terms).toPandas())
    at = {t: i for i, t in enumerate(found["term"])}

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "has": [np.array(sorted(at[t] for t in terms(text) & at.keys()), dtype=np.int32) for text in batch["text"]],
                "patterns": [np.array([p.search(text) is not None for p in PATTERNS], dtype=np.int32) for text in batch["text"]],
                "label": batch["label"], "fold": batch["fold"]})

    # Copies of one text share a fold.
    seen = (sample.select("text", "label", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int").alias("fold"))
            .mapInPandas(read, "has array<int>, patterns array<int>, label int, fold int").toPandas())
    rows = LabelledRows([np.asarray(h, dtype=np.int64) for h in seen["has"]], np.stack(seen["patterns"]).astype(float),
                        seen["label"].to_numpy(dtype=float), len(found))
    weights, bias, accuracy = rows.fit(*choose_clearness(rows, seen["fold"].to_numpy(), prior), prior)
    names = [f"lexicon {k}" for k in range(LEXICON_VOTERS)] + [p.pattern for p in PATTERNS] + ["annotator"]
    return ToxicityModel({t: float(w) for t, w in zip(found["term"], weights) if abs(w) > 1e-3}, bias,
                         dict(zip(names, accuracy.tolist())))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                   into: str = "toxicity") -> DataFrame:
    """Add ``into``: each whole text's score from 0 to 1.  Null and empty texts get the bias alone."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype=float)

    return docs.withColumn(into, score(F.col(text_col)))


def run_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out of training."""
    held_out = F.coalesce(id_fold("doc_id", 5) == 0, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", held_out)
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = fit_toxicity(docs.where("not held_out").join(labels, "doc_id"))
    return (score_toxicity(docs, model, into="score")
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
