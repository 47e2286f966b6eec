"""Language identification with error-correcting output codes.

Every language gets a binary codeword.  For each bit, a linear classifier on
hashed letter trigrams tells the languages with that bit set from the others.
A text's language is the codeword with the least weighted loss against all bit
predictions, so a few wrong bits are corrected by the rest.  A text that is
far from every codeword, and farther than all labelled texts, can be taken to
have no known language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetflow.llm.store import id_fold, read_table, sampled_share

UNDETERMINED = "und"
BUCKETS = 1 << 14
CHUNK = 1 << 20
TRAIN_TASKS = 16
# Half the loss of a text that speaks neither for nor against any language.
FAR = np.log(2) / 2

# ASCII letters stay (as lower case), other ASCII characters become spaces,
# and the bytes of all other characters stay.
_LETTERS = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32
                 for b in range(256))


def trigram_buckets(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of all byte trigrams of the text's words, in bounded chunks."""
    data = b" " + b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS).split()) + b" "
    for at in range(0, len(data) - 2, CHUNK):
        b = np.frombuffer(data[at:at + CHUNK + 2], dtype=np.uint8).astype(np.uint32)
        yield ((b[:-2] * 2654435761 + b[1:-1] * 40503 * 97 + b[2:] * 2246822519) >> 15) % BUCKETS


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def codewords(languages: int, random_bits: int = 48, seed: int = 7) -> np.ndarray:
    """One row of +1 and -1 per language.

    Up to six languages use every way to split them in two.  More languages use
    the random balanced splits whose closest pair of codewords is farthest apart.
    """
    if languages <= 6:
        splits = [(1, *rest) for rest in product((1, -1), repeat=languages - 1) if -1 in rest]
        return np.array(splits, dtype=np.int8).reshape(-1, languages).T
    rng = np.random.default_rng(seed)
    half = np.where(np.arange(languages) < languages // 2, 1, -1)
    tries = (np.stack([rng.permutation(half) for _ in range(random_bits)], axis=1) for _ in range(50))
    return max(tries, key=lambda code: -(code @ code.T - random_bits * np.eye(languages)).max()).astype(np.int8)


@dataclass
class LanguageModel:
    """languages[k] has codeword code[k]; weights has a column for each bit.

    ``most_loss`` is the largest loss with which a text still has a language.
    """

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray
    scale: np.ndarray
    most_loss: float = np.inf

    @classmethod
    def fit(cls, languages: list[str], counts: np.ndarray) -> LanguageModel:
        """Fit from the trigram counts of each language (a row each)."""
        code = codewords(len(languages))
        share = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
        one, zero = (code > 0).astype(float), (code < 0).astype(float)
        weights = np.log((one / one.sum(axis=0)).T @ share) - np.log((zero / zero.sum(axis=0)).T @ share)
        # How clearly each bit comes out on the language's own text.
        clear = np.maximum(code * (share @ weights.T), 1e-6)
        return cls(languages, code, weights.T.astype(np.float32), clear / clear.sum(axis=1, keepdims=True),
                   clear.mean(axis=0))

    def losses(self, text: str) -> np.ndarray:
        """How far the text is from each language's codeword."""
        total, n = np.zeros(self.code.shape[1]), 0
        for buckets in trigram_buckets(text):
            total += self.weights[buckets].sum(axis=0, dtype=np.float64)
            n += len(buckets)
        margin = total / max(n, 1) / self.scale
        return (self.trust * np.logaddexp(0, -4 * self.code * margin)).sum(axis=1)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, score from 0 to 1, whether a second language is nearly as close)."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0, False
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        loss = self.losses(text)
        if loss.min() > self.most_loss:
            return UNDETERMINED, 0.0, False
        likely = np.exp(-2 * (loss - loss.min()))
        likely /= likely.sum()
        best = int(np.argmin(loss))
        second = float(np.partition(likely, -2)[-2])
        return self.languages[best], float(likely[best]), second > 0.8 * float(likely[best])


def fit_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", max_rows_per_language: int = 10_000, bounded: bool = False
                       ) -> LanguageModel:
    """Learn from whole texts with a known language.

    Languages with more rows than ``max_rows_per_language`` contribute about
    that many, chosen by a hash of the id.  A ``bounded`` model knows no language for
    texts whose loss is above ``FAR`` and above that of any labelled text, chosen or
    not.  One language alone has no bits to judge by and no bound.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                           F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    counts = np.zeros((len(languages), BUCKETS))
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), counts, counts, counts)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, max_rows_per_language / sizes[k]))])
    at = {k: i for i, k in enumerate(languages)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((len(at), BUCKETS), dtype=np.int64)
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                for buckets in trigram_buckets(text):
                    seen[at[lang]] += np.bincount(buckets, minlength=BUCKETS)
        lang, bucket = np.nonzero(seen)
        yield pd.DataFrame({"lang": lang, "bucket": bucket, "n": seen[lang, bucket]})

    summed = (rows.where(sampled_share("id", share[F.col("lang")])).select("text", "lang")
              .repartition(TRAIN_TASKS)
              .mapInPandas(count, "lang int, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    counts[summed["lang"], summed["bucket"]] = summed["n"]
    model = LanguageModel.fit(languages, counts)
    if bounded and len(languages) > 1:
        def farthest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame({"loss": [max((float(model.losses(t).min()) for t in batch["text"] if has_letter(t)), default=0.0)]})

        most = rows.select("text").mapInPandas(farthest, "loss double").agg(F.max("loss")).first()[0]
        model = replace(model, most_loss=max(most, FAR))
    return model


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                     into: str = "language") -> DataFrame:
    """Add ``into``: a struct of lang_pred, score and ambiguous for each row.

    A null text, one without a letter, and one beyond a bounded model's bound are
    ``und`` with score 0.
    """
    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [model.predict(t) for t in texts]
        return pd.DataFrame(found, columns=["lang_pred", "score", "ambiguous"])

    return docs.withColumn(into, predict(F.col(text_col)))


def run_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fourth of them is held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.coalesce(id_fold("doc_id", 4) == 2, F.lit(False)))
    model = fit_language_model(docs.where("not held_out"))
    return predict_language(docs, model).select("doc_id", "held_out", "language.*")


def drop_undetermined(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are written in some language, with their columns as they were.

    If no document has a known language, all with a letter stay.
    """
    model = fit_language_model(docs, bounded=True)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = predict_language(docs, model, into="__language")
    return found.where(F.col("__language.lang_pred") != UNDETERMINED).drop("__language")
