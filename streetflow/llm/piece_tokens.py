"""SentencePiece encoding and decoding by a streaming Viterbi search.

The search keeps only a window of the text.  Whenever all surviving paths lead
back to one boundary, the ids up to that boundary are final and leave the window.
Where no piece reaches across, all paths meet at once; elsewhere their steps are
followed back.  Decoding the ids gives back the exact text.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streetflow.llm.store import read_table

SPACE = "▁"
WORDS = f"{SPACE}*[^{SPACE}]+|{SPACE}+"
APART = rf"{SPACE}*[^\W\d_¹²³]+|{SPACE}*(?:[^{SPACE}\w]|[_¹²³])+|{SPACE}*\d+|{SPACE}+"
# How many new words a task remembers before it forgets those that it hasn't
# met since the last time, and the longest word worth remembering.
REMEMBERED_WORDS = 100_000
REMEMBERED_LENGTH = 48
# Characters of a text that are searched before their ids are final.
STRETCH = 512
ROWS_AT_ONCE = 256


@dataclass
class PieceVocabulary:
    """pieces[id] with its log probability; bytes_at[b] is the id that stands for byte b."""

    pieces: list[str]
    scores: list[float]
    bytes_at: list[int]
    unknown: int
    control: frozenset[int]
    leading_space: bool
    ids: dict[str, int] = field(init=False)
    longest: int = field(init=False)
    parts: re.Pattern | None = field(init=False)

    def __post_init__(self):
        other = self.control | set(self.bytes_at) | {self.unknown}
        self.ids = {p: i for i, p in enumerate(self.pieces) if i not in other}
        self.longest = max(map(len, self.ids), default=1)
        # Parts of a text that no piece reaches across: words with their symbols, or
        # even words and symbols apart.  All paths meet where a part ends.
        self.parts = next((re.compile(p) for p in (APART, WORDS)
                           if all(re.fullmatch(p, x) for x in self.ids)), None)

    @classmethod
    def load(cls, model_path: str) -> PieceVocabulary:
        """Read a SentencePiece model file.

        A unigram model stores log probabilities.  A BPE model stores merge
        ranks; the piece of rank r is taken to have a probability in proportion
        to 1 / (r + 1).
        """
        from sentencepiece import sentencepiece_model_pb2 as pb

        model = pb.ModelProto()
        with open(model_path, "rb") as f:
            model.ParseFromString(f.read())
        kinds = pb.ModelProto.SentencePiece
        of = lambda kind: [i for i, p in enumerate(model.pieces) if p.type == kind]
        by_byte = {int(model.pieces[i].piece[3:5], 16): i for i in of(kinds.BYTE)}
        ranked = model.trainer_spec.model_type == pb.TrainerSpec.BPE
        scores = [-math.log1p(max(0.0, -p.score)) if ranked else p.score for p in model.pieces]
        return cls([p.piece for p in model.pieces], scores, [by_byte[b] for b in range(256)] if len(by_byte) == 256 else [],
                   of(kinds.UNKNOWN)[0], frozenset(of(kinds.CONTROL)), model.normalizer_spec.add_dummy_prefix)


class PieceEncoder:
    """Encodes texts with one vocabulary, remembering the ids of frequent words."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary = vocabulary
        known = [vocabulary.scores[i] for i in vocabulary.ids.values()]
        self.unknown_score = min(known, default=0.0) - 10.0
        self.words: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}
        # Pieces by their characters: below each, the next ones, the score and the id
        # (-1 where no piece ends).
        self.tree: dict = {}
        for piece, i in vocabulary.ids.items():
            inner = self.tree
            for char in piece[:-1]:
                inner = inner.setdefault(char, ({}, 0.0, -1))[0]
            below = inner.get(piece[-1], ({},))[0]
            inner[piece[-1]] = (below, vocabulary.scores[i], i)
        # What each id stands for: text, or None where it is a single byte.
        self.texts = [None if i in vocabulary.bytes_at else "" if i in vocabulary.control
                      else p.replace(SPACE, " ") for i, p in enumerate(vocabulary.pieces)]

    def encode(self, text: str) -> list[int]:
        return [i for ids in self.commits(text) for i in ids]

    def commits(self, text: str) -> Iterator[list[int]]:
        """Yield the best ids of a whole text, each part as soon as it is final."""
        v = self.vocabulary
        if not text:
            return
        text = (SPACE if v.leading_space else "") + text.replace(" ", SPACE)
        if v.parts is None:
            yield from self.stream(text)
            return
        at, stretch = 0, STRETCH
        while at < len(text):
            parts, end = v.parts.findall(text, at, at + stretch), at + stretch
            if end < len(text):
                # The last part may go on, so paths meet before it.
                if len(parts) == 1:
                    stretch *= 2
                    continue
                end -= len(parts.pop())
            yield self._known(parts)
            at, stretch = end, STRETCH

    def _known(self, parts: list[str]) -> list[int]:
        """The ids of parts in a row; those met before need no search."""
        out: list[int] = []
        words = self.words
        for word in parts:
            ids = words.get(word)
            if ids is None:
                ids = self.older.get(word)
                if ids is None:
                    ids = tuple([i for part in self.stream(word) for i in part])
                if len(word) <= REMEMBERED_LENGTH:
                    if len(words) >= REMEMBERED_WORDS:
                        self.older, self.words = words, {}
                        words = self.words
                    words[word] = ids
            out += ids
        return out

    def stream(self, text: str) -> Iterator[list[int]]:
        """Yield the best ids of ``text``, each part as soon as it is final."""
        longest, size = self.vocabulary.longest, len(text)
        # For each boundary from ``done`` on: the score of the best path to it,
        # and the length and id of that path's last piece.
        scores, lengths, pieces = [0.0], [0], [-1]
        done, check_at = 0, 4 * longest
        for start in range(size):
            if start - done >= check_at:
                if meet := self._meeting(scores, lengths, start - done):
                    yield self._path(text, done, lengths, pieces, meet)
                    del scores[:meet], lengths[:meet], pieces[:meet]
                    done, check_at = done + meet, 4 * longest
                else:
                    check_at *= 2
            at = start - done
            if len(scores) <= at + longest:
                scores += [-math.inf] * (2 * longest)
                lengths += [0] * (2 * longest)
                pieces += [-1] * (2 * longest)
            before, inner, end, single = scores[at], self.tree, at, False
            for char in text[start:start + longest]:
                if char not in inner:
                    break
                inner, gain, piece = inner[char]
                end += 1
                if piece >= 0:
                    single = single or end == at + 1
                    if before + gain > scores[end]:
                        scores[end], lengths[end], pieces[end] = before + gain, end - at, piece
            if not single and before + self.unknown_score > scores[at + 1]:
                scores[at + 1], lengths[at + 1], pieces[at + 1] = before + self.unknown_score, 1, -1
        if done < size:
            yield self._path(text, done, lengths, pieces, size - done)

    def _meeting(self, scores: list[float], lengths: list[int], at: int) -> int:
        """The last boundary that every path which can still win goes through."""
        alive = {p for p in range(at, len(scores)) if scores[p] > -math.inf}
        while len(alive) > 1:
            last = max(alive)
            alive.remove(last)
            alive.add(last - lengths[last])
        return alive.pop()

    def _path(self, text: str, done: int, lengths: list[int], pieces: list[int], end: int) -> list[int]:
        path: list[int] = []
        while end:
            if pieces[end] >= 0:
                path.append(pieces[end])
            elif self.vocabulary.bytes_at:
                path += [self.vocabulary.bytes_at[b] for b in reversed(text[done + end - 1].encode())]
            else:
                path.append(self.vocabulary.unknown)
            end -= lengths[end]
        return path[::-1]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; control ids have none."""
        texts = [self.texts[i] for i in ids]
        if None in texts:
            byte_of = {piece: bytes([b]) for b, piece in enumerate(self.vocabulary.bytes_at)}
            text = b"".join([byte_of[i] if t is None else t.encode()
                             for i, t in zip(ids, texts)]).decode("utf-8", "replace")
        else:
            text = "".join(texts)
        return text[1:] if self.vocabulary.leading_space and text.startswith(" ") else text


def encode_pieces(docs: DataFrame, vocabulary: PieceVocabulary, text_col: str = "text",
                  into: str = "pieces") -> DataFrame:
    """Add ``into``: a struct of the ids, their number, and whether decoding them gives the text.

    A null text has null ids; an empty one has no ids.  The only texts that
    don't come back exactly are those that hold the space mark U+2581 itself.
    """

    docs = docs.drop(into)
    text_at = docs.columns.index(text_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(vocabulary)
        for batch in batches:
            # A few texts at a time: ids take several times the memory of their text.
            for part in (batch.slice(at, ROWS_AT_ONCE) for at in range(0, batch.num_rows, ROWS_AT_ONCE)):
                texts = part.column(text_at).to_pylist()
                ids = [None if t is None else np.array(encoder.encode(t), dtype=np.int32) for t in texts]
                exact = [None if i is None else encoder.decode(i.tolist()) == t for i, t in zip(ids, texts)]
                found = pa.StructArray.from_arrays(
                    [pa.array(ids, pa.list_(pa.int32())), pa.array([0 if i is None else len(i) for i in ids], pa.int32()),
                     pa.array(exact, pa.bool_())], ["ids", "n_ids", "exact"])
                yield pa.RecordBatch.from_arrays([*part.columns, found], [*part.schema.names, into])

    kind = T.StructType.fromDDL("ids array<int>, n_ids int, exact boolean")
    return docs.mapInArrow(encode, T.StructType([*docs.schema.fields, T.StructField(into, kind)]))


def decode_pieces(rows: DataFrame, vocabulary: PieceVocabulary, ids_col: str = "ids",
                  into: str = "decoded") -> DataFrame:
    """Add the text of each row's ids; null ids have a null text."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = PieceEncoder(vocabulary)
        for ids in batches:
            yield pd.Series([None if i is None else encoder.decode(list(i)) for i in ids], dtype=object)

    return rows.withColumn(into, decode(F.col(ids_col)))


def default_model_path() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def run_document_pieces(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The piece ids of every whole document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    vocabulary = PieceVocabulary.load(model_path or default_model_path())
    return encode_pieces(docs, vocabulary).select("doc_id", "pieces.*")


def add_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their piece ids in the column piece_ids."""
    found = encode_pieces(docs.drop("piece_ids"), PieceVocabulary.load(default_model_path()), into="__pieces")
    return found.withColumn("piece_ids", F.col("__pieces.ids")).drop("__pieces")
