"""Packs tokenised documents into as few training sequences as it can.

A plan is made from the number of pieces of each length alone, so it stays small
however many documents there are.  Large lengths are put into groups of equal
cardinality and rounded up to the longest of their group.  For these few sizes,
full combinations are chosen and repeated; real pieces then take the rounded
places.  Small pieces go where they fit best.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streetflow.llm.store import kept, read_table

SIZE = 4096
END_ID = 1
# Lengths above one of these parts of a sequence are large (the better plan counts); they form so many groups.
LARGE_PARTS, GROUPS = (3, 8), 800
# Words whose ids a task remembers before it starts anew.
REMEMBERED_WORDS = 500_000
ROWS_AT_ONCE, WORDS_AT_ONCE = 256, 64
# Python parts words at these characters, the tokenizer doesn't.
NOT_SPACE = "\x1c\x1d\x1e\x1f"
END_MARKS = ".,;:!?)"


class WordEncoder:
    """Ids of whole texts, as little-endian bytes, by a tokenizer that drops white space and joins no words.

    Such a tokenizer gives a text the ids of its words in a row, so each word is
    encoded once and then looked up.
    """

    def __init__(self, path: str):
        # Spark already runs a task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        ends = [i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.ends[ends] = True
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def _learn(self, words: set[str]) -> None:
        """Encode new words; marks at their ends are encoded apart, as no id reaches from letters to marks."""
        known, bare, marked, rest = self.known, set(), [], []
        for word in words:
            head = word.rstrip(END_MARKS)
            if not head.isalpha():
                rest.append(word)
                continue
            if head not in known:
                bare.add(head)
            if len(head) < len(word):
                marked.append((word, head, word[len(head):]))
        # Each run of letters ends with an end-of-word id, so many can share a text.
        letters = list(bare)
        groups = [letters[i:i + WORDS_AT_ONCE] for i in range(0, len(letters), WORDS_AT_ONCE)]
        for group, found in zip(groups, self._batch([" ".join(g) for g in groups])):
            ids = np.array(found.ids, dtype="<u4")
            cuts = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
            if len(cuts) == len(group):
                data = ids.tobytes()
                known.update(zip(group, [data[a:b] for a, b in zip([0, *cuts], cuts)]))
            else:
                rest += group
        rest += {marks for _, _, marks in marked if marks not in known}
        known.update(zip(rest, [np.array(e.ids, dtype="<u4").tobytes() for e in self._batch(rest)]))
        known.update([(word, known[head] + known[marks]) for word, head, marks in marked])

    def _batch(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        # Case doesn't matter to the tokenizer; outside ASCII it has its own rules for it.
        parts = [None if any(c in t for c in NOT_SPACE) else (t.lower() if t.isascii() else t).split() for t in texts]
        if new := set().union(*filter(None, parts)).difference(self.known):
            self._learn(new)
        return [self._ids(t).tobytes() if p is None else b"".join(map(self.known.__getitem__, p))
                for t, p in zip(texts, parts)]


def cut_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                  size: int = SIZE, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """(id, piece, start, length, ids_crc32) for each piece of at most ``size`` ids; ``with_ids`` adds the ids.

    A document is its text's ids and then ``end_id``; null and empty texts have
    only that.  Repeated rows each have their own pieces.
    """
    schema = "id {}, piece int, start long, length long, ids_crc32 long".format(docs.schema[id_col].dataType.simpleString())
    columns = ["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = WordEncoder(tokenizer_path), np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                part, found = batch[at:at + ROWS_AT_ONCE], []
                for own, ids in zip(part["id"], encoder.encode([t or "" for t in part["text"]])):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * size)):
                        inside = ids[start:start + 4 * size]
                        found.append((own, piece, start // 4, len(inside) // 4, zlib.crc32(inside))
                                     + ((np.frombuffer(inside, dtype="<i4"),) if with_ids else ()))
                yield pd.DataFrame(found, columns=columns)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(cut, schema + ", ids array<int>" * with_ids)


def _best_fill(sizes: list[int], left: list[int], room: int) -> list[int]:
    """How many of each size to take, at most ``left``, so that they fill ``room`` best."""
    reached = np.zeros(room + 1, dtype=bool)
    reached[0] = True
    # The size that first reached each sum.
    last = np.full(room + 1, -1)
    for k, (size, n) in enumerate(zip(sizes, left)):
        fresh = reached
        for _ in range(min(n, room // size)):
            moved = np.zeros_like(reached)
            moved[size:] = fresh[:-size] if size else fresh
            fresh = moved & ~reached
            if not fresh.any():
                break
            last[fresh] = k
            reached = reached | fresh
    taken, at = [0] * len(sizes), int(np.flatnonzero(reached)[-1])
    while at:
        taken[last[at]] += 1
        at -= sizes[last[at]]
    return taken


def _place_large(counts: dict[int, int], size: int) -> list[tuple[int, list[int]]]:
    """(how many, lengths) of sequences that hold all pieces of ``counts``."""
    lengths = sorted(counts, reverse=True)
    share = max(1, -(-sum(counts.values()) // GROUPS))
    groups: list[list[list[int]]] = []
    held = share
    for length in lengths:
        n = counts[length]
        while n:
            if held == share:
                groups.append([])
                held = 0
            take = min(n, share - held)
            groups[-1].append([length, take])
            n, held = n - take, held + take
    sizes, left = [g[0][0] for g in groups], [sum(n for _, n in g) for g in groups]
    placed = []
    for first in range(len(groups)):
        while left[first]:
            # The longest that is left, and what fills the rest best.
            left[first] -= 1
            taken = _best_fill(sizes, left, size - sizes[first])
            left[first] += 1
            taken[first] += 1
            times = min(left[k] // n for k, n in enumerate(taken) if n)
            places = [k for k, n in enumerate(taken) for _ in range(n)]
            for k in places:
                left[k] -= times
            # Real pieces take the places, in runs of equal sequences.
            queues = [_take(groups[k], times) for k in places]
            while times:
                run = min(q[0][1] for q in queues)
                placed.append((run, [q[0][0] for q in queues]))
                for q in queues:
                    q[0][1] -= run
                    if not q[0][1]:
                        q.pop(0)
                times -= run
    return placed


def _take(group: list[list[int]], n: int) -> list[list[int]]:
    """Remove the first ``n`` pieces of a group, as [length, number] runs."""
    taken = []
    while n:
        some = min(n, group[0][1])
        taken.append([group[0][0], some])
        group[0][1] -= some
        if not group[0][1]:
            group.pop(0)
        n -= some
    return taken


def plan_sequences(counts: dict[int, int], size: int = SIZE) -> list[tuple[int, list[int]]]:
    """(how many, lengths) of sequences that hold ``counts[length]`` pieces of each length up to ``size``."""
    return min((_plan(counts, size, size // part) for part in LARGE_PARTS), key=lambda plan: sum(n for n, _ in plan))


def _plan(counts: dict[int, int], size: int, bound: int) -> list[tuple[int, list[int]]]:
    """Place the pieces longer than ``bound`` by groups, then each other one where it fits best."""
    # Sequences by the room they have left: how many, and their lengths as linked pairs.
    rooms: dict[int, list[tuple[int, tuple]]] = {}
    open_: list[int] = []

    def add(room: int, n: int, inside: tuple) -> None:
        if room not in rooms:
            rooms[room] = []
            insort(open_, room)
        rooms[room].append((n, inside))

    for n, lengths in _place_large({k: n for k, n in counts.items() if k > bound}, size):
        inside: tuple = ()
        for length in lengths:
            inside = (length, inside)
        add(size - sum(lengths), n, inside)
    for length in sorted((k for k in counts if k <= bound), reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(open_, length)
            if at == len(open_):
                add(size, -(-left // (size // length)), ())
                continue
            room = open_[at]
            n, inside = rooms[room].pop()
            if n > left:
                rooms[room].append((n - left, inside))
            if not rooms[room]:
                del rooms[room], open_[at]
            add(room - length, min(n, left), (length, inside))
            left -= min(n, left)
    plan = []
    for n, inside in (s for of in rooms.values() for s in of):
        lengths = []
        while inside:
            lengths.append(inside[0])
            inside = inside[1]
        if lengths:
            plan.append((n, lengths))
    return plan


def pack_pieces(pieces: DataFrame, length_col: str = "length", size: int = SIZE) -> DataFrame:
    """Add sequence_id and offset: each row's sequence of at most ``size`` and its place there.

    Rows have lengths from 1 to ``size``.  Rows of one length are interchangeable:
    they are numbered across all tasks, and the plan says where each number goes.
    """
    rows = kept(pieces.withColumns({"__part": F.spark_partition_id(), "__row": F.monotonically_increasing_id()}), "pieces")
    by_part = kept(rows.groupBy("__part", F.col(length_col).alias("__length")).agg(F.count("*").alias("n")), "pieces")
    counts = {r["__length"]: r["n"] for r in by_part.groupBy("__length").agg(F.sum("n").alias("n")).collect()}
    used: Counter = Counter()
    places, sequence = [], 0
    for n, lengths in plan_sequences(counts, size):
        offset = 0
        for length in lengths:
            places.append((length, used[length], sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    plan = np.array(sorted(places), dtype=np.int64).reshape(-1, 4)
    # One number for length and rank, so that one search finds a row's place.
    starts = (plan[:, 0] << 48) + plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        found = plan[np.searchsorted(starts, (length.to_numpy() << 48) + rank.to_numpy(), side="right") - 1]
        return pd.DataFrame({"sequence_id": found[:, 2] + rank.to_numpy() - found[:, 1], "offset": found[:, 3]})

    earlier = Window.partitionBy("__length").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select(F.col("__part").alias("__of"), "__length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__before"))
    inside = Window.partitionBy("__part", length_col).orderBy("__row")
    ranked = (rows.withColumn("__nth", F.row_number().over(inside) - 1)
              .join(before, (F.col("__part") == F.col("__of")) & (F.col(length_col) == F.col("__length"))))
    placed = ranked.withColumn("__place", place(F.col(length_col).cast("long"), (F.col("__nth") + F.col("__before")).cast("long")))
    return placed.select(*pieces.columns, "__place.sequence_id", "__place.offset")


def default_tokenizer_path() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def run_document_packing(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """The sequence and place of every document's pieces, for training on sequences of 4,096 ids."""
    pieces = cut_documents(read_table(spark, data_dir, "documents"), tokenizer_path or default_tokenizer_path())
    return pack_pieces(pieces).withColumnRenamed("id", "doc_id")
