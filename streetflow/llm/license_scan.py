"""Licence scan with a generalised suffix automaton of licence wordings.

The automaton knows every run of words in any of the notices.  Reading a text
word by word, it gives the longest run that ends at each word (the matching
statistics).  Long runs that follow each other in one notice are chained, and a
chain that covers enough of the notice, and the words that tell it from its
relatives, labels the text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetflow.llm.license_texts import NOTICES, PHRASES
from streetflow.llm.store import read_table

# ASCII letters (as lower case), digits and all other characters' bytes make
# up words; other ASCII characters part them.
_WORD_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                    for b in range(256))


def license_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


@dataclass
class State:
    """A class of word runs that end at the same places of the notices."""

    length: int
    shorter: int
    after: dict[bytes, int] = field(default_factory=dict)
    ends: list[tuple[int, int]] = field(default_factory=list)


@dataclass
class Span:
    """A stretch of a text that follows a notice: words start to end, ``covered`` of the notice's words.

    ``runs`` has the places (from, to) in the notice of the runs that make it up.
    """

    notice: int
    start: int
    end: int
    reached: int
    covered: int
    runs: list[tuple[int, int]] = field(default_factory=list)


class LicenseScanner:
    def __init__(self, notices: dict[str, list[str]] = NOTICES, phrases: dict[str, str] = PHRASES,
                 min_run: int = 4, min_cover: float = 0.6, max_gap: int = 20):
        self.labels = [label for label, texts in notices.items() for _ in texts]
        self.notices = [license_words(t) for texts in notices.values() for t in texts]
        # Places (from, to) of the words in braces; each must be inside one run.
        self.telling = [[(len(license_words(t[:m.start()])), len(license_words(t[:m.end()]))) for m in re.finditer(r"\{[^}]*\}", t)]
                        for texts in notices.values() for t in texts]
        self.min_run, self.min_cover, self.max_gap = min_run, min_cover, max_gap
        self.phrases = {}
        for phrase, label in phrases.items():
            words = license_words(phrase)
            self.phrases.setdefault(words[-1], []).append((words, label))
        self.states = [State(0, -1)]
        for notice, words in enumerate(self.notices):
            self._add(notice, words)
        # A state's places are also places of every shorter run it ends with.
        for i in sorted(range(1, len(self.states)), key=lambda i: -self.states[i].length):
            if (up := self.states[i].shorter) > 0:
                self.states[up].ends += self.states[i].ends
        for state in self.states:
            state.ends = sorted(set(state.ends))

    def _add(self, notice: int, words: list[bytes]) -> None:
        last = 0
        for at, word in enumerate(words, 1):
            last = self._extend(last, word)
            self.states[last].ends.append((notice, at))

    def _extend(self, last: int, word: bytes) -> int:
        """The state of the run ``last`` with ``word`` after it, made if it is new."""
        states = self.states
        known = states[last].after.get(word)
        if known is not None and states[known].length == states[last].length + 1:
            return known
        if known is None:
            states.append(State(states[last].length + 1, 0))
            new, at = len(states) - 1, last
            while at >= 0 and word not in states[at].after:
                states[at].after[word] = new
                at = states[at].shorter
            if at >= 0:
                states[new].shorter = self._apart(at, word)
            return new
        return self._apart(last, word)

    def _apart(self, at: int, word: bytes) -> int:
        """The state of exactly the run at ``at`` plus ``word``, parted from longer runs if need be."""
        states = self.states
        longer = states[at].after[word]
        if states[longer].length == states[at].length + 1:
            return longer
        states.append(State(states[at].length + 1, states[longer].shorter, dict(states[longer].after)))
        new = len(states) - 1
        states[longer].shorter = new
        while at >= 0 and states[at].after.get(word) == longer:
            states[at].after[word] = new
            at = states[at].shorter
        return new

    def runs(self, words: list[bytes]):
        """(end, length, state) of every longest run of at least min_run words."""
        states, root = self.states, self.states[0].after
        at = length = 0
        for i, word in enumerate(words):
            if not at and word not in root:
                continue
            after = states[at].after.get(word)
            if after is None:
                if length >= self.min_run:
                    yield i, length, at
                while at and word not in states[at].after:
                    at = states[at].shorter
                length = states[at].length
                after = states[at].after.get(word)
                if after is None:
                    continue
            at, length = after, length + 1
        if length >= self.min_run:
            yield len(words), length, at

    def spans(self, words: list[bytes]) -> list[Span]:
        """Chains of runs that go forward in one notice, with at most max_gap foreign words between."""
        open_, done = {}, []
        for end, length, state in self.runs(words):
            places: dict[int, list[int]] = {}
            for notice, reached in self.states[state].ends:
                places.setdefault(notice, []).append(reached)
            for notice, reaches in places.items():
                span = open_.get(notice)
                if span and end - length - span.end <= self.max_gap:
                    later = next((r for r in reaches if r > span.reached), None)
                    if later is not None:
                        span.covered += min(length, later - span.reached)
                        span.end, span.reached = end, later
                        span.runs.append((later - length, later))
                        continue
                if span:
                    done.append(span)
                open_[notice] = Span(notice, end - length, end, reaches[0], length, [(reaches[0] - length, reaches[0])])
        return [s for s in [*done, *open_.values()]
                if s.covered >= self.min_cover * len(self.notices[s.notice])
                and all(any(a <= start and end <= b for a, b in s.runs) for start, end in self.telling[s.notice])]

    def scan(self, text: str | None) -> dict:
        words = license_words(text)
        starts, base = [], set()
        for i, word in enumerate(words):
            if word in self.phrases:
                for phrase, label in self.phrases[word]:
                    start = i + 1 - len(phrase)
                    if start >= 0 and words[start:i + 1] == phrase:
                        starts.append(start)
                        base.add(label)
        spans = self.spans(words)
        cover = max((s.covered / len(self.notices[s.notice]) for s in spans), default=0.0)
        return {"n_words": len(words), "n_base": len(starts), "first_word": min(starts, default=None),
                "last_word": max(starts, default=None), "base_labels": ",".join(sorted(base)),
                "labels": ",".join(sorted(base | {self.labels[s.notice] for s in spans})),
                "score": 1.0 if starts else min(1.0, cover),
                "spans": [{"label": self.labels[s.notice], "start": s.start, "end": s.end,
                           "covered": s.covered / len(self.notices[s.notice])} for s in spans]}


SCAN_TYPE = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
             "score double, spans array<struct<label: string, start: int, end: int, covered: double>>")


def scan_licenses(docs: DataFrame, scanner: LicenseScanner | None = None, text_col: str = "text",
                  into: str = "license") -> DataFrame:
    """Add ``into``: a struct of what the scan of each whole text found.

    Phrases that name a licence count at all their places.  Null and empty
    texts have no words, no labels and score 0.
    """
    scanner = scanner or LicenseScanner()

    @F.pandas_udf(SCAN_TYPE)
    def scan(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([scanner.scan(t) for t in texts], dtype=object,
                             columns=[c.split()[0] for c in SCAN_TYPE.split(", ", 7)])
        for c in ("first_word", "last_word"):
            found[c] = found[c].astype("Int64")
        return found

    return docs.withColumn(into, scan(F.col(text_col)))


def run_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every whole document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs).select("doc_id", "license.*")
