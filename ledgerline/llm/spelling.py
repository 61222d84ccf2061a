"""Spelling variants of a corpus: frequent words one letter away from rarer ones.

The vocabulary is a minimised acceptor, a graph of letters in which words share
equal beginnings and ends. Composed with a transducer that makes one edit, and
with the acceptor again, it accepts just the pairs of words that are one edit
apart. An edit leaves the first or the last half of two words alike, so the words
that share a half form a partition with an initial state of its own, and tasks
compose small acceptors however large the vocabulary is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import lower_ascii
from ledgerline.plans.workspace import materialize

LETTERS = r"[A-Za-zÀ-ÿ]+"

#: Code points and occurrences that a word needs to count, and how many times
#: more frequent than a word its form must be.
SHORTEST, LEAST, TIMES = 6, 5, 5


class Acceptor:
    """The smallest deterministic automaton that accepts the given words.

    ``edges[state]`` maps a letter to the next state and ``final[state]`` tells
    whether a word may end there; states with the same continuations are one.
    """

    def __init__(self, words: list[str]):
        self.edges: list[dict[str, int]] = [{}]
        self.final = [False]
        self._known: dict[tuple, int] = {}
        path, last = [0], ""
        for word in sorted(words):
            shared = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
            self._settle(path, last, shared)
            for letter in word[shared:]:
                self.edges.append({})
                self.final.append(False)
                self.edges[path[-1]][letter] = len(self.edges) - 1
                path.append(len(self.edges) - 1)
            self.final[path[-1]] = True
            last = word
        self._settle(path, last, 0)

    def _settle(self, path: list[int], word: str, depth: int) -> None:
        """Replace the states of ``path`` below ``depth`` by equal known ones."""
        while len(path) > depth + 1:
            state = path.pop()
            same = self._known.setdefault((self.final[state], *self.edges[state].items()), state)
            self.edges[path[-1]][word[len(path) - 1]] = same

    def common(self, a: int, b: int) -> Iterator[str]:
        """The continuations that are accepted from both states."""
        open_ = [(a, b, "")]
        while open_:
            a, b, text = open_.pop()
            if self.final[a] and self.final[b]:
                yield text
            there = self.edges[b]
            open_ += [(next_, there[letter], text + letter) for letter, next_ in self.edges[a].items() if letter in there]

    def one_edit_pairs(self) -> set[tuple[str, str]]:
        """All pairs of accepted words that differ by one inserted, deleted or
        replaced letter, in both orders. Up to the edit both words take the same
        path; behind it both must go on alike."""
        pairs = set()
        open_ = [(0, "")]
        while open_:
            state, text = open_.pop()
            ways = list(self.edges[state].items())
            for i, (letter, next_) in enumerate(ways):
                open_.append((next_, text + letter))
                for end in self.common(next_, state):
                    pairs.add((text + letter + end, text + end))
                for other, other_next in ways[i + 1 :]:
                    for end in self.common(next_, other_next):
                        pairs.add((text + letter + end, text + other + end))
        return pairs | {(b, a) for a, b in pairs}


def vocabulary(docs: DataFrame, shortest: int = SHORTEST, least: int = LEAST) -> DataFrame:
    """The words of all texts (runs of Latin letters, A to Z in lower case) with
    their number n, if long and frequent enough."""
    runs = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(LETTERS), F.lit(0))
    words = docs.select(F.explode(runs).alias("word")).where(F.length("word") >= shortest)
    return words.groupBy(lower_ascii(F.col("word")).alias("word")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of ``words`` (word, n) one edit apart, in both orders: word,
    near and near_n."""
    # Of two words one edit apart, the longer with ``most`` letters, either the
    # first most / 2 letters agree or the last most - most / 2.
    most = F.explode(F.array(F.length("word"), F.length("word") + 1))
    half = F.floor(F.col("most") / 2).cast("int")
    first = F.struct(F.lit("first").alias("side"), F.substring("word", F.lit(1), half).alias("half"))
    last = F.struct(F.lit("last").alias("side"), F.right("word", F.col("most") - half).alias("half"))
    keyed = words.select("word", "n", most.alias("most")).select("most", F.explode(F.array(first, last)).alias("k"), "word", "n")
    dealt = keyed.select("most", "k.side", "k.half", "word", "n").repartition("most", "side", "half")
    ordered = dealt.sortWithinPartitions("most", "side", "half")

    def composed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        out: list[tuple[str, str, int]] = []
        for (_, side, half), members in groupby(rows, key=itemgetter(0, 1, 2)):
            number = {word: n for *_, word, n in members}
            if len(number) < 2:
                continue
            k = len(half)
            rest = {(word[k:] if side == "first" else word[:-k]): word for word in number}
            for a, b in Acceptor(list(rest)).one_edit_pairs():
                out.append((rest[a], rest[b], number[rest[b]]))
            if len(out) > 10_000:
                yield batch_of(out)
                out = []
        yield batch_of(out)

    def batch_of(rows: list[tuple[str, str, int]]) -> pa.RecordBatch:
        word, near, near_n = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(word, pa.string()), pa.array(near, pa.string()), pa.array(near_n, pa.int64())], ["word", "near", "near_n"])

    return ordered.mapInArrow(composed, "word string, near string, near_n bigint").distinct()


def roots(forms: DataFrame) -> DataFrame:
    """Where each word of ``forms`` (word, form) ends if forms are followed to
    the last: word and root. Every pass doubles the steps taken."""
    links = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(onward, "root", "left_semi").isEmpty():
            return links
        links = materialize(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame, shortest: int = SHORTEST, least: int = LEAST, times: int = TIMES) -> DataFrame:
    """Every word of the vocabulary with the more usual spelling it may stand for.

    Returns word, n (its occurrences), n_near (words one edit away), form (the
    most frequent of those, ties to the first in code-point order, if at least
    ``times`` as frequent as the word, else NULL), form_n (the form's occurrences)
    and root (the last form reached from the word, the word itself without one).
    NULL texts hold no words, texts may be of any length, repeated rows count
    each time, other columns are ignored, and an empty table gives an empty
    result.
    """
    words = materialize(vocabulary(docs, shortest, least), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    usual = -F.col("best.order") >= times * F.col("n")
    judged = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.order")).alias("form_n"),
    )
    judged = materialize(judged, "variants")
    found = judged.join(roots(judged.where("form is not null")), "word", "left")
    return found.select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
