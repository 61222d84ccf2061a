"""Find credentials in texts: patterns, and random strings by their letters.

Two character Markov models, one of random strings and one of ordinary
identifiers, are compared on every long run of key characters. Where the
log-likelihood ratio speaks for the random model, the run is a secret.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of secrets with a pattern of their own, in the order of ties.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Runs that the models judge, and their parts between slashes; they must hold a letter.
RUN, PART = re.compile(r"[A-Za-z0-9+/_=-]{12,}"), re.compile(r"[A-Za-z0-9+_=-]{12,}")
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"

#: Mean log-likelihood ratio for each pair of characters from which a run is a secret.
LIMIT = 2.0


def train(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each pair of characters, random to ordinary.

    ``samples`` has text and is_secret; NULL rows are ignored. Pairs are
    counted by Spark; the table has one row and column per character. Rare
    pairs lean on how often their second character occurs; in a class without
    samples all pairs have the same chance.
    """
    known = samples.where("text is not null and is_secret is not null")
    at = F.explode(F.sequence(F.lit(1), F.greatest(F.length("text") - 1, F.lit(1))))
    pairs = known.select("is_secret", F.col("text"), at.alias("i")).select("is_secret", F.substring("text", F.col("i"), F.lit(2)).alias("pair"))
    counts = np.zeros((2, len(LETTERS), len(LETTERS)))
    allowed = F.col("pair").rlike("^[A-Za-z0-9+/_=-]{2}$")
    for secret, pair, n in pairs.where(allowed).groupBy("is_secret", "pair").count().collect():
        counts[int(secret), LETTERS.index(pair[0]), LETTERS.index(pair[1])] += n
    single = counts.sum(axis=1, keepdims=True) + 0.5
    single /= single.sum(axis=2, keepdims=True)
    chance = np.log((counts + 5 * single) / (counts.sum(axis=2, keepdims=True) + 5))
    return chance[1] - chance[0]


def score(text: str, ratios: np.ndarray) -> float:
    """Mean log-likelihood ratio for each pair of characters of ``text``."""
    at = [LETTERS.index(c) for c in text]
    return float(ratios[at[:-1], at[1:]].mean()) if len(at) > 1 else 0.0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the pattern matches, in order."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def random_spans(text: str, ratios: np.ndarray, limit: float, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(start, kind, end) of runs that look random and touch no span in
    ``taken``. Where a whole run doesn't, as in a path that ends in a key, its
    parts between slashes are judged."""

    def is_secret(a: int, b: int) -> bool:
        x = text[a:b]
        return any(c.isalpha() for c in x) and all(b <= s[0] or s[2] <= a for s in taken) and score(x, ratios) > limit

    spans = []
    for m in RUN.finditer(text):
        if is_secret(*m.span()):
            spans.append((m.start(), 3, m.end()))
        elif "/" in m[0]:
            spans += [(p.start(), 3, p.end()) for p in PART.finditer(text, *m.span()) if is_secret(*p.span())]
    return spans


def find_secrets(docs: DataFrame, ratios: np.ndarray, limit: float = LIMIT) -> DataFrame:
    """The secrets of every row of ``docs`` (doc_id, text): doc_id and spans,
    an array of kind, start and end (code points, end exclusive) by start,
    then in the order of KINDS. NULL and clean texts have an empty array. Runs
    found by the models are added where they touch no pattern's match.
    """
    element = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value in batch.column(1):
                text = value.as_py() or ""
                base = pattern_spans(text)
                free = random_spans(text, ratios, limit, base)
                out.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(base + free)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.list_(element))], ["doc_id", "spans"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(scanned, "doc_id bigint, spans array<struct<kind:string,start:bigint,end:bigint>>")


def labelled_runs(docs: DataFrame, most_docs: int = 20_000) -> DataFrame:
    """Labelled samples from documents: values assigned to credential names
    and digests in base 64 are random. Ordinary are long words of letters, paths
    and joined names made of the words and numbers with which a document begins,
    and UUIDs. At most about ``most_docs`` documents, picked by hash, are read."""
    share = min(1.0, most_docs / max(docs.count(), 1))
    part = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    assigned = F.regexp_extract_all(
        "text", F.lit(r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_=-]{12,})"""), F.lit(1)
    )
    key = F.col("doc_id").cast("string")
    digest = F.base64(F.unhex(F.sha2(key, 256)))
    long = F.regexp_extract_all("text", F.lit(r"(?<![A-Za-z0-9])([A-Za-z]{8,})(?![A-Za-z0-9])"), F.lit(1))
    names = F.regexp_extract_all(F.substring("text", 1, 400), F.lit(r"(?<![A-Za-z0-9])([A-Za-z]{2,}|[0-9]{1,4})(?![A-Za-z0-9])"), F.lit(1))
    joined = [F.array_join(names, "/"), F.array_join(F.transform(names, F.initcap), ""), F.upper(F.array_join(names, "_"))]
    uuid = F.regexp_replace(F.md5(key), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")

    def samples(texts: Column, is_secret: bool) -> DataFrame:
        return part.select(F.explode(texts).alias("text"), F.lit(is_secret).alias("is_secret"))

    secret = samples(assigned, True).unionByName(samples(F.array(digest), True))
    return secret.unionByName(samples(long, False)).unionByName(samples(F.array(*joined, uuid), False))
