"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles; a document's sketch is its smallest
``SKETCH`` hashes. Inverted lists of retained values bring documents together,
the sketch of their union estimates their similarity, and links are confirmed
on the full shingle sets. Long lists are read only in part; documents that they
leave unconnected are then searched exactly by their rarest shingles. Documents
with equal sets are one node throughout, so that exact copies never form pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.llm.words import keep_versions, lower_ascii, positions, words
from ledgerline.plans.workspace import discard, materialize

#: Hashes kept per document; values in a row that make a key of the lists;
#: neighbours with which a member of a list is compared.
SKETCH, RUN, NEAR = 48, 3, 1
#: Shingles read to learn which are common, and how often a common one occurs
#: among them. This only sets the order of the search, not what it finds.
SAMPLE, COMMON = 4_000_000, 16
#: Members of a long list that one part of it compares with all others.
PART = 1_000


def shingle_set(w: Column, width: int) -> Column:
    """The sorted 64-bit hashes of the distinct ``width``-word shingles of an
    array of words; a shorter text is one shingle, an empty one has none."""
    several = F.transform(positions(0, F.size(w) - width), lambda i: F.xxhash64(*[w[i + k] for k in range(width)]))
    return F.sort_array(
        F.array_distinct(
            F.when(F.size(w) == 0, F.array().cast("array<bigint>"))
            .when(F.size(w) < width, F.array(F.xxhash64(w)))
            .otherwise(several)
        )
    )


def _with_sets(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, version (a hash of the text), the shingle set, and ``node``, a hash that equal sets share."""
    w = docs.select("doc_id", F.xxhash64("text").alias("version"), words(lower_ascii(F.col("text"))).alias("w"))
    return w.select("doc_id", "version", shingle_set(F.col("w"), width).alias("set")).withColumn("node", F.xxhash64("set"))


def _postings(sets: DataFrame) -> DataFrame:
    """An entry for each run of retained values: key, node, n.

    At a similarity of 0.8 two sketches share a run of three but for about
    one pair in ten million. Where the sketch is the whole set, runs wrap
    around its end; then two such sets always share one.
    """
    s = F.col("sketch")
    m = F.size(s)
    starts = positions(0, F.when(F.col("n") <= SKETCH, m - 1).otherwise(m - RUN))
    entry = F.transform(starts, lambda i: F.xxhash64(*[s[(i + k) % m] for k in range(RUN)]))
    # Different sets of fewer than four shingles are never similar enough.
    return sets.where("n >= 4").select(F.explode(entry).alias("key"), "node", "n")


def _read_lists(batches: Iterator[pa.RecordBatch], least: float, near: int) -> Iterator[pa.RecordBatch]:
    """Pairs from sorted list entries: each member with the first member of
    its list and with its ``near`` next neighbours, if their sizes allow the similarity
    and they aren't known to be connected. Also names lists with more members
    than that covers, as (key, NULL). Only a few entries are held."""
    names = ("key", "node", "n", "component")
    held = {c: np.empty(0, np.int64) for c in names}
    first = None  # key, node, n, component and length so far of the list that is open
    for batch in batches:
        new = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in names}
        size = len(new["key"])
        if not size:
            continue
        old = len(held["key"])
        x = {c: np.concatenate([held[c], new[c]]) for c in names}
        key = new["key"]
        begins = np.r_[True, key[1:] != key[:-1]]
        start = np.maximum.accumulate(np.where(begins, np.arange(size), 0))
        head = {c: new[c][start] for c in names}
        rank = np.arange(size) - start
        if first is not None and key[0] == first["key"]:
            opening = start == 0
            for c in names:
                head[c] = np.where(opening, first[c], head[c])
            rank = np.where(opening, rank + first["length"], rank)
        found = [(head, new, rank > near)]
        for d in range(1, near + 1):
            lo = max(0, old - d)
            a = {c: x[c][lo : len(x["key"]) - d] for c in names}
            b = {c: x[c][lo + d :] for c in names}
            found.append((a, b, (a["key"] == b["key"]) & (np.arange(lo + d, len(x["key"])) >= old)))
        lefts, rights = [], []
        for a, b, ok in found:
            ok = ok & (a["component"] != b["component"])
            ok &= np.minimum(a["n"], b["n"]) >= least * np.maximum(a["n"], b["n"])
            lefts.append(np.minimum(a["node"], b["node"])[ok])
            rights.append(np.maximum(a["node"], b["node"])[ok])
        long = key[rank == near + 2]
        left, right = np.concatenate(lefts), np.concatenate(rights)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([left, long])),
                pa.array(np.concatenate([right, long]), mask=np.arange(len(left) + len(long)) >= len(left)),
            ],
            ["a", "b"],
        )
        first = {c: head[c][-1] for c in names} | {"length": rank[-1] + 1}
        held = {c: x[c][-near:] for c in names}


def _candidates(entries: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) and names of long lists (key, NULL) from list entries.

    Lists are dealt by key and order together, so that one with very many
    members spreads over tasks. All have one order: the members of a large
    group meet the same few others everywhere."""
    # The size limit leaves room for rounding; links are confirmed exactly.
    dealt = entries.withColumn("order", F.xxhash64("node")).repartitionByRange("key", "order").sortWithinPartitions("key", "order")
    read = dealt.select("key", "node", F.col("n").cast("long").alias("n"), F.col("node").alias("component")).mapInArrow(
        lambda batches: _read_lists(batches, similarity - 1e-9, NEAR), "a bigint, b bigint"
    )
    return materialize(read.distinct(), "candidates")


def _estimated(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Adds the similarity by union sketch and drops pairs far below the limit:
    by five standard deviations, about 0.3."""
    a = sets.select(F.col("node").alias("a"), F.col("sketch").alias("x"))
    b = sets.select(F.col("node").alias("b"), F.col("sketch").alias("y"))
    union = F.slice(F.sort_array(F.array_union("x", "y")), 1, SKETCH)
    both = pairs.join(a, "a").join(b, "b").withColumn("union", union)
    share = F.size(F.array_intersect(F.array_intersect("union", "x"), F.col("y"))) / F.size("union")
    slack = 5 * (similarity * (1 - similarity) / SKETCH) ** 0.5
    return both.select("a", "b", share.alias("share")).where(F.col("share") >= similarity - slack)


def _confirmed(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough, in whole numbers."""
    x = full.select(F.col("node").alias("a"), F.col("set").alias("x"))
    y = full.select(F.col("node").alias("b"), F.col("set").alias("y"))
    both = pairs.join(x, "a").join(y, "b").select(
        "a", "b", F.size(F.array_intersect("x", "y")).alias("shared"), (F.size("x") + F.size("y")).alias("sizes")
    )
    return both.where(100 * F.col("shared") >= percent * (F.col("sizes") - F.col("shared"))).select("a", "b")


def _crossing(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """The pairs whose ends aren't connected yet."""
    a = labels.select(F.col("node").alias("a"), F.col("component").alias("ca"))
    b = labels.select(F.col("node").alias("b"), F.col("component").alias("cb"))
    own = F.coalesce("ca", "a") != F.coalesce("cb", "b")
    return pairs.join(a, "a", "left").join(b, "b", "left").where(own).drop("ca", "cb")


def _rarest(batches: Iterator[pa.RecordBatch], common: np.ndarray, counts: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    """The shingles of each set (node, component, set) of which two similar
    sets always share one: with all shingles in one order, the rarest first,
    all but ``percent`` of the set, and one more. ``rest`` is how many of the
    set's shingles come from there on."""
    for whole in batches:
        for at in range(0, whole.num_rows, 256):
            batch = whole.slice(at, 256)
            n = batch.column(2).value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            values = batch.column(2).flatten().to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(n)), n)
            found = np.searchsorted(common, values)
            often = np.where(common[found] == values, counts[found], 0)
            rest = n[row] - (np.arange(len(row)) - (np.cumsum(n) - n)[row])
            first = rest >= -(-percent * n // 100)[row]
            values, row, rest = values[np.lexsort((values, often, row))][first], row[first], rest[first]
            node, component = (batch.column(k).to_numpy(zero_copy_only=False)[row] for k in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (values, node, component, n[row], rest)], ["key", "node", "component", "n", "rest"]
            )


def _unconnected_pairs(full: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of sets (node, component, set) of different components
    that may be similar enough; no pair that is gets lost.

    Similar sets share one of their rarest shingles, and at the first they
    share, enough must be left of both. In each list of sets with such a
    shingle, members outside the list's largest component meet all members of
    other components. Long lists are dealt out in parts."""
    total = full.agg(F.sum(F.size("set"))).first()[0] or 0
    share = min(1.0, SAMPLE / max(total, 1))
    sample = full.where(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < int(share * 1_000_000))
    counted = sample.select(F.explode("set").alias("key")).groupBy("key").count().where(F.col("count") >= COMMON).toArrow()
    # The last value ends the search for values above all common ones.
    common = np.append(counted["key"].to_numpy(), np.iinfo(np.int64).max)
    counts = np.append(counted["count"].to_numpy(), 0)
    order = np.lexsort((-counts, common))
    common, counts = common[order], counts[order]
    every = materialize(
        full.select("node", "component", "set").mapInArrow(
            lambda batches: _rarest(batches, common, counts, percent), "key bigint, node bigint, component bigint, n bigint, rest bigint"
        ),
        "rarest",
    )
    several = every.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    apart = materialize(every.join(several.select("key"), "key", "left_semi"), "apart")
    discard(every)
    lists = apart.groupBy("key", "component").count().groupBy("key").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"),
        F.ceil(F.sum("count") / PART).cast("int").alias("parts"),
    )
    members = materialize(apart.join(lists, "key"), "members")
    x = members.where("component <> largest").select(
        "key", F.pmod(F.xxhash64("node"), "parts").cast("int").alias("part"),
        F.col("node").alias("u"), F.col("component").alias("c"), F.col("n").alias("m"), F.col("rest").alias("left"),
    )
    y = members.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    enough = (100 + percent) * F.least("left", "rest") >= percent * (F.col("m") + F.col("n"))
    once = (F.col("component") == F.col("largest")) | (F.col("u") < F.col("node"))
    met = x.join(y, ["key", "part"]).where((F.col("c") != F.col("component")) & once & enough)
    pairs = materialize(met.select(F.least("u", "node").alias("a"), F.greatest("u", "node").alias("b")).distinct(), "pairs")
    discard(apart, members)
    return pairs


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates of every row of ``docs`` (doc_id, text).

    Texts are compared by their distinct ``width``-word shingles, A to Z in
    lower case, and linked from a Jaccard similarity of ``percent`` on.
    Returns doc_id, version, n_shingles, component_id (the smallest doc_id reachable by
    links) and kept (doc_id = component_id). Texts without words, NULL
    included, are linked with nothing. Rows that repeat a doc_id are judged
    by their own texts.

    Members of long lists that aren't connected by a first reading are compared
    in an exact search, so that no link between two groups is lost.
    """
    similarity = percent / 100
    docs = docs.select("doc_id", "text")
    head = F.slice("set", 1, SKETCH).alias("sketch")
    sketched = materialize(_with_sets(docs, width).select("doc_id", "version", "node", F.size("set").alias("n"), head), "sketches")
    sets = materialize(
        sketched.where("n > 0").groupBy("node").agg(
            F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("sketch").alias("sketch")
        ),
        "sets",
    )
    # Sketches take most of the space; from here on only those of distinct sets are read.
    all_rows = materialize(sketched.drop("sketch"), "rows")
    discard(sketched)
    entries = materialize(_postings(sets), "entries")
    read = _candidates(entries, similarity)
    long_lists = read.where("b is null").select(F.col("a").alias("key"))
    kept = materialize(entries.join(long_lists, "key", "left_semi"), "long_lists")
    discard(entries)

    def full_sets(nodes: DataFrame) -> DataFrame:
        texts = sets.join(nodes, "node", "left_semi").select("doc_id")
        found = _with_sets(docs.join(texts.distinct(), "doc_id", "left_semi"), width).join(nodes, "node", "left_semi")
        return materialize(found.dropDuplicates(["node"]).select("node", "set"), "full_sets")

    pairs = materialize(_estimated(read.where("b is not null"), sets, similarity), "pairs")
    discard(read)
    full = full_sets(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct())
    # Each document's likeliest partner first; most other pairs are then connected.
    best = pairs.groupBy("b").agg(F.max_by("a", F.struct("share", "a")).alias("a")).select("a", "b")
    links = materialize(_confirmed(best, full, percent), "links")
    labels = materialize(components(links), "components")
    more = materialize(_confirmed(_crossing(pairs.select("a", "b"), labels), full, percent), "links")
    if not more.isEmpty():
        links = links.unionByName(more)
        labels = materialize(components(links), "components")
    discard(full, pairs)

    labelled = kept.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = labelled.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    rest = materialize(labelled.join(apart, "key", "left_semi").select("node", "component").distinct(), "unconnected")
    if not rest.isEmpty():
        full = full_sets(rest.select("node"))
        pairs = _unconnected_pairs(full.join(rest, "node"), percent)
        more = materialize(_confirmed(_estimated(pairs, sets, similarity), full, percent), "links")
        if not more.isEmpty():
            labels = materialize(components(links.unionByName(more)), "components")
        discard(full, pairs)
    label = all_rows.select("doc_id", "version", "node", "n").join(labels, "node", "left").withColumn(
        "component", F.when(F.col("n") > 0, F.coalesce("component", "node"))
    )
    smallest = label.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    out = label.join(smallest, "component", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return out.select(
        "doc_id",
        "version",
        F.col("n").cast("long").alias("n_shingles"),
        "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group, with all its columns. Of rows
    that repeat the doc_id of a group's document, one stays."""
    kept = materialize(near_duplicates(docs, width, percent).where("kept").select("doc_id", "version", "n_shingles"), "kept")
    rows = keep_versions(docs, kept)
    repeated = kept.where("n_shingles > 0 and doc_id is not null").groupBy("doc_id").count().where("count > 1")
    return rows if repeated.isEmpty() else rows.dropDuplicates(["doc_id"])
