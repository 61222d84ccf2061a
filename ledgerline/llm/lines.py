"""Keep one of all lines that are nearly the same, across all documents.

A line's character shingles are hashed into sixteen bins, and the smallest
hash of each bin is its signature. Lines whose signatures share a band of four
bins are in one list. There each line meets the list's most connected line and the
one next to it in the order of signatures; then lists that are still in several
components are searched for what is missing. Links are confirmed on the full shingle sets and joined by
distributed union-find, and each component keeps its first line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.plans.workspace import discard, materialize, setting

#: Bytes of a shingle, five characters in UTF-16; and of a character.
WIDTH, UNIT = 10, 2
#: Bins of a signature; numbers of 64 bits that tell most unlike lines apart.
BINS, WORDS = 16, 16
#: Products in the field of four elements, whose sum is exclusive or.
PRODUCT = ((0, 0, 0, 0), (0, 1, 2, 3), (0, 2, 3, 1), (0, 3, 1, 2))
#: The twenty bands: the lines of a plane whose sixteen points are the bins. Any
#: two bins share just one band. Signatures that differ in up to six bins always
#: share a band; at a similarity of 0.8, 99.5% of all pairs do, at 0.9 99.99%.
#: Each four bands in a row hold every bin once.
BANDS = [[4 * x + y for y in range(4)] for x in range(4)] + [
    [4 * x + (PRODUCT[slope][x] ^ start) for x in range(4)] for slope in range(4) for start in range(4)
]
BLANK = r"^[\x20\x09-\x0D]*$"


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with its place: document, hash of the text, line number."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("i", "line"))
    return rows.select(F.struct("doc_id", "version", "i").alias("place"), "line", F.xxhash64("line").alias("node"))


def _starts(units: Column) -> Column:
    """Where the shingles of a line in UTF-16 start; a shorter line is one shingle."""
    return F.sequence(F.lit(1), F.greatest(F.length(units) - (WIDTH - 1), F.lit(1)), F.lit(UNIT))


def _shingles(texts: DataFrame) -> DataFrame:
    """A row (node, hash) for each shingle of each line, repeats included."""
    coded = texts.select("node", F.encode("line", "UTF-16LE").alias("units"))
    placed = coded.select("node", "units", F.explode(_starts(F.col("units"))).alias("start"))
    return placed.select("node", F.xxhash64(F.substring("units", F.col("start"), F.lit(WIDTH))).alias("hash"))


def _set(line: Column) -> Column:
    """The hashes of a line's shingles. The encoded line is bound to a name
    first, or it would be encoded anew for each shingle."""
    return F.transform(
        F.array(F.encode(line, "UTF-16LE")),
        lambda units: F.transform(_starts(units), lambda i: F.xxhash64(F.substring(units, i, F.lit(WIDTH)))),
    )[0]


def _smallest() -> list[Column]:
    """The smallest hash of each bin, m0 to m15; -1 for an empty bin."""
    one, value = F.col("hash").bitwiseAND(BINS - 1), F.shiftrightunsigned("hash", 33).cast("int")
    return [F.coalesce(F.min(F.when(one == k, value)), F.lit(-1)).alias(f"m{k}") for k in range(BINS)]


def _signatures(texts: DataFrame) -> DataFrame:
    """The signature of each line: node, m0 to m15."""
    return _shingles(texts).groupBy("node").agg(*_smallest())


def _sketches(texts: DataFrame) -> DataFrame:
    """The signature of each line, the number of its distinct shingles (size), and
    64 * WORDS bits in w0 to w15, each telling whether the number of distinct
    shingles that hash to it is odd."""
    distinct = texts.select("node", F.explode(F.array_distinct(_set(F.col("line")))).alias("hash"))
    word, bit = F.shiftright("hash", 4).bitwiseAND(WORDS - 1), F.expr("shiftleft(1L, cast(shiftright(hash, 8) & 63 as int))")
    odd = [F.coalesce(F.bit_xor(F.when(word == k, bit)), F.lit(0)).cast("long").alias(f"w{k}") for k in range(WORDS)]
    return distinct.groupBy("node").agg(*_smallest(), F.count("*").cast("int").alias("size"), *odd)


def _lists(sketches: DataFrame, bands: range) -> DataFrame:
    """The lists of lines that share one of ``bands``, if of two or more lines:
    key, node and n, the list's length."""
    keys = []
    for k in bands:
        bins = [F.col(f"m{b}") for b in BANDS[k]]
        keys.append(F.when(F.greatest(*bins) >= 0, F.xxhash64(F.lit(k), *bins)))
    entries = sketches.select("node", F.explode(F.array(*keys)).alias("key")).where("key is not null")
    same = Window.partitionBy("key")
    return entries.withColumn("n", F.count("*").over(same)).where("n > 1")


def _differ(percent: int) -> int:
    """In how many bins the signatures of lines may differ that are compared. Of
    the pairs at the limit, one in thirty thousand differs in more."""
    share = percent / 100
    return round(BINS * (1 - share) + 4.25 * (BINS * share * (1 - share)) ** 0.5)


def _met(lists: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """Two pairs (a, b) for each member of a list at most: with the line that has
    most company in all its lists, as the original of many copies does, and with the
    line before it, when signatures are sorted from a bin on that differs by list."""
    bits = [F.shiftleft(F.col(f"m{k}").bitwiseAND(15).cast("long"), 4 * k) for k in range(BINS)]
    codes = signatures.select("node", reduce(Column.bitwiseOR, bits).alias("code"))
    known = lists.groupBy("node").agg(F.sum("n").alias("company")).join(codes, "node")
    turn = "4 * cast(pmod(key, 16) as int)"
    turned = F.expr(f"shiftleft(code, {turn}) | shiftrightunsigned(code, 64 - {turn})")
    members = lists.join(known, "node").select("key", "node", "company", turned.alias("code"))
    one = Window.partitionBy("key")
    ends = members.withColumns({
        "hub": F.max(F.struct("company", "node", "code")).over(one),
        "last": F.lag(F.struct("company", "node", "code")).over(one.orderBy("code", "node")),
    })
    pairs = ends.select("node", "code", F.explode(F.array("hub", "last")).alias("other"))
    d = "(code ^ other.code)"
    bins = f"({d} | shiftright({d}, 1) | shiftright({d}, 2) | shiftright({d}, 3)) & 1229782938247303441"
    pairs = pairs.where(f"node <> other.node and bit_count({bins}) <= {_differ(percent)}").select("node", F.col("other.node").alias("other"))
    return pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def _named(table: DataFrame, prefix: str) -> DataFrame:
    """``table`` with a prefix before all column names."""
    return table.select(*[F.col(c).alias(prefix + c) for c in table.columns])


def _close(percent: int) -> Column:
    """Whether the lines x and y may be similar by their sketches; true for all that are.

    Their bits differ in no more places than they have shingles that are not
    shared, and for similar lines those are few."""
    differ = reduce(Column.__add__, [F.bit_count(F.col(f"x_w{k}").bitwiseXOR(F.col(f"y_w{k}"))) for k in range(WORDS)])
    unshared = F.greatest(differ, F.abs(F.col("x_size") - F.col("y_size")))
    return (100 + percent) * unshared <= (100 - percent) * (F.col("x_size") + F.col("y_size"))


def _alike(x: str, y: str, percent: int) -> Column:
    """Whether two signatures, in columns with these prefixes, differ in few enough bins."""
    return reduce(Column.__add__, [(F.col(f"{x}m{k}") != F.col(f"{y}m{k}")).cast("int") for k in range(BINS)]) <= _differ(percent)


def _possible(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """``pairs`` without most of those that are not similar. ``texts`` are lines
    or their signatures."""
    signatures = texts if "m0" in texts.columns else _signatures(texts)
    kept = signatures.select("node", *[f"m{k}" for k in range(BINS)])
    one = pairs.join(_named(kept, "x_"), F.col("a") == F.col("x_node"))
    return one.join(_named(kept, "y_"), (F.col("b") == F.col("y_node")) & _alike("x_", "y_", percent)).select("a", "b")


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough, in whole numbers."""
    ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    lines = materialize(texts.select("node", "line").join(ends, "node", "left_semi"), "compared")
    # Comparing takes long for few bytes, so that Spark would give it too few tasks.
    spark = pairs.sparkSession
    spread = pairs.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "a", "b")
    both = spread.join(lines.toDF("a", "x"), "a").join(lines.toDF("b", "y"), "b")
    sets = both.select("a", "b", _set(F.col("x")).alias("x"), _set(F.col("y")).alias("y"))
    sizes = sets.select("a", "b", F.size(F.array_intersect("x", "y")).alias("shared"), F.size(F.array_union("x", "y")).alias("all"))
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        links = materialize(sizes.where(100 * F.col("shared") >= percent * F.col("all")).select("a", "b"), "links")
    discard(lines)
    return links


def _doubtful(lists: DataFrame, groups: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """The entries of ``lists`` whose line has a like signature in its list, but in
    another component."""
    labelled = lists.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = labelled.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    members = materialize(labelled.join(apart.select("key"), "key", "left_semi").join(signatures, "node"), "members")
    other = (F.col("x_key") == F.col("y_key")) & (F.col("x_component") != F.col("y_component")) & _alike("x_", "y_", percent)
    found = _named(members, "x_").join(_named(members, "y_"), other, "left_semi")
    found = materialize(found.select(F.col("x_key").alias("key"), F.col("x_node").alias("node")), "doubtful")
    discard(members)
    return found


def _apart(lists: DataFrame, groups: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of lines with close sketches that share one of ``lists``
    but no component."""
    labelled = lists.join(groups, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    parts = labelled.groupBy("key", "component").count().groupBy("key")
    largest = parts.agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("parts"))
    several = labelled.join(largest.where("parts > 1").drop("parts"), "key")
    members = materialize(several.join(sketches.select("node", "size", *[f"w{k}" for k in range(WORDS)]), "node"), "members")
    once = F.expr("x_component <> y_component and (y_component = y_largest or x_node < y_node)")
    near = _named(members.where("component <> largest"), "x_").join(
        _named(members, "y_"), (F.col("x_key") == F.col("y_key")) & once & _close(percent)
    )
    pairs = near.select(F.least("x_node", "y_node").alias("a"), F.greatest("x_node", "y_node").alias("b"))
    pairs = materialize(pairs.distinct(), "pairs")
    discard(members)
    return pairs


def _groups(texts: DataFrame, percent: int) -> DataFrame:
    """The component of every line that is similar to another: node, component.

    Each line first meets a few others, which connects most similar lines. Then,
    in lists that are still in several components, each line outside the list's
    largest component meets all lines of other components, so that no link
    between two components is lost. Only pairs with close sketches leave that search."""
    signatures = materialize(_signatures(texts), "signatures")
    met, longer = [], []
    # Four bands at a time, as their lists are many times what is left of them.
    for k in range(0, len(BANDS), 4):
        lists = materialize(_lists(signatures, range(k, k + 4)), "lists")
        met.append(materialize(_met(lists, signatures, percent), "met"))
        # In a list of two, both have met.
        longer.append(materialize(lists.where("n > 2").select("key", "node"), "longer"))
        discard(lists)
    pairs = materialize(_possible(reduce(DataFrame.unionByName, met).distinct(), signatures, percent), "pairs")
    discard(*met)
    links = _confirmed(pairs, texts, percent)
    groups = materialize(components(links), "components")
    lists = _doubtful(reduce(DataFrame.unionByName, longer), groups, signatures, percent)
    discard(signatures, pairs, *longer)
    if lists.isEmpty():
        return groups
    searched = _sketches(texts.join(lists.select("node").distinct(), "node", "left_semi"))
    sketches = materialize(searched.select("node", "size", *[f"w{k}" for k in range(WORDS)]), "sketches")
    found = _apart(lists, groups, sketches, percent)
    discard(lists, sketches)
    more = _confirmed(found, texts, percent)
    return groups if more.isEmpty() else materialize(components(links.unionByName(more)), "components")


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The lines of ``docs`` (doc_id, text) that repeat another line.

    Returns doc_id, version (a hash of the text), n_lines, n_removed and
    removed, the numbers (from 0) of lines to remove, one row for each distinct
    document with a text. Lines are alike when equal or from a Jaccard
    similarity of ``percent`` on; the line that stays has the smallest
    doc_id, then the smallest position. Lines without a word always stay.
    """
    docs = docs.select("doc_id", "text").where("text is not null")
    lines = _lines(docs).where(~F.col("line").rlike(BLANK))
    texts = materialize(lines.groupBy("node").agg(F.first("line").alias("line"), F.count("*").alias("copies")), "lines")
    groups = _groups(texts, percent)
    # Only lines that have copies or links can be removed.
    several = texts.select("node", "copies").join(groups, "node", "left").where("copies > 1 or component is not null")
    several = materialize(several.select("node", F.coalesce("component", "node").alias("component")), "groups")
    discard(texts)
    every = _lines(docs).select("place", "node", F.col("line").rlike(BLANK).alias("blank"))
    placed = materialize(every.join(several, "node", "left").drop("node"), "places")
    keepers = placed.where("component is not null").groupBy("component").agg(F.min("place").alias("keeper"))
    judged = placed.join(keepers, "component", "left").select(
        "place.*", (~F.col("blank") & (F.col("keeper") != F.col("place"))).alias("removed")
    )
    found = judged.groupBy("doc_id", "version").agg(
        (F.max("i") + 1).cast("long").alias("n_lines"), F.sort_array(F.collect_set(F.when(F.col("removed"), F.col("i")))).alias("removed")
    )
    return found.select("doc_id", "version", "n_lines", F.size("removed").cast("long").alias("n_removed"), "removed")


def without_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with the repeated lines taken out of their texts. Every row
    stays, with all its columns; a text may become empty, a NULL stays NULL."""
    found = repeated_lines(docs, percent).where("n_removed > 0").select(
        F.col("doc_id").alias("_doc"), F.col("version").alias("_version"), F.col("removed").alias("_removed")
    )
    rows = docs.select(F.struct("*").alias("_row"), F.xxhash64("text").alias("_hash"))
    joined = rows.join(found, (F.col("_row.doc_id") == F.col("_doc")) & (F.col("_hash") == F.col("_version")), "left")
    # The text is the lines between removed ones, so that long texts take one pass.
    r, edges = F.col("_removed"), F.col("_edges")
    parts = F.transform(
        F.sequence(F.lit(0), F.size(r)), lambda k: F.slice(F.col("_lines"), edges[k] + 2, edges[k + 1] - edges[k] - 1)
    )
    text = F.when(r.isNull(), F.col("_row.text")).otherwise(F.array_join(F.flatten(parts), "\n"))
    split = joined.withColumn("_lines", F.when(r.isNotNull(), F.split("_row.text", "\n")))
    cut = split.withColumn("_edges", F.concat(F.array(F.lit(-1)), r, F.array(F.size("_lines"))))
    return cut.withColumn("_text", text).select(
        *[F.col("_text").alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns]
    )
