"""Text jobs against brute force over small rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.llm.lines import BANDS, _apart, _lists, _possible, _sketches, repeated_lines, without_repeated_lines
from ledgerline.llm.mixing import mix, mixed
from ledgerline.llm.near_duplicates import near_duplicates, without_near_duplicates
from ledgerline.llm.quality import judge, passing
from ledgerline.llm.sharding import assign_shards, write_shards
from ledgerline.plans import workspace

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def groups(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_quality_measures(odd_docs, no_docs):
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) for r in judge(odd_docs).collect())
    expected = Counter()
    for d in odd_docs.collect():
        w = WORD.findall(d.text or "")
        windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        n = Counter(windows)
        covered = {i + k for i, x in enumerate(windows) if n[x] > 1 for k in range(3)}
        lines = [x for x in (d.text or "").split("\n") if WORD.search(x)]
        expected[d.doc_id, len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered)] += 1
    assert got == expected
    kept = passing(odd_docs)
    assert kept.columns == odd_docs.columns and kept.where("doc_id = 0").count() == 1
    assert judge(no_docs).count() == passing(no_docs).count() == 0


def test_hosts_decide_over_noisy_documents(spark):
    good, noisy = " ".join(f"w{i}" for i in range(60)), " ".join(f"w{i} #" for i in range(60))
    rows = [(i, good, "clean") for i in range(500)] + [(500, noisy, "clean")]
    rows += [(1000 + i, noisy if i % 20 else good, "bad") for i in range(500)]
    r = {x.doc_id: x.kept for x in judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert r[0] and r[500]  # a trusted host's noisy document stays
    assert not r[1001] and not r[1000]  # a blocked host keeps nothing


def test_mix_meets_targets_and_repeats(odd_docs, no_docs):
    rows = mix(odd_docs).collect()
    assert rows == mix(odd_docs).collect() or sorted(map(str, rows)) == sorted(map(str, mix(odd_docs).collect()))
    size, taken, target, largest = defaultdict(int), defaultdict(int), {}, defaultdict(int)
    for r in rows:
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        largest[r.source] = max(largest[r.source], r.size)
        assert r.taken in (0, r.size, 2 * r.size)
    order = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    level, capped = 0.0, set()
    while True:  # the excess is shared again until no target is above twice its source
        level = (1.5 * sum(size.values()) - sum(2 * size[s] for s in capped)) / sum(weight[s] for s in order if s not in capped)
        more = {s for s in order if 2 * size[s] <= weight[s] * level} | capped
        if more == capped:
            break
        capped = more
    for s in order:
        assert math.isclose(target[s], min(2 * size[s], weight[s] * level))
        assert abs(taken[s] - target[s]) <= largest[s]
    assert mixed(odd_docs).columns == odd_docs.columns
    assert mixed(odd_docs).count() == sum(r.copies for r in rows)
    assert mix(no_docs).count() == mixed(no_docs).count() == 0


def test_shards_fit_and_cover(odd_docs, no_docs):
    rows = assign_shards(odd_docs, 5_000).collect()
    assert len(rows) == odd_docs.count()
    by = defaultdict(list)
    for r in rows:
        by[r.shard].append(r.bytes)
    assert all(sum(v) <= 5_000 or len(v) == 1 for v in by.values())
    assert not any(a != b and b.startswith(a) for a in by for b in by)
    assert {r.shard for r in assign_shards(odd_docs).collect()} == {""}
    assert assign_shards(no_docs).count() == 0


def test_written_shards_hold_every_row(odd_docs, no_docs, tmp_path):
    docs = odd_docs.withColumn("shard", F.lit("own")).withColumn("hash", F.lit(None).cast("long"))
    found = write_shards(docs, str(tmp_path / "shards"), 5_000)
    assert Counter(found.collect()) == Counter(assign_shards(docs, 5_000).collect())
    written = docs.sparkSession.read.parquet(str(tmp_path / "shards"))
    assert Counter(written.select(docs.columns).collect()) == Counter(docs.collect())
    assert {r.shard for r in write_shards(odd_docs, str(tmp_path / "one")).collect()} == {""}
    assert write_shards(no_docs, str(tmp_path / "none")).count() == 0


def test_components_match_union_find(spark):
    links = [(i * 37 % 101, i * 53 % 97) for i in range(60)] + [(i, i + 1) for i in range(200, 260)] + [(7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {x for a, b in links if a != b for x in (a, b)}
    assert got == groups(nodes, [(a, b) for a, b in links if a != b])


def test_near_duplicates_match_brute_force(odd_docs, no_docs):
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(odd_docs, width=2).collect()}
    sets = {}
    for d in odd_docs.where("doc_id is not null").collect():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), d.text or ""))
        sets[d.doc_id] = {tuple(w[i : i + 2]) for i in range(max(1, len(w) - 1))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = {(k, len(sets[k]), g) for k, g in groups(sets, links).items()}
    assert {x for x in got if x[0] is not None} == expected
    kept = without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and kept.where("doc_id = 3").count() <= 1
    assert near_duplicates(no_docs).count() == without_near_duplicates(no_docs).count() == 0


def test_near_duplicates_keep_sketches_once(spark, odd_docs):
    """Only the sketches of distinct sets stay on disk, not those of every document."""
    before = set(workspace._made)
    near_duplicates(odd_docs, width=2).collect()
    assert not [f for f in set(workspace._made) - before if "/sketches-" in f]


def test_one_large_group_of_near_copies(spark):
    """Every text differs from every other in two words; all are one group."""
    base = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join(base[: i % 90] + [f"x{i}"] + base[i % 90 + 1 :])) for i in range(600)]
    r = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=2).collect()
    assert {x.component_id for x in r} == {0} and sum(x.kept for x in r) == 1


def test_near_copies_are_found_among_many_with_the_same_passage(spark):
    """Thousands of texts hold one passage; two of them have little else."""
    passage = [f"p{i}" for i in range(270)]
    rows = [(i, " ".join(passage + [f"d{i}w{k}" for k in range(90)])) for i in range(3_000)]
    for i in (704, 705):
        rows[i] = (i, " ".join(passage + [f"d{i}w{k}" for k in range(30)]))
    r = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=2).collect()
    assert {x.doc_id: x.component_id for x in r if not x.kept} == {705: 704}


def test_repeated_lines_keep_the_first(spark, odd_docs, no_docs):
    line = "a long line of words that many documents share with each other today"
    rows = [(3, f"{line}\nown text of three"), (1, f"first own text\n\n{line}"), (2, line.replace("today", "todaY")), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("removed", F.lit(1))
    assert {r.doc_id: r.removed for r in repeated_lines(docs).collect()} == {1: [], 2: [0], 3: [0], 5: []}
    texts = {r.doc_id: r.text for r in without_repeated_lines(docs).collect()}
    assert texts == {1: rows[1][1], 2: "", 3: "own text of three", 4: None, 5: ""}
    assert without_repeated_lines(odd_docs).count() == odd_docs.count()
    assert repeated_lines(no_docs).count() == without_repeated_lines(no_docs).count() == 0


def test_repeated_lines_match_brute_force(spark):
    """Lines in chains and large groups of near copies, and repetitive lines
    of one shingle set but different lengths."""
    rng = random.Random(11)
    lines = []
    for _ in range(12):
        base = list("".join(rng.choice("abcdefgh ") for _ in range(120)))
        for _ in range(25):
            lines.append("".join(base))
            base[rng.randrange(120)] = rng.choice("xyz")
    lines += ["ab " * n for n in (10, 40, 300)] + ["abcd", "abce", "abcdef", "z"]
    rng.shuffle(lines)
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    sets = [{x[i : i + 5] for i in range(max(1, len(x) - 4))} for x in lines]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    first = groups(range(len(sets)), links)
    assert {r.doc_id: r.n_removed for r in repeated_lines(docs).collect()} == {k: int(k != g) for k, g in first.items()}


def test_unlike_lines_are_ruled_out_before_full_sets_are_compared(spark):
    """Made-up lines: pairs at every distance, of which all similar ones must stay."""
    rng = random.Random(5)
    base = [rng.choice("abcdefgh ") for _ in range(300)]
    lines = ["".join(base[:300 - n] + [rng.choice("abcdefgh ") for _ in range(n)]) for n in range(0, 300, 6)]
    sets = [{x[i : i + 5] for i in range(len(x) - 4)} for x in lines]
    alike = {b for b in range(1, len(lines)) if 100 * len(sets[0] & sets[b]) >= 80 * len(sets[0] | sets[b])}
    texts = spark.createDataFrame(list(enumerate(lines)), "node long, line string")
    pairs = spark.createDataFrame([(0, b) for b in range(1, len(lines))], "a long, b long")
    left = {r.b for r in _possible(pairs, texts, 80).collect()}
    assert alike and alike <= left and len(left) < len(lines) // 2


def test_lines_are_compared_inside_spark(spark, capsys):
    """Executors start no Python workers for signatures, sketches and full sets."""
    texts = spark.createDataFrame([(1, "one made-up line"), (2, "one made-up linE")], "node long, line string").coalesce(1)
    texts.write.mode("overwrite").saveAsTable("compared_lines")
    texts = spark.table("compared_lines")
    _sketches(texts).explain()
    _possible(texts.selectExpr("node as a", "node + 1 as b"), texts, 80).explain()
    plans = capsys.readouterr().out
    assert "xxhash64" in plans and "Arrow" not in plans and "Python" not in plans
    spark.sql("drop table compared_lines")


def test_a_large_group_of_lines_below_the_limit_makes_few_pairs(spark):
    """Made-up copies of one line, each changed in other places: all are alike,
    but only the two that share their changes are similar enough."""
    rng = random.Random(8)
    base = [rng.choice("abcdefgh ") for _ in range(400)]
    lines = []
    for _ in range(300):
        line = list(base)
        for k in rng.sample(range(400), 12):
            line[k] = rng.choice("uvwxyz")
        lines.append("".join(line))
    lines.append(lines[7][:-1] + "!")
    sketches = _sketches(spark.createDataFrame(list(enumerate(lines)), "node long, line string")).cache()
    alone = spark.createDataFrame([], "node long, component long")
    pairs = {(r.a, r.b) for r in _apart(_lists(sketches, range(len(BANDS))), alone, sketches, 80).collect()}
    assert (7, 300) in pairs and len(pairs) < len(lines)
