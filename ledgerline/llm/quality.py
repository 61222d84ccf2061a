"""Quality rules for documents, judged together with the host they come from.

Every document is measured on its whole text. Rule failures are then summed
by host, each host's failure rate is shrunk towards the rate of all hosts
with a beta prior fitted to the hosts themselves, and the host's verdict is
joined back to its documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import keep_versions, positions, words
from ledgerline.plans.workspace import materialize

SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class QualityLimits:
    """Limits of the rules; shares are exact fractions of counts.

    ``trusted_rate`` and ``blocked_rate`` bound a host's shrunk failure rate:
    below the first its documents need only pass the base rules, from the
    second on none of them is kept.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30
    trusted_rate: float = 0.02
    blocked_rate: float = 0.8


def _with_repeats(df: DataFrame) -> DataFrame:
    """Adds n_repeat_words: words covered by windows that occur twice or more.

    The sorted windows and the repeated positions are columns of their own,
    so that no lambda computes them anew for each element.
    """
    w, s, starts = F.col("windows"), F.col("sorted"), F.col("starts")
    in_order = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    none = F.size(F.array_distinct(w)) == F.size(w)
    last = F.size(s) - 1
    repeated = F.filter(
        s,
        lambda x, i: (s[F.greatest(i - 1, F.lit(0))]["h"] == x["h"]) & (i > 0)
        | (s[F.least(i + 1, last)]["h"] == x["h"]) & (i < last),
    )
    # Each window adds three words, or as many as lie before the next one.
    covered = F.aggregate(
        F.transform(starts, lambda i, k: F.when(k == 0, 3).otherwise(F.least(F.lit(3), i - starts[F.greatest(k - 1, F.lit(0))]))),
        F.lit(0),
        lambda a, n: a + n,
    )
    return (
        df.withColumn("sorted", F.when(~none, in_order))
        .withColumn("starts", F.sort_array(F.transform(repeated, lambda x: x["i"])))
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    )


def measure(docs: DataFrame) -> DataFrame:
    """Counts per document, one row for each input row: version (a hash of the
    text), n_words, word_chars,
    n_symbols, n_lines (lines with a word), n_dup_lines (those equal to an
    earlier one) and n_repeat_words. A NULL text counts as empty.

    Windows of three words are compared by a 64-bit hash.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, " \t\n\x0b\f\r", "")) > 0)
    split = docs.select("doc_id", "source", F.xxhash64("text").alias("version"), text.alias("text"), words(text).alias("w"), lines.alias("lines"))
    windows = split.withColumn(
        "windows",
        F.transform(
            positions(0, F.size("w") - 3),
            lambda i: F.xxhash64(F.col("w")[i], F.col("w")[i + 1], F.col("w")[i + 2]),
        ),
    )
    return _with_repeats(windows).select(
        "doc_id",
        "source",
        "version",
        F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
    )


def host_rates(measured: DataFrame) -> DataFrame:
    """Each source's documents, failures and shrunk failure rate.

    The prior's mean is the failure rate of all documents; its strength comes
    from the spread of the hosts' rates beyond what chance explains (method
    of moments), between 1 and 10,000 documents.
    """
    hosts = materialize(
        measured.groupBy("source").agg(
            F.count("*").alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed")
        ),
        "hosts",
    )
    total = hosts.agg(F.sum("n_failed"), F.sum("n_docs"), F.count("*")).first()
    mean = (total[0] or 0) / (total[1] or 1)
    chance = mean * (1 - mean)
    spread = hosts.agg(
        F.avg(F.pow(F.col("n_failed") / F.col("n_docs") - mean, 2) - chance / F.col("n_docs"))
    ).first()[0]
    strength = min(max(chance / spread - 1, 1.0), 10_000.0) if spread and spread > 0 else 10_000.0
    rate = (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)
    return hosts.withColumn("host_rate", rate)


def judge(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """The measures and the verdict of every row of ``docs`` (doc_id, text,
    source; other columns are ignored).

    ``base_failed``: too few words, or too many in repeated passages.
    ``kept`` is false for those, for documents of blocked hosts, and for
    documents with too many symbols or repeated lines unless their host is
    trusted. Documents without a source count as one host. Repeated rows each
    get their own result; an empty table gives an empty one.
    """
    m = measure(docs)
    base_failed = (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words")
    )
    noisy = (100 * F.col("n_symbols") > limits.max_symbol_percent * F.col("n_words")) | (
        100 * F.col("n_dup_lines") > limits.max_dup_line_percent * F.col("n_lines")
    )
    measured = materialize(
        m.withColumns({"base_failed": base_failed, "noisy": noisy}).withColumn(
            "failed", F.col("base_failed") | F.col("noisy")
        ),
        "measures",
    )
    hosts = host_rates(measured).select(F.col("source").alias("host"), "host_rate")
    joined = measured.join(hosts, F.col("source").eqNullSafe(F.col("host")), "left")
    kept = (
        ~F.col("base_failed")
        & (F.col("host_rate") < limits.blocked_rate)
        & (~F.col("noisy") | (F.col("host_rate") < limits.trusted_rate))
    )
    return joined.withColumn("kept", kept).drop("host", "failed")


def passing(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, with all their columns."""
    return keep_versions(docs, judge(docs, limits).where("kept"))
