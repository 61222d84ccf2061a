"""Keep a curated table in step with re-uploads of the same object key.

The table has two parts under one folder:

* ``versions``: one row per (bucket, object_key) with the version that
  currently counts (object id, upload time) and whether intake accepted it.
* ``rows``: curated rows tagged with the object they came from, partitioned
  by a hash bucket of the object key.

A merge takes a batch of uploads, keeps per key the newest version, and lets
it win only if it is newer than the registered one, so merging the same
version twice changes nothing. Winning keys get their rows replaced: the
hash buckets they fall in are rebuilt (rows of superseded versions removed,
new rows inserted) and replaced, as are those of the registry; other buckets are
not touched. Readers join rows to the registry, so a superseded
row is never visible even in a bucket left without rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.cleaning import clean_rows, tag_rows
from ledgerline.operators.enrichment import enrich
from ledgerline.operators.intake import ACCEPTED, validate_objects
from ledgerline.operators.objects import latest_object_versions
from ledgerline.plans.workspace import materialize
from ledgerline.schema import CURATED
from ledgerline.sources.partitions import finish_replacement, partitions_of, read_if_there, replace_partitions, within

c = F.col

KEY = ("bucket", "object_key")
BUCKET = ("key_bucket",)
UPSERT_COLUMNS = ("object_id", *CURATED.fieldNames())


def _versions_path(table: str) -> str:
    return f"{table.rstrip('/')}/versions"


def _rows_path(table: str) -> str:
    return f"{table.rstrip('/')}/rows"


def key_bucket(n_buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(*[c(k) for k in KEY]), F.lit(n_buckets)).cast("int")


def merge_uploads(
    objects: DataFrame, rows: DataFrame, table: str, n_buckets: int = 64
) -> None:
    """Merge a batch of uploads (landing objects) into the upsert table."""
    spark = objects.sparkSession
    incoming = latest_object_versions(objects).select(*KEY, "object_id", "uploaded_at")
    registered = read_if_there(spark, _versions_path(table))
    if registered is not None:
        reg = registered.select(
            *[c(k).alias(f"_r_{k}") for k in KEY], c("object_id").alias("_r_id"), c("uploaded_at").alias("_r_at")
        )
        joined = incoming.join(
            reg, (incoming["bucket"] == reg["_r_bucket"]) & (incoming["object_key"] == reg["_r_object_key"]), "left"
        )
        newer = c("_r_id").isNull() | (F.struct("uploaded_at", "object_id") > F.struct("_r_at", "_r_id"))
        incoming = joined.where(newer).select(*KEY, "object_id", "uploaded_at")
    winners = materialize(incoming)

    win_objects = objects.join(winners.select("object_id"), "object_id", "left_semi")
    win_rows = rows.join(winners.select("object_id"), "object_id", "left_semi")
    verdicts = validate_objects(win_objects, win_rows)
    accepted_ids = verdicts.where(c("reason") == ACCEPTED).select("object_id")
    new_versions = winners.join(
        verdicts.select("object_id", (c("reason") == ACCEPTED).alias("accepted")), "object_id"
    )

    raw = win_rows.join(accepted_ids, "object_id", "left_semi")
    curated = enrich(clean_rows(tag_rows(raw, by=("object_id",)), by=("object_id",)), carry=("object_id",))
    keyed = curated.join(winners.select("object_id", *KEY), "object_id").withColumn("key_bucket", key_bucket(n_buckets))

    in_bucket = lambda df: df.withColumn("key_bucket", key_bucket(n_buckets))
    touched = partitions_of(in_bucket(winners), BUCKET)

    # Rows first: until the registry names a new version, the old one counts, and
    # a repeated merge builds the same buckets again.
    for path, new in ((_rows_path(table), keyed), (_versions_path(table), in_bucket(new_versions))):
        finish_replacement(spark, path, BUCKET)
        stored = read_if_there(spark, path)
        if stored is not None:
            kept = stored.where(within(touched, BUCKET)).join(winners.select(*KEY), list(KEY), "left_anti")
            new = kept.unionByName(new.select(*kept.columns))
        replace_partitions(new, path, BUCKET, touched)


def read_upserted(spark: SparkSession, table: str) -> DataFrame:
    """Current rows: those of each key's registered, accepted version."""
    rows = read_if_there(spark, _rows_path(table))
    if rows is None:
        return spark.createDataFrame([], CURATED).select(F.lit(None).cast("long").alias("object_id"), "*")
    current = spark.read.parquet(_versions_path(table)).where(c("accepted")).select("object_id")
    return rows.join(current, "object_id", "left_semi").select(*UPSERT_COLUMNS)
