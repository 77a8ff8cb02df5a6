"""Validation operators: counts, checksums and row diffs between a source and a target.

All comparisons are per key range (``bucket``) aggregates or key joins, so nothing is
collected: a source of any size reduces to one row per bucket before the two sides meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docshift.functions.keys import key_bucket, key_text, md5_prefix_number
from docshift.operators.encoding import with_copy_csv_line
from docshift.operators.mapping import col_of


def bucket_counts(df: DataFrame, key: str, buckets: int = 16, name: str = "rows") -> DataFrame:
    return (df.select(key_bucket(col_of(key), buckets).alias("bucket"))
            .groupBy("bucket").agg(F.count(F.lit(1)).alias(name)))


def reconcile_counts(source: DataFrame, source_key: str, target: DataFrame, target_key: str,
                     buckets: int = 16) -> DataFrame:
    """Per bucket on either side: source_rows, target_rows, difference and a verdict."""
    s = bucket_counts(source, source_key, buckets, "source_rows")
    t = bucket_counts(target, target_key, buckets, "target_rows")
    j = s.join(t, on="bucket", how="full_outer")
    sr = F.coalesce(F.col("source_rows"), F.lit(0)).cast("long")
    tr = F.coalesce(F.col("target_rows"), F.lit(0)).cast("long")
    diff = tr - sr
    return j.select("bucket", sr.alias("source_rows"), tr.alias("target_rows"),
                    diff.alias("difference"),
                    F.when(diff == 0, "MATCH").when(diff > 0, "SURPLUS")
                    .otherwise("SHORTFALL").alias("verdict"))


def checksum_compare(source: DataFrame, target: DataFrame, key: str, columns: list[str],
                     buckets: int = 16) -> DataFrame:
    """Per bucket: row counts and digest sums on both sides, and whether both agree.

    A row's digest is the md5 prefix of its CSV line over ``columns``, summed as
    decimal(38,0), so neither row order nor partitioning changes a sum.
    """
    def side(df: DataFrame, prefix: str) -> DataFrame:
        lines = with_copy_csv_line(df.withColumn("_bucket", key_bucket(col_of(key), buckets)),
                                   columns, keep=["_bucket"])
        return (lines.select(F.col("_bucket").alias("bucket"),
                             md5_prefix_number(F.col("line")).alias("d"))
                .groupBy("bucket")
                .agg(F.count(F.lit(1)).alias(f"{prefix}_rows"),
                     F.sum("d").cast("decimal(38,0)").alias(f"{prefix}_sum")))

    j = side(source, "source").join(side(target, "target"), on="bucket", how="full_outer")
    zero = F.lit(0).cast("decimal(38,0)")
    sr = F.coalesce(F.col("source_rows"), F.lit(0)).cast("long")
    tr = F.coalesce(F.col("target_rows"), F.lit(0)).cast("long")
    ss = F.coalesce(F.col("source_sum"), zero)
    ts = F.coalesce(F.col("target_sum"), zero)
    return j.select("bucket", sr.alias("source_rows"), tr.alias("target_rows"),
                    ss.alias("source_sum"), ts.alias("target_sum"),
                    ((sr == tr) & (ss == ts)).alias("match"))


def _compare_keys(source: DataFrame, target: DataFrame, key: str, compare: list[str]) -> DataFrame:
    """Full outer join on the key with a ``kind`` per key: missing, extra, changed or null (same)."""
    s = source.select(col_of(key).alias("_k"), *[col_of(c).alias(f"_s_{c}") for c in compare],
                      F.lit(True).alias("_in_s"))
    t = target.select(col_of(key).alias("_k"), *[col_of(c).alias(f"_t_{c}") for c in compare],
                      F.lit(True).alias("_in_t"))
    j = s.join(t, on="_k", how="full_outer")
    diffs = [F.when(~F.col(f"_s_{c}").eqNullSafe(F.col(f"_t_{c}")), F.lit(c)) for c in compare]
    changed_cols = F.concat_ws(",", *diffs)
    kind = (F.when(F.col("_in_t").isNull(), F.lit("missing"))
            .when(F.col("_in_s").isNull(), F.lit("extra"))
            .when(changed_cols != "", F.lit("changed")))
    return j.select(F.col("_k").alias(key), "_in_s", "_in_t", kind.alias("kind"),
                    F.when(kind == "changed", changed_cols).alias("changed_columns"))


def row_diff(source: DataFrame, target: DataFrame, key: str, compare: list[str]) -> DataFrame:
    """Every key that differs: kind 'missing' (source only), 'extra' (target only) or
    'changed', with the comma-joined names of the differing columns when changed.

    Null equals only null.  Keys are assumed unique on each side.
    """
    return (_compare_keys(source, target, key, compare)
            .filter(F.col("kind").isNotNull()).select(key, "kind", "changed_columns"))


def validation_summary(source: DataFrame, target: DataFrame, key: str,
                       compare: list[str]) -> DataFrame:
    """One row: counts on both sides, missing / extra / changed keys and the two verdicts.

    One full outer join and one global aggregate; keys are unique on each side.
    """
    j = _compare_keys(source, target, key, compare)
    agg = j.agg(F.count_if(F.col("_in_s").isNotNull()).alias("source_rows"),
                F.count_if(F.col("_in_t").isNotNull()).alias("target_rows"),
                F.count_if(F.col("kind") == "missing").alias("missing"),
                F.count_if(F.col("kind") == "extra").alias("extra"),
                F.count_if(F.col("kind") == "changed").alias("changed"))
    return agg.select("source_rows", "target_rows", "missing", "extra", "changed",
                      (F.col("source_rows") == F.col("target_rows")).alias("counts_match"),
                      ((F.col("missing") == 0) & (F.col("extra") == 0) & (F.col("changed") == 0))
                      .alias("data_match"))


def smallest_md5_keys(sides: list[DataFrame], key: str, n: int) -> DataFrame:
    """The ``n`` distinct keys with the smallest lower-case md5 hex of their text, ties by key,
    over the keys of all ``sides``.

    No side is shuffled whole.  Each side first gives its ``n`` smallest rows by (md5, key)
    (a per-task top-n merged into one, at most ``n`` rows per task); the n-th smallest
    distinct key among those candidates is an upper bound for the answer, because the
    candidates are keys of the sides.  A second scan keeps only keys up to that bound, which
    is about ``n`` keys, and takes the exact ``n`` smallest of them.
    """
    hashed = [df.select(col_of(key).cast("string").alias(key)).filter(col_of(key).isNotNull())
              .withColumn("_h", F.md5(col_of(key))) for df in sides]
    candidates = None
    for h in hashed:
        top = h.orderBy("_h", key).limit(n)
        candidates = top if candidates is None else candidates.unionByName(top)
    found = candidates.distinct().orderBy("_h", key).limit(n).collect()  # at most n rows
    union = hashed[0]
    for h in hashed[1:]:
        union = union.unionByName(h)
    if len(found) == n:
        bound_h, bound_k = found[-1]["_h"], found[-1][key]
        union = union.filter((F.col("_h") < bound_h)
                             | ((F.col("_h") == bound_h) & (col_of(key) <= bound_k)))
    return union.distinct().orderBy("_h", key).limit(n).select(key)


def sampled_row_diff(source: DataFrame, target: DataFrame, key: str, compare: list[str],
                     sample_size: int = 1000) -> DataFrame:
    """Diff only a deterministic sample of keys drawn from both sides."""
    sample = F.broadcast(smallest_md5_keys([source, target], key, sample_size))  # <= sample_size rows
    s = source.join(sample, on=key, how="left_semi")
    t = target.join(sample, on=key, how="left_semi")
    return row_diff(s, t, key, compare).select(key, "kind")


def key_sample(df: DataFrame, key: list[str], per_bucket: int = 100, buckets: int = 16) -> DataFrame:
    """Per token bucket, the ``per_bucket`` distinct keys with the smallest md5 of their key
    text ('a=1|b=NULL'), each with its number of rows.

    Keys are counted with a grouped aggregate.  The rank-and-filter is planned by Spark as a
    window group limit: each task keeps only its ``per_bucket`` best keys per bucket before
    the shuffle, so no task ranks a whole bucket.
    """
    text = key_text(key, [col_of(k) for k in key])
    counted = (df.select(text.alias("key_text"), key_bucket(col_of(key[0]), buckets).alias("bucket"))
               .groupBy("bucket", "key_text").agg(F.count(F.lit(1)).alias("occurrences"))
               .withColumn("_h", F.md5("key_text")))
    ranked = counted.withColumn("_r", F.row_number().over(
        Window.partitionBy("bucket").orderBy("_h", "key_text"))).filter(F.col("_r") <= per_bucket)
    return ranked.select(F.col("bucket").cast("int").alias("bucket"), "key_text",
                         F.col("occurrences").cast("long").alias("occurrences"))


def resolve_key_columns(columns: list[str], configured: list[str] | None = None,
                        primary_key: list[str] | None = None) -> list[str]:
    """The conflict key: configured, else the target's primary key, else the first column."""
    if configured:
        return list(configured)
    if primary_key:
        return list(primary_key)
    return [columns[0]]


def key_profile(df: DataFrame, key: list[str], table_name: str) -> DataFrame:
    """One row: rows, distinct non-null keys, keys repeated, null-key rows and usability."""
    null_key = None
    for k in key:
        c = col_of(k).isNull()
        null_key = c if null_key is None else (null_key | c)
    per_key = (df.select(*[col_of(k).alias(k) for k in key], null_key.alias("_null"))
               .groupBy(*key, "_null").agg(F.count(F.lit(1)).alias("_n")))
    agg = per_key.agg(F.sum("_n").alias("rows"),
                      F.count_if(~F.col("_null")).alias("distinct_keys"),
                      F.count_if(~F.col("_null") & (F.col("_n") > 1)).alias("repeated_keys"),
                      F.sum(F.when(F.col("_null"), F.col("_n")).otherwise(0)).alias("null_key_rows"))
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    return agg.select(F.lit(table_name).alias("table_name"), F.lit(",".join(key)).alias("key_columns"),
                      z("rows").alias("rows"), z("distinct_keys").alias("distinct_keys"),
                      z("repeated_keys").alias("repeated_keys"),
                      z("null_key_rows").alias("null_key_rows"),
                      ((z("repeated_keys") == 0) & (z("null_key_rows") == 0)).alias("usable"))


def duplicate_keys(df: DataFrame, key: str, value_columns: list[str], time_col: str) -> DataFrame:
    """Keys found in more than one row: exact repeats versus competing versions.

    Distinct whole rows and distinct versions are counted over structs, so nulls compare equal.
    """
    different = df.groupBy(*[col_of(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    agg = different.groupBy(col_of(key).alias(key)).agg(
        F.sum("_copies").alias("occurrences"), F.count(F.lit(1)).alias("_distinct_rows"),
        F.countDistinct(F.struct(*[col_of(c) for c in value_columns])).alias("versions"),
        F.min(col_of(time_col)).alias("first_exported"),
        F.max(col_of(time_col)).alias("last_exported"))
    return agg.filter(F.col("occurrences") > 1).select(
        key, "occurrences", (F.col("occurrences") - F.col("_distinct_rows")).alias("exact_repeats"),
        "versions", "first_exported", "last_exported")


def late_changes(df: DataFrame, key: str, export_col: str, update_col: str) -> DataFrame:
    """Rows whose update time is before the newest update already exported earlier.

    ``newer_seen`` is the greatest update time among rows of the same key with a strictly
    earlier export time.  Rows are first reduced to one per (key, export time), so the window
    per key only spans the distinct export times of that key, and joined back on both.
    """
    per_export = (df.groupBy(col_of(key).alias("_k"), col_of(export_col).alias("_e"))
                  .agg(F.max(col_of(update_col)).alias("_u")))
    w = (Window.partitionBy("_k").orderBy(F.unix_micros("_e"))
         .rangeBetween(Window.unboundedPreceding, -1))
    seen = per_export.withColumn("newer_seen", F.max("_u").over(w)).filter(
        F.col("newer_seen").isNotNull()).select("_k", "_e", "newer_seen")
    j = df.join(seen, (col_of(key) == F.col("_k")) & (col_of(export_col) == F.col("_e")), "inner")
    return j.filter(col_of(update_col) < F.col("newer_seen")).select(
        col_of(key).alias(key), col_of(export_col).alias(export_col),
        col_of(update_col).alias(update_col), "newer_seen")


def approx_distinct_by_bucket(df: DataFrame, key: str, buckets: int = 16,
                              rsd: float = 0.01) -> DataFrame:
    """Per token bucket: exact rows and a HyperLogLog++ estimate of distinct keys."""
    agg = (df.select(key_bucket(col_of(key), buckets).alias("bucket"), col_of(key).alias("_k"))
           .groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"),
                                  F.approx_count_distinct("_k", rsd).cast("double")
                                  .alias("distinct_estimate")))
    return agg.select(F.col("bucket").cast("int"), F.col("rows").cast("long"), "distinct_estimate",
                      (F.lit(1.0) - F.col("distinct_estimate") / F.col("rows")).alias("duplicate_share"))
