"""Helpers for joining narrow decision tables back to their wide source rows.

A row is identified by its **key**: its id plus a hash of the columns that the decision depends
on. Null and duplicate ids therefore never conflate different rows, and copies of one text under
different ids do not skew a single task. Decision tables have one row per ``key``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.plans.joins import fits_broadcast
from footfall.plans.scratch import Checkpoint, materialize

# The Bloom filter sets four bits of one 64-bit word per key. Its size is capped at 16 MB.
_MAX_FILTER_WORDS = 1 << 21
_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 24
_KEY_BITS = " | ".join(
    f"shiftleft(1L, int((hash >> {shift}) & 63))" for shift in (40, 46, 52, 58)
)


def row_key(id_column: str, *content: str) -> Column:
    """Build the row ``key`` column. It is never null, and sorts by id with null ids last."""
    row_id = F.col(id_column).cast("long")
    digest = F.xxhash64(*content, *map(F.isnull, content))
    fields = row_id.isNull().alias("no_id"), row_id.alias("id"), digest.alias("digest")
    return F.struct(*fields).alias("key")


def _with_row_key(df: DataFrame, key: Column) -> DataFrame:
    return df.select(F.struct("*").alias("row"), key)


def _join_decisions(keyed_df: DataFrame, decisions: Checkpoint, how: str) -> DataFrame:
    # Broadcast small decision tables. Use a shuffle hash join for large ones to avoid sorting text.
    hinted_df = decisions.rows.hint(
        "broadcast" if fits_broadcast(decisions) else "shuffle_hash"
    )
    return keyed_df.join(hinted_df, "key", how)


def _flag_candidate_rows(keyed_df: DataFrame, keys: Checkpoint) -> DataFrame:
    """Add ``suspect``, true for all rows matching ``keys`` and for Bloom filter false positives."""
    n_words = min(keys.count // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS)

    def with_bloom_bits(df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn("hash", F.xxhash64("key"))
        return hashed_df.withColumns(
            {"word": F.pmod("hash", F.lit(n_words)), "bits": F.expr(_KEY_BITS)}
        )

    bloom_df = materialize(
        with_bloom_bits(keys.rows)
        .groupBy("word")
        .agg(F.bit_or("bits").alias("present"))
    )
    probed_df = with_bloom_bits(keyed_df).join(F.broadcast(bloom_df), "word", "left")
    return probed_df.selectExpr(
        "row", "key", "(coalesce(present, 0) & bits) = bits AS suspect"
    )


def without(df: DataFrame, key: Column, rejected_keys: Checkpoint) -> DataFrame:
    """Return the rows whose key is not in ``rejected_keys`` (an anti join).

    Key sets too large to broadcast are prefiltered with a Bloom filter, up to 50 million keys.
    Only possible matches are then shuffled for the exact anti join; all other rows skip it.
    """
    if not rejected_keys.count:
        return df
    keyed_df = _with_row_key(df, key)
    if (
        fits_broadcast(rejected_keys)
        or rejected_keys.count > _MAX_FILTER_WORDS * _MOST_KEYS_PER_WORD
    ):
        return _join_decisions(keyed_df, rejected_keys, "left_anti").select("row.*")
    flagged_df = _flag_candidate_rows(keyed_df, rejected_keys)
    false_positives_df = _join_decisions(
        flagged_df.filter("suspect"), rejected_keys, "left_anti"
    )
    return (
        flagged_df.filter("NOT suspect").unionByName(false_positives_df).select("row.*")
    )


def apply_drop_decisions(
    df: DataFrame, key: Column, decisions_df: DataFrame
) -> DataFrame:
    """Apply ``key, stays`` decisions: keep one row per listed key if ``stays``, otherwise none."""
    decisions = Checkpoint(
        decisions_df.select("key", "stays"), staying=F.count_if("stays")
    )
    unmatched_df = without(df, key, decisions)
    if not decisions.metrics["staying"]:
        return unmatched_df
    keep_keys = decisions.view(lambda keys: keys.filter("stays"))
    duplicates_df = _join_decisions(
        _flag_candidate_rows(_with_row_key(df, key), keep_keys).filter("suspect"),
        keep_keys,
        "left_semi",
    )
    return unmatched_df.union(duplicates_df.dropDuplicates(["key"]).select("row.*"))


def repeated(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``, then drop that column."""
    copies = F.explode(F.array_repeat(F.lit(True), F.col(count_column).cast("int")))
    return df.withColumn(count_column, copies).drop(count_column)


def replicate_rows(df: DataFrame, key: Column, copy_counts: Checkpoint) -> DataFrame:
    """Apply ``key, copies`` decisions: repeat matching rows ``copies`` times and drop the rest."""
    return repeated(
        _join_decisions(_with_row_key(df, key), copy_counts, "inner"), "copies"
    ).select("row.*")
