"""Edit-distance self-join of lines, using only built-in SQL.

Implements Pass-Join (Li et al., VLDB 2011). A line is indexed by its length and each of its
``threshold + 1`` segments. The edits leave at least one segment intact, so a similar line of equal
or greater length finds it by probing a few substrings near that segment's position. Lines that
share a bucket are verified with ``banded_distance``.

Two optimizations keep a frequent segment from producing a quadratic number of pairs. The remainders
of its lines must also be within the threshold, so an oversized bucket is partitioned again on those
remainders. And in a bucket of true near-duplicates, one comparison with the earliest line resolves
most of them.
"""

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import named_columns
from tallyhouse.llm.documents import fingerprint, split_by_bitmap_filter
from tallyhouse.llm.edit_distance import banded_distance, may_be_within, sketch
from tallyhouse.runtime import Store, materialize, scratch_tables

# Up to about this many lines, comparing the sketches of a bucket is cheaper than partitioning it.
MAX_BUCKET_SIZE = 1_024
# Stop partitioning a bucket once a split has grown its pair count by more than this factor.
_MIN_GROWTH_FACTOR = 1.1


def _probe_substrings(threshold: int) -> Column:
    """Generate ``(surplus, segment, shift)`` probes for indexed lines that are ``surplus`` shorter.

    At least one segment has no more edits on either side than it has segments on that side, which
    bounds its shift.
    """
    probes = [
        f"struct({surplus} AS surplus, {segment} AS segment, {shift} AS shift)"
        for surplus, segment in itertools.product(range(threshold + 1), repeat=2)
        for shift in range(-segment, segment + 1)
        if abs(surplus - shift) <= threshold - segment
    ]
    return F.expr(f"inline(array({', '.join(probes)}))")


def _build_initial_entries(lines: DataFrame) -> DataFrame:
    """Assign all lines to one root bucket, as indexed entries that probe for any length."""
    initial_columns = named_columns(
        rest="line", bucket="0L", gap="int(NULL)", indexed="true", pairs="double('inf')"
    )
    return lines.select("payload", *initial_columns)


def _partition_by_substring(entries: DataFrame, threshold: int) -> DataFrame:
    """Assign each entry to a bucket per probed substring, removing that substring from ``rest``.

    ``gap`` is how much longer an entry is than the indexed entries of its bucket.
    """
    num_segments = threshold + 1
    probes = entries.selectExpr("*", "length(rest) AS chars").select(
        "*", _probe_substrings(threshold)
    )
    boundary_sql = f"int(bigint(chars - surplus) * ({{}}) DIV {num_segments})".format
    spans = probes.filter(
        "surplus = coalesce(gap, surplus) AND chars >= surplus"
    ).select(
        "*",
        *named_columns(
            start=f"{boundary_sql('segment')} + shift",
            end=f"{boundary_sql('segment + 1')} + shift",
        ),
    )
    substring = "substr(rest, start + 1, end - start)"
    return spans.filter("start >= 0 AND end <= chars").select(
        "payload",
        *named_columns(
            parent="bucket",
            parent_pairs="pairs",
            bucket=f"xxhash64(bucket, chars - surplus, segment, {substring})",
            gap="surplus",
            indexed="indexed AND surplus = 0 AND shift = 0",
            divisible=f"chars - surplus - (end - start) >= {num_segments}",
            rest="concat(left(rest, start), substr(rest, end + 1))",
        ),
    )


def _find_candidates(lines: DataFrame, threshold: int, store: Store) -> DataFrame:
    """Return the distinct lines that share a bucket with another, each with its smallest ``id``.

    Most lines share no bucket, so this pass carries line hashes instead of the full text.
    """
    hashed_lines = lines.withColumn("payload", F.xxhash64("line"))
    entries = _partition_by_substring(_build_initial_entries(hashed_lines), threshold)
    with scratch_tables(lines.sparkSession) as local_store:
        bucket_aggs = named_columns(
            low="min(payload)", shared="min(payload) != max(payload)"
        )
        index = local_store(
            entries.filter("indexed").groupBy("bucket").agg(*bucket_aggs)
        )
        matches = entries.join(index, "bucket").filter("shared OR payload != low")
        candidate_hashes = local_store(
            matches.selectExpr("explode(array(payload, low)) AS payload").distinct()
        )
        prefiltered, _ = split_by_bitmap_filter(
            hashed_lines, F.col("payload"), candidate_hashes
        )
        distinct_lines = (
            prefiltered.join(candidate_hashes, "payload")
            .groupBy("line")
            .agg(*named_columns(id="min(id)"))
        )
        signature_columns = fingerprint(F.col("line")).alias("key"), sketch(
            F.col("line")
        ).alias("sketch")
        return store(distinct_lines.select("id", "line", *signature_columns))


def _common_prefix_length(one: str, other: str) -> str:
    """Build a SQL expression for the length of the common prefix of two strings."""
    char_matches = f"zip_with(split({one}, ''), split({other}, ''), (a, b) -> a <=> b)"
    return f"least(array_position(array_append({char_matches}, false), false) - 1, length({one}))"


def _trim_common_affixes(entries: DataFrame, store: Store) -> DataFrame:
    """Strip each bucket's common prefix and suffix, which leaves edit distances unchanged."""
    affix_aggs = named_columns(
        head=f"int({_common_prefix_length('min(rest)', 'max(rest)')})",
        tail=f"int({_common_prefix_length('min(reverse(rest))', 'max(reverse(rest))')})",
        shortest="min(length(rest))",
    )
    joined = entries.join(store(entries.groupBy("bucket").agg(*affix_aggs)), "bucket")
    trimmed_sql = "substr(rest, head + 1, length(rest) - least(head + tail, shortest))"
    return joined.withColumn("rest", F.expr(trimmed_sql)).select(entries.columns)


def _buckets(
    candidates: DataFrame, threshold: int, max_bucket_size: int, store: Store
) -> DataFrame:
    """Split oversized buckets iteratively and return the final ``bucket`` entries.

    Any two similar lines share a bucket in which at least one of them is ``indexed``.
    """
    entries = _build_initial_entries(
        candidates.selectExpr("struct(id, key, sketch) AS payload", "line")
    )
    bucket_aggs = named_columns(
        indexed="count_if(indexed)",
        pairs="double(count_if(indexed)) * count(*)",
        divisible="bool_and(divisible)",
        parent_pairs="min(parent_pairs)",
    )
    within_growth_limit = (
        f"sum(pairs) OVER (PARTITION BY parent) <= {_MIN_GROWTH_FACTOR} * parent_pairs"
    )
    finalized = []
    while True:
        entries = _partition_by_substring(entries, threshold)
        oversized = (
            entries.groupBy("parent", "bucket")
            .agg(*bucket_aggs)
            .filter(F.col("indexed") > max_bucket_size)
        )
        flagged = oversized.withColumn(
            "useful", F.expr(within_growth_limit if finalized else "true")
        )
        buckets_to_split = store(
            flagged.filter("useful AND divisible").select("bucket", "pairs")
        )
        output_entries = entries.select("bucket", "indexed", "payload.*")
        if buckets_to_split.isEmpty():
            return store(reduce(DataFrame.union, finalized, output_entries))
        finalized.append(output_entries.join(buckets_to_split, "bucket", "left_anti"))
        pending = entries.join(buckets_to_split, "bucket")
        pending = pending.select(
            "payload", "rest", "bucket", "gap", "indexed", "pairs"
        ).distinct()
        entries = _trim_common_affixes(store(pending), store)


def _pairs(later: DataFrame, earlier: DataFrame, threshold: int) -> DataFrame:
    """Return the key pairs of entries that share a bucket and pass the sketch filter."""
    earlier = earlier.selectExpr("bucket", "struct(id, key, sketch) AS other")
    may_match = may_be_within(F.col("sketch"), F.col("other.sketch"), threshold)
    matches = later.join(earlier, "bucket").filter(
        may_match & (F.col("other.id") < F.col("id"))
    )
    return matches.selectExpr("key", "other.key AS earlier_key")


def _probed_pairs(later: DataFrame, entries: DataFrame, threshold: int) -> DataFrame:
    """Return the ``_pairs`` with at least one indexed entry. Two probes are never paired."""
    return _pairs(later, entries.filter("indexed"), threshold).union(
        _pairs(later.filter("indexed"), entries.filter("NOT indexed"), threshold)
    )


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, threshold: int, store: Store
) -> DataFrame:
    earlier = candidates.select(
        *named_columns(earlier_key="key", earlier_id="id", earlier_line="line")
    )
    line_pairs = (
        store(pairs.distinct()).join(candidates, "key").join(earlier, "earlier_key")
    )
    distance = banded_distance(F.col("line"), F.col("earlier_line"), threshold).alias(
        "distance"
    )
    return store(line_pairs.select("id", "earlier_id", distance)).filter(
        F.col("distance") <= threshold
    )


def find_similar_lines(
    lines: DataFrame, threshold: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return ``id, earlier_id, distance`` for each pair of distinct lines within ``threshold`` edits.

    ``lines`` must have a ``line`` and a unique, sortable ``id``. Identical lines are represented by
    their smallest id, and null lines match nothing. Buckets with more than ``max_bucket_size``
    indexed lines are partitioned again, which does not change the result.
    """
    with scratch_tables(lines.sparkSession) as store:
        candidates = _find_candidates(lines.select("id", "line"), threshold, store)
        entries = _buckets(candidates, threshold, max_bucket_size, store)
        pairs = _probed_pairs(entries, entries, threshold)
        return materialize(_verify_pairs(pairs, candidates, threshold, store))


def find_near_duplicate_ids(
    lines: DataFrame, threshold: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return the distinct ``id`` values of ``find_similar_lines`` without enumerating all pairs."""
    with scratch_tables(lines.sparkSession) as store:
        candidates = _find_candidates(lines.select("id", "line"), threshold, store)
        entries = _buckets(candidates, threshold, max_bucket_size, store)
        oversized = store(
            entries.groupBy("bucket").count().filter(F.col("count") > max_bucket_size)
        )
        verified, unresolved = [], entries
        if not oversized.isEmpty():
            members = entries.join(oversized, "bucket", "left_semi")
            earliest = members.groupBy("bucket").agg(
                *named_columns(first="min(struct(id, key, sketch))")
            )
            earliest_pairs = _pairs(
                members, store(earliest.select("bucket", "first.*")), threshold
            )
            verified.append(_verify_pairs(earliest_pairs, candidates, threshold, store))
            unresolved = entries.join(verified[0], "id", "left_anti")
        pairs = _probed_pairs(unresolved, entries, threshold)
        verified.append(_verify_pairs(pairs, candidates, threshold, store))
        return materialize(reduce(DataFrame.union, verified).select("id").distinct())
