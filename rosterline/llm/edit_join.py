"""Edit-distance self-join of distinct lines by segment partitioning (Pass-Join; Li, Deng, Wang and Feng, 2011).

Each line is split into `max_edits + 1` segments, so any similar line contains at least one of them unchanged.
Segments are indexed by line length and segment number. Each line probes the indexes for its own and slightly
shorter lengths with the few substrings that could match a segment. Text is fetched and compared only for lines
with an index hit. The implementation uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.llm.corpus import digest
from rosterline.llm.edit_distance import edit_distance_within
from rosterline.llm.expressions import let
from rosterline.operators.ordered import count_before, scan_groups
from rosterline.operators.skew import (
    join_many_to_many,
    join_payloads,
    join_lookup,
    join_lookups,
)
from rosterline.workspace import short_lived_stages, stage

# Segments shared by more lines than this, such as a common prefix, are sub-partitioned by `_projection_hashes`.
_HOT_SEGMENT_THRESHOLD = 16


class Probe(NamedTuple):
    """A substring, offset by `shift`, that may match segment `segment` of a line `shorter_by` characters shorter."""

    shorter_by: int
    segment: int
    shift: int

    def key(self, max_edits: int) -> Column:
        """Return the index key of the probed segment. Requires the columns from `_add_segment_boundaries`."""
        other_length = F.col("length") - self.shorter_by

        def byte_offset(boundary: int) -> Column:
            if not 0 < boundary <= max_edits:
                return F.length("bytes") if boundary else F.lit(0)
            char_offset = (
                F.floor(other_length * boundary / (max_edits + 1))
                + self.shift
                - F.col(f"characters{boundary}")
            )
            return F.col(f"bytes{boundary}") + F.octet_length(
                F.left(f"around{boundary}", char_offset.cast("int"))
            )

        start = byte_offset(self.segment)
        end = byte_offset(self.segment + 1)
        return F.xxhash64(
            other_length, F.lit(self.segment), F.substr("bytes", start + 1, end - start)
        )


def generate_probes(max_edits: int) -> list[Probe]:
    """Return the probes to look up for each line, starting with the line's own segments.

    At least one unchanged segment has no more edits than segments before it, and likewise after it. Both
    conditions bound the segment's shift.
    """
    probes = [
        Probe(shorter_by, segment, shift)
        for shorter_by in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(shift - shorter_by) <= max_edits - segment
    ]
    return sorted(probes, key=lambda probe: (probe.shorter_by, abs(probe.shift)))


def find_similar_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return one row (`a`, `b`, `distance`) per pair of distinct `line` values within `max_edits`.

    `a` and `b` are the lines' `digest`s. Nulls are ignored, and duplicate lines count once.
    """
    with short_lived_stages() as keep:
        suspects, entries = _build_candidate_buckets(
            lines, max_edits, lambda df: df.withColumn("rank", F.col("line_id"))
        )
        owners = entries.filter("owns").selectExpr(
            "bucket", "rank AS other", "parity AS other_parity"
        )
        pairs = join_many_to_many(entries.drop("owns"), owners, "bucket").filter(
            "rank != other"
        )
        pairs = pairs.withColumns(
            {"rank": F.least("rank", "other"), "other": F.greatest("rank", "other")}
        )
        return keep(_verified(pairs, suspects, max_edits).select("a", "b", "distance"))


def find_earliest_similar_lines(
    lines: DataFrame, first_occurrences: DataFrame, max_edits: int
) -> DataFrame:
    """Like `find_similar_lines`, but return only the earliest preceding match `b` and its `distance` per line `a`.

    `first_occurrences` maps each line's `digest` to its `earliest` position, which must be unique.

    Large groups of near duplicates are never expanded into all pairs. Each line is first compared with the heads
    of the posting lists it probes, and then only with the lines that precede its best match so far.
    """

    def rank_by_position(hit_lines: DataFrame) -> DataFrame:
        with_positions = stage(
            hit_lines.join(first_occurrences.select("digest", "earliest"), "digest")
        )
        return stage(
            scan_groups(with_positions, [], ["earliest"], rank=count_before()).drop(
                "earliest"
            )
        )

    with short_lived_stages() as keep:
        suspects, entries = _build_candidate_buckets(lines, max_edits, rank_by_position)
        # Each bucket has one posting list for segment owners and one for probe-only lines.
        # Probe-only lines do not need to be compared with each other.
        postings = entries.selectExpr(
            "xxhash64(bucket, owns) AS list", "rank AS other", "parity AS other_parity"
        )
        probes = entries.withColumn(
            "owns", F.expr("explode(if(owns, array(true, false), array(true)))")
        )
        probes = probes.selectExpr("xxhash64(bucket, owns) AS list", "rank", "parity")
        head_aggs = F.min("other").alias("other"), F.min_by(
            "other_parity", "other"
        ).alias("other_parity")
        head_pairs = stage(
            join_lookup(
                probes, stage(postings.groupBy("list").agg(*head_aggs)), "list"
            ).filter("other < rank")
        )
        matches = stage(_verified(head_pairs, suspects, max_edits))
        matches = matches.union(
            _verified(
                _pair_before_best_match(head_pairs, matches, postings),
                suspects,
                max_edits,
            )
        )
        earliest_match = F.min_by(F.struct("b", "distance"), "other").alias("match")
        return keep(matches.groupBy("a").agg(earliest_match).select("a", "match.*"))


def _build_candidate_buckets(
    lines: DataFrame, max_edits: int, add_rank: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate lines and their bucket entries. `add_rank` must add a unique `rank` per `digest`."""
    lines = lines.filter("line IS NOT NULL").select(
        digest("line").alias("digest"), "line"
    )
    probe_keys = stage(_compute_probe_keys(lines, max_edits))
    hits = _find_index_hits(probe_keys, max_edits)
    hit_lines = hits.groupBy("line_id").agg(
        (F.max("owners") > _HOT_SEGMENT_THRESHOLD).alias("is_crowded")
    )
    candidate_digests = add_rank(
        stage(probe_keys.select("line_id", "digest").join(hit_lines, "line_id"))
    )
    suspects = stage(_get_candidate_lines(lines, candidate_digests, max_edits))
    return suspects, stage(_entries(hits, suspects))


def _compute_probe_keys(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return one narrow row per distinct line: its `digest`, its probe `keys` and a `line_id`."""
    keys = {
        f"key{i}": probe.key(max_edits)
        for i, probe in enumerate(generate_probes(max_edits))
    }
    distinct = (
        _add_segment_boundaries(lines, max_edits)
        .withColumns(keys)
        .select("digest", *keys)
        .distinct()
    )
    return distinct.select(
        "digest",
        F.array(*keys).alias("keys"),
        F.monotonically_increasing_id().alias("line_id"),
    )


def _add_segment_boundaries(lines: DataFrame, max_edits: int) -> DataFrame:
    """Add `length`, `bytes`, and the text `around` each segment boundary with its offset in `characters` and `bytes`.

    Spark locates a character by scanning from the start of the string. These columns reduce that to one scan per
    boundary instead of one per probe.
    """
    lines = lines.withColumns(
        {"length": F.length("line").cast("long"), "bytes": F.col("line").cast("binary")}
    )
    # Per edit, probes shift a boundary up to two characters left or one right. A character takes up to four bytes.
    lookback_chars = 2 * max_edits
    window_bytes = 4 * 3 * max_edits
    for boundary in range(1, max_edits + 1):
        window_start = f"int(greatest(0, length * {boundary} DIV {max_edits + 1} - {lookback_chars}))"
        lines = (
            lines.selectExpr("*", f"{window_start} AS characters{boundary}")
            .selectExpr(
                "*",
                f"octet_length(left(line, characters{boundary})) AS bytes{boundary}",
            )
            .selectExpr(
                "*",
                f"string(substr(bytes, bytes{boundary} + 1, {window_bytes})) AS around{boundary}",
            )
        )
    return lines


def _find_index_hits(probe_keys: DataFrame, max_edits: int) -> DataFrame:
    """Return `key` and `line_id` for both sides of each index hit between different lines.

    `owns` marks keys that are one of the line's own segments, and `owners` counts the lines with that segment.
    """
    segments = probe_keys.select(
        "line_id", F.explode(F.slice("keys", 1, max_edits + 1)).alias("key")
    )
    index = segments.groupBy("key").agg(
        F.count("*").alias("owners"), F.min("line_id").alias("owner")
    )
    probes = probe_keys.select("line_id", F.posexplode("keys").alias("probe", "key"))
    probes = probes.select(
        "key", "line_id", (F.col("probe") <= max_edits).alias("owns")
    )
    hits = stage(
        join_lookup(probes, index, "key").filter("owners > 1 OR owner != line_id")
    )
    sole_owners = (
        hits.filter("owners = 1")
        .selectExpr("key", "owner AS line_id", "true AS owns", "owners")
        .distinct()
    )
    return hits.drop("owner").unionByName(sole_owners)


def _get_candidate_lines(
    lines: DataFrame, candidate_digests: DataFrame, max_edits: int
) -> DataFrame:
    """Fetch the text of lines with an index hit and compute the signatures that prune most pairs."""

    def compute_signatures(codes: Column) -> Column:
        projections = F.when(F.col("is_crowded"), _projection_hashes(codes, max_edits))
        return F.struct(
            _bigram_parity(codes).alias("parity"), projections.alias("projections")
        )

    signatures = let(
        F.transform(F.split("line", ""), lambda character: F.ascii(character)),
        compute_signatures,
    )
    texts = join_payloads(lines.dropDuplicates(["digest"]), candidate_digests, "digest")
    return texts.withColumn("summary", signatures).select(
        "line_id", "rank", "digest", "line", "summary.*"
    )


def _bigram_parity(codes: Column) -> Column:
    """Return a 64-bit signature in which each character bigram flips one bit. An edit flips at most four bits."""
    one = F.lit(1).cast("long")
    masks = F.transform(
        codes,
        lambda code, i: F.call_function(
            "shiftleft", one, F.hash(code, F.get(codes, i + 1))
        ),
    )
    return F.aggregate(
        masks, F.lit(0).cast("long"), lambda parity, mask: parity.bitwiseXOR(mask)
    )


def _projection_hashes(codes: Column, max_edits: int) -> Column:
    """Hash the line's projection onto each of several disjoint subsets of the alphabet.

    An edit changes at most two projections, so similar lines share at least one hash. Unlike a segment, a
    projection depends on the whole line, so it separates lines that only share a substring.
    """
    num_subsets = 2 * max_edits + 1
    return F.transform(
        F.sequence(F.lit(0), F.lit(num_subsets - 1)),
        lambda subset: F.xxhash64(
            subset, F.filter(codes, lambda code: code % num_subsets == subset)
        ),
    )


def _entries(hits: DataFrame, suspects: DataFrame) -> DataFrame:
    """Return (`bucket`, `rank`, `parity`, `owns`) entries. Similar lines share a bucket that at least one owns."""
    subkeys = F.when(
        F.col("owners") > _HOT_SEGMENT_THRESHOLD, F.col("projections")
    ).otherwise(F.array(F.lit(0)))
    entries = hits.join(suspects.drop("digest", "line"), "line_id").withColumn(
        "part", F.explode(subkeys)
    )
    return entries.select(
        F.xxhash64("key", "part").alias("bucket"), "rank", "parity", "owns"
    )


def _pair_before_best_match(
    head_pairs: DataFrame, matches: DataFrame, postings: DataFrame
) -> DataFrame:
    """Pair each line with the postings ranked between the list head and its best match, or itself if unmatched.

    Posting lists are split into bands that double in width from the head, so a line with an early match joins
    only a short range.
    """
    best_matches = matches.groupBy("rank").agg(F.min("other").alias("best"))
    bounded = head_pairs.join(best_matches, "rank", "left")
    bounded = bounded.selectExpr(
        "list", "rank", "parity", "other AS head", "coalesce(best, rank) AS bound"
    )
    unresolved = stage(
        bounded.filter("head < bound").withColumn(
            "band", F.expr("length(bin(bound - head))")
        )
    )
    bands = stage(
        unresolved.groupBy("list", "head").agg(F.collect_set("band").alias("bands"))
    )
    band_expr = (
        "explode(filter(bands, band -> band >= length(bin(other - head)))) AS band"
    )
    banded_postings = (
        join_lookup(postings, bands, "list")
        .filter("head < other")
        .selectExpr("list", band_expr, "other", "other_parity")
    )
    return join_many_to_many(
        unresolved, stage(banded_postings), ["list", "band"]
    ).filter("other < bound")


def _verified(pairs: DataFrame, suspects: DataFrame, max_edits: int) -> DataFrame:
    """Return the distinct (`rank`, `other`) pairs within `max_edits`, with digests `a` and `b` and their `distance`."""
    prefiltered = pairs.filter(f"bit_count(parity ^ other_parity) <= {4 * max_edits}")
    texts = suspects.select("rank", "digest", "line")
    lookups = {
        "rank": texts.toDF("rank", "a", "a_line"),
        "other": texts.toDF("other", "b", "b_line"),
    }
    with_texts = join_lookups(stage(prefiltered.select(*lookups).distinct()), lookups)
    distance = edit_distance_within(F.col("a_line"), F.col("b_line"), max_edits)
    # Explode instead of filtering: a filter would be pushed down into the join and compute the distance twice.
    return with_texts.select(
        *lookups,
        "a",
        "b",
        F.explode(F.array_compact(F.array(distance))).alias("distance"),
    )
