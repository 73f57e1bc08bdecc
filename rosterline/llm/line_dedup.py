"""Corpus-wide removal of exact and near-duplicate lines, such as menus, notices and copied paragraphs."""

from __future__ import annotations

from string import whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.llm.corpus import (
    nest_input_columns,
    digest,
    document_key,
    unnest_input_columns,
)
from rosterline.llm.edit_join import find_earliest_similar_lines
from rosterline.llm.expressions import let
from rosterline.operators.skew import join_lookup
from rosterline.workspace import short_lived_stages, stage


def deduplicate_lines(
    documents: DataFrame, max_edits: int = 2, min_chars: int = 20
) -> DataFrame:
    """Remove every line that equals an earlier line or is within edit distance `max_edits` of one.

    Lines are split on line feeds and ordered by `doc_id` (nulls last), then by line number. A line is compared
    with all earlier lines, including removed ones. Lines shorter than `min_chars` characters must match exactly,
    because two edits can change their meaning. Blank lines are always kept.

    `text` is overwritten, and a null text stays null. These columns are added, replacing any with the same name:

    - `n_lines`: the line count before deduplication.
    - `is_emptied`: whether deduplication left the text blank.
    - `removed`: (line_no, of_doc_id, of_line_no, distance) for each removed line, identifying its earliest match.

    Rows with the same id and text are treated as one document and get the same result. Different texts that
    share an id are ordered by hash.
    """
    lines = documents.select(
        document_key(), F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.filter(~_is_blank("line"))
    long_lines = lines.filter(F.length(F.substring("line", 1, min_chars)) >= min_chars)
    with short_lived_stages() as stage_result:
        position = F.struct(F.isnull("key.doc_id").alias("lacks_id"), "key", "line_no")
        occurrences = stage(
            lines.select(digest("line").alias("digest"), position.alias("place"))
        )
        first_seen = stage(
            occurrences.groupBy("digest").agg(
                F.min("place").alias("earliest"), F.count("*").alias("copies")
            )
        )
        matches = _find_earliest_matches(
            first_seen, find_earliest_similar_lines(long_lines, first_seen, max_edits)
        )
        duplicates = join_lookup(occurrences, stage(matches), "digest").filter(
            "place > earliest"
        )
        removal = F.struct(
            "place.line_no",
            F.col("earliest.key.doc_id").alias("of_doc_id"),
            F.col("earliest.line_no").alias("of_line_no"),
            "distance",
        )
        by_document = duplicates.groupBy(F.col("place.key").alias("key"))
        removals = stage_result(
            by_document.agg(F.sort_array(F.collect_set(removal)).alias("removed"))
        )

    annotated = join_lookup(
        documents.select(nest_input_columns(), document_key()), removals, "key", "left"
    )
    annotated = annotated.withColumn("removed", F.coalesce("removed", F.array()))
    rebuilt = let(
        F.split("carried.text", "\n"),
        lambda all_lines: _remove_lines(all_lines, F.col("removed.line_no")),
    )
    # Use a generator so each text is rebuilt once, however many columns and filters reference it.
    cleaned = annotated.select("*", F.inline(F.array(rebuilt)))
    cleaned = cleaned.withColumn(
        "is_emptied", (F.size("removed") > 0) & _is_blank("text")
    )
    return unnest_input_columns(cleaned, "text", "n_lines", "removed", "is_emptied")


def _is_blank(text_col: str) -> Column:
    return F.ltrim(text_col, F.lit(whitespace)) == ""


def _find_earliest_matches(
    first_seen: DataFrame, similar_pairs: DataFrame
) -> DataFrame:
    """Return the `earliest` match position and its edit `distance` for each `digest` with an exact or near match."""
    neighbours = similar_pairs.toDF("line", "digest", "distance")
    near_matches = join_lookup(neighbours, first_seen, "digest").selectExpr(
        "line AS digest", "earliest", "distance"
    )
    exact_matches = first_seen.filter("copies > 1").selectExpr(
        "digest", "earliest", "0 AS distance"
    )
    first_match = F.min(F.struct("earliest", "distance")).alias("match")
    return (
        exact_matches.union(near_matches)
        .groupBy("digest")
        .agg(first_match)
        .select("digest", "match.*")
    )


def _remove_lines(lines: Column, line_numbers: Column) -> Column:
    """Drop `line_numbers` (sorted ascending) and return a struct of the remaining `text` and original `n_lines`."""
    line_count = F.zeroifnull(F.array_size(lines))
    bounds = F.array_prepend(line_numbers, -1), F.array_append(line_numbers, line_count)
    remaining_lines = F.flatten(
        F.zip_with(
            *bounds, lambda lower, upper: F.slice(lines, lower + 2, upper - lower - 1)
        )
    )
    return F.struct(
        F.array_join(remaining_lines, "\n").alias("text"),
        line_count.cast("long").alias("n_lines"),
    )
