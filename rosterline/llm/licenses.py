"""Licence scanning with ordered signature rules, using built-in Spark functions and no shuffle.

A set intersection finds the keywords in each text, and only their rules are evaluated. Most texts have no keywords.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.llm.corpus import (
    nest_input_columns,
    null_to_empty,
    unnest_input_columns,
)
from rosterline.llm.expressions import let, find_match_spans, prefix_scan
from rosterline.llm.license_rules import RULES, Rule

# In lowercased text, every non-alphanumeric ASCII character is a word separator.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_FIELDS = "rule: INT, label: STRING, keyword: STRING, pattern: STRING, priority: INT, confidence: DOUBLE"


def scan_licenses(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add `n_words`, `detections`, `licenses` and `score` to every row, replacing existing columns with those names.

    Detections are (start, end, rule, label, priority, confidence, is_suppressed) structs, sorted by position.
    Positions are zero-based word offsets, `end` is exclusive, and `rule` is an index into `rules`. A detection is
    suppressed by a higher-priority one that overlaps it or an equal-priority one that contains it. For identical
    spans of equal priority, the earlier rule wins.

    `licenses` holds the sorted labels of the unsuppressed detections, and `score` is their maximum confidence.
    A null or empty text has no words or detections, and scores 0.
    """
    words = F.regexp_extract_all(
        F.lower(null_to_empty("text")), F.lit(_WORD_PATTERN), 0
    )

    def scan(all_words: Column) -> Column:
        detections = let(_match_rules(all_words, rules), _resolve_overlaps)
        return F.struct(
            F.size(all_words).cast("long").alias("n_words"),
            detections.alias("detections"),
        )

    # Wrap the scan in a generator so it runs once per row, however many columns and filters reference it.
    scanned = documents.select(
        nest_input_columns(), F.inline(F.transform(F.array(words), scan))
    )
    unsuppressed = F.filter("detections", lambda detection: ~detection["is_suppressed"])
    summary = {
        "licenses": F.sort_array(F.array_distinct(unsuppressed["label"])),
        "score": F.zeroifnull(F.array_max(unsuppressed["confidence"])),
    }
    return unnest_input_columns(
        scanned.withColumns(summary), "n_words", "detections", *summary
    )


def _match_rules(words: Column, rules: Sequence[Rule]) -> Column:
    """Return all matches of the rules whose keyword appears in `words`, sorted by start offset."""
    rule_records = [
        rule._asdict() | {"rule": index} for index, rule in enumerate(rules)
    ]
    rule_array = F.from_json(
        F.lit(json.dumps(rule_records)), f"ARRAY<STRUCT<{_RULE_FIELDS}>>"
    )
    keywords = F.from_json(
        F.lit(json.dumps(sorted({rule.keyword for rule in rules}))), "ARRAY<STRING>"
    )

    def match_rule(text: Column, rule: Column) -> Column:
        spans = find_match_spans(
            text, F.format_string(" (?:%s)(?= )", rule["pattern"]), _count_words
        )
        fields = [
            rule[name].alias(name)
            for name in ("rule", "label", "priority", "confidence")
        ]
        return F.transform(
            spans,
            lambda span: F.struct(
                span["start"].alias("start"), span["end"].alias("end"), *fields
            ),
        )

    def apply_rules(matched_keywords: Column) -> Column:
        candidates = F.filter(
            rule_array, lambda rule: F.array_contains(matched_keywords, rule["keyword"])
        )
        padded_text = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
        matches = let(
            padded_text,
            lambda text: F.flatten(
                F.transform(candidates, lambda rule: match_rule(text, rule))
            ),
        )
        return F.when(F.size(matched_keywords) > 0, F.sort_array(matches)).otherwise(
            F.array()
        )

    return let(F.array_intersect(words, keywords), apply_rules)


def _count_words(text: Column) -> Column:
    """Count the words in `text`, assuming each is preceded by a single space."""
    return F.regexp_count(text, F.lit(" "))


def _resolve_overlaps(detections: Column) -> Column:
    """Add `is_suppressed` to each detection, comparing only within groups of overlapping spans."""

    def suppresses(other: Column, current: Column) -> Column:
        overlaps = (other["start"] < current["end"]) & (current["start"] < other["end"])
        contains = (other["start"] <= current["start"]) & (
            current["end"] <= other["end"]
        )
        wins_tie = (
            (other["start"] < current["start"])
            | (current["end"] < other["end"])
            | (other["rule"] < current["rule"])
        )
        same_priority = other["priority"] == current["priority"]
        return (overlaps & (other["priority"] > current["priority"])) | (
            same_priority & contains & wins_tie
        )

    def flag_suppressed(group: Column) -> Column:
        return F.transform(
            group,
            lambda current: current.withField(
                "is_suppressed",
                F.exists(group, lambda other: suppresses(other, current)),
            ),
        )

    def find_boundaries(max_ends: Column) -> Column:
        indices = F.sequence(F.lit(0), F.size(detections))
        return F.filter(
            indices,
            lambda i: ~(
                F.get(detections, i)["start"] < F.get(max_ends, i - 1)
            ).eqNullSafe(True),
        )

    def split_groups(boundaries: Column) -> Column:
        ends = F.slice(boundaries, 2, F.size(boundaries))
        return F.transform(
            ends,
            lambda end, i: F.slice(detections, boundaries[i] + 1, end - boundaries[i]),
        )

    return F.flatten(
        F.transform(
            let(
                let(prefix_scan(detections["end"], F.greatest), find_boundaries),
                split_groups,
            ),
            flag_suppressed,
        )
    )
