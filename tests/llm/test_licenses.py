import random
import re

from rosterline.llm.jobs import license_report
from rosterline.llm.license_rules import RULES, parse_rules
from rosterline.llm.licenses import scan_licenses
from tests.llm.corpora import make_documents_df, lower_ascii, with_conflicting_columns

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2"],
    "licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the"
    " License, or (at your option) any later version.": ["lgpl-2.1-or-later"],
    "GNU Affero General Public License": ["agpl"],
    "GPLv2 or BSD-3-Clause": ["bsd-3", "gpl-2"],
    "CC BY-NC-SA 4.0": ["cc-by-nc-sa-4"],
    "https://creativecommons.org/licenses/by-nd/2.5/": ["cc-by-nd-2.5"],
    "Creative Commons Attribution-NonCommercial": ["cc-by-nc"],
    "Copyright (c) 2021. Tous droits réservés.": ["all-rights-reserved", "copyright"],
    "Er kam mit dem Zug, on a general public holiday, to submit license forms.": [],
    "": [],
    None: [],
}


def test_assigns_most_specific_license_label(spark):
    actual = scan_licenses(
        with_conflicting_columns(
            make_documents_df(spark, [(None, text) for text in NOTICES] * 2)
        )
    ).collect()
    assert [row.licenses for row in actual] == list(NOTICES.values()) * 2
    assert all(
        (row.score > 0) == bool(row.licenses) and row.score <= 1 for row in actual
    )


def test_every_rule_pattern_requires_its_keyword():
    assert len(RULES) > 300
    for rule in RULES:
        required = rule.pattern.replace(" )?", ")? ").replace("( ", " (")
        num_replaced = 1
        while num_replaced:
            required, num_replaced = re.subn(r"\([^()]*\)", "#", required)
        assert rule.keyword in required.split() and "|" not in required


def test_resolves_overlaps_by_priority_and_containment(spark):
    rules = [
        *parse_rules(1, 0.5, "outer A b c\ninner B c\nsame A b c\nlevel C d\nweak E f"),
        *parse_rules(2, 0.9, "strong F g"),
    ]
    (row,) = scan_licenses(
        make_documents_df(spark, [(1, "a b c d e f g, b c")]), rules
    ).collect()
    unsuppressed = [
        (match.label, match.start, match.end)
        for match in row.detections
        if not match.is_suppressed
    ]
    assert unsuppressed == [
        ("outer", 0, 3),
        ("level", 2, 4),
        ("strong", 5, 7),
        ("inner", 7, 9),
    ]
    assert len(row.detections) == 7


def test_report_counts_every_license_phrase_match(spark, tmp_path):
    phrases = {
        "under the mit license": "mit",
        "apache license version 2": "apache-2",
        "cc by nc": "cc-by-nc",
    }
    rng = random.Random(1)
    parts = [
        *phrases,
        "UNDER\nthe MİT license",
        "CC_BY-NC",
        " sa",
        ".0",
        "é",
        " ",
        "x",
        *" " * 6,
        "\x00",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(400)]
    texts += [None, "CC BY-NC 4.0, " * 20_000]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for row, text in zip(
        sorted(license_report(spark, tmp_path).collect()), texts, strict=True
    ):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
        ngrams = {
            (pos, " ".join(words[pos : pos + length]))
            for pos in range(len(words))
            for length in (3, 4)
        }
        matches = {pos: phrases[ngram] for pos, ngram in ngrams if ngram in phrases}
        assert row[1:5] == (
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        )
        assert row.base_labels == ",".join(sorted(set(matches.values())))
        assert set(matches.values()) <= set(row.labels.split(","))


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
