import random
from collections import Counter
from itertools import combinations, islice

import pytest
from pyspark.sql import functions as F

from rosterline.llm import edit_join
from rosterline.llm.corpus import digest
from rosterline.llm.edit_distance import edit_distance_within
from rosterline.llm.edit_join import generate_probes, find_similar_lines
from rosterline.llm.line_dedup import deduplicate_lines
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    random_text,
    unordered,
    with_conflicting_columns,
)


def bounded_edit_distance(a: str, b: str, limit: int) -> int | None:
    if abs(len(a) - len(b)) > limit:
        return None
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1] if row[-1] <= limit else None


def test_banded_edit_distance_matches_full_matrix_reference(spark):
    rng, limits = random.Random(1), (0, 1, 2, 5)
    texts = [
        "".join(rng.choices("ab😀", k=rng.choice([0, 1, 3, 8, 20, 70])))
        for _ in range(800)
    ]
    pairs = [
        (text, "".join(apply_random_edits(rng, text, rng.randint(0, 7), "ab😀")))
        for text in texts
    ]
    df = make_documents_df(
        spark, [(0, *pair) for pair in [*pairs, (None, "a"), ("a", None)]]
    )
    actual = df.select(
        *(edit_distance_within(F.col("text"), F.col("lang"), limit) for limit in limits)
    ).collect()
    expected = [
        tuple(bounded_edit_distance(*pair, limit) for limit in limits) for pair in pairs
    ]
    assert list(map(tuple, actual)) == [*expected, *[(None,) * len(limits)] * 2]


@pytest.mark.parametrize("edits, count", [(0, 1), (1, 4), (2, 12), (3, 26)])
def test_substring_probe_count_is_minimal(edits, count):
    assert len(generate_probes(edits)) == count


def test_similarity_join_finds_all_pairs_with_skewed_segments(spark, as_if_large):
    rng = random.Random(2)
    base_lines = ["", "ab", *(random_text(rng, count) for count in (2, 4, 6))]
    lines = {
        "".join(apply_random_edits(rng, base, rng.randint(0, 4), "abé😀"))
        for base in base_lines
        for _ in range(25)
    }
    lines |= {
        f"the same opening every time {number:05d}"
        for number in rng.sample(range(10**5), 70)
    }
    df = make_documents_df(
        spark, [(0, line) for line in [*lines, *lines, None]]
    ).select(F.col("text").alias("line"))
    line_by_digest = dict(df.select(digest("line"), "line").collect())
    actual = [
        (*sorted([line_by_digest[a], line_by_digest[b]]), distance)
        for a, b, distance in find_similar_lines(df, 3).collect()
    ]
    all_pairs = [
        (a, b, bounded_edit_distance(a, b, 3))
        for a, b in combinations(sorted(lines), 2)
    ]
    assert sorted(actual) == [pair for pair in all_pairs if pair[2]]


def test_removed_lines_reference_earliest_brute_force_match(spark, as_if_large):
    rng = random.Random(4)
    base_lines = [random_text(rng, count) for count in (3, 5, 7)]
    lines = [
        "".join(apply_random_edits(rng, base, rng.randint(0, 3), "abé😀"))
        for base in base_lines
        for _ in range(50)
    ]
    lines += [f"the same opening {rng.randrange(10**4)}" for _ in range(100)]
    rng.shuffle(lines)
    cleaned = deduplicate_lines(make_documents_df(spark, enumerate(lines)), min_chars=1)
    for row, line in zip(cleaned.orderBy("doc_id").collect(), lines, strict=True):
        candidates = (
            (0, prior_id, 0, bounded_edit_distance(line, lines[prior_id], 2))
            for prior_id in range(row.doc_id)
        )
        assert row.removed == list(
            islice((match for match in candidates if match[3] is not None), 1)
        )


def test_large_near_duplicate_group_avoids_pair_explosion(spark, monkeypatch):
    notice = "This notice was made up for a test."
    original_verify = edit_join._verified
    pair_counts = []
    near_duplicates = [
        f"{notice[:pos]}{chr(0x4E00 + n)}{notice[pos + 1 :]}"
        for n in range(60)
        for pos in range(len(notice))
    ]

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(edit_join, "_verified", count_and_verify)
    cleaned = deduplicate_lines(
        make_documents_df(
            spark, enumerate([notice.replace("test", "joke"), *near_duplicates])
        )
    )
    removals_by_original = Counter(
        removal.of_doc_id for row in cleaned.collect() for removal in row.removed
    )
    assert removals_by_original == {1: len(near_duplicates) - 1}
    assert sum(pair_counts) < 50 * len(near_duplicates)


def test_keeps_first_similar_line_in_edge_case_documents(spark):
    notice = "This page was made up for a test."
    long_line = random_text(random.Random(3), 40_000)
    documents = [
        (1, f"{notice}\n\nYes.\n{notice}\n"),
        (
            2,
            "Yet.\n \nThis page is made up for a test.\r\nThis page was made up for a tost!\nYes.",
        ),
        (3, "This page was made up for 1 tost!"),
        *[(4, "A row that occurs twice.\nYes.")] * 2,
        (4, "Another text under the same id."),
        (None, "A row that occurs twice!\nOnly here."),
        (5, None),
        (6, ""),
        (7, long_line),
        (8, f"#{long_line}#\nend"),
        (9, "\n".join(["again"] * 20_000)),
    ]
    cleaned = deduplicate_lines(
        with_conflicting_columns(make_documents_df(spark, documents))
    ).collect()
    assert unordered(
        (row.doc_id, row.text, row.n_lines, row.is_emptied) for row in cleaned
    ) == unordered(
        [
            (1, f"{notice}\n\nYes.\n", 5, False),
            (2, "Yet.\n \nThis page is made up for a test.\r", 5, False),
            (3, "", 1, True),
            *[(4, "A row that occurs twice.", 2, False)] * 2,
            (4, "Another text under the same id.", 1, False),
            (None, "Only here.", 2, False),
            (5, None, 0, False),
            (6, "", 1, False),
            (7, long_line, 1, False),
            (8, "end", 2, False),
            (9, "again", 20_000, False),
        ]
    )
    removed = {row.doc_id: list(map(tuple, row.removed)) for row in cleaned}
    assert [removed[doc_id] for doc_id in (2, 3, 8)] == [
        [(3, 1, 0, 2), (4, 1, 2, 0)],
        [(0, 2, 3, 1)],
        [(0, 7, 0, 2)],
    ]
    assert {(row.key, row.carried, row.line, row["a.b"]) for row in cleaned} == {
        ("mine",) * 4
    }


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(make_documents_df(spark, [])).isEmpty()
