import random
from collections import Counter

import pytest

from rosterline.llm.corpus import word_count
from rosterline.llm.mixing import mix, plan_mix
from tests.llm.corpora import (
    make_documents_df,
    random_text,
    unordered,
    with_conflicting_columns,
    words,
)


def reference_capped_targets(sizes: dict, weights: dict) -> dict:
    """Compute per-source targets by capping at three epochs and redistributing the excess until all fit their caps."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            source: 3 * sizes[source]
            for source, weight in uncapped.items()
            if scale * weight > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_plan_meets_source_targets_and_is_deterministic(spark, as_if_large):
    rng = random.Random(1)
    counts = {
        "": 2,
        "B": 25,
        "a": 300,
        "blank": 0,
        "z": 12,
        "é": 40,
        "～": 60,
        "😀": 30,
        None: 50,
    }
    rows = [
        (rng.getrandbits(40), random_text(rng, rng.randint(0, 40)), None, s)
        for s in Counter(counts).elements()
    ]
    rows += [
        (1, None, None, "blank"),
        (2, " ", None, "blank"),
        *[(None, "the same row", None, "a")] * 250,
    ]
    sizes = {
        source: sum(len(words(row[1])) for row in rows if row[3] == source)
        for source in counts
    }
    targets = reference_capped_targets(sizes, dict(zip(counts, (5, 2, 1) * 3)))

    def collect_plan(documents) -> list:
        return plan_mix(
            with_conflicting_columns(make_documents_df(spark, documents)),
            word_count("text"),
            (5, 2, 1),
        ).collect()

    actual = collect_plan(rows)
    assert len(actual) == len(rows) and unordered(actual) == unordered(
        collect_plan(rows[::-1])
    )
    for source, target in targets.items():
        source_rows = [row for row in actual if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        epoch_counts = [row.taken / row.size for row in source_rows if row.size] or [0]
        assert (
            max(epoch_counts) <= min(3, min(epoch_counts) + 1)
            and sum(epochs % 1 > 0 for epochs in epoch_counts) <= 1
        )


def test_mix_repeats_documents_and_truncates_last_copy(spark):
    long_text = random_text(random.Random(2), 199_996)
    rows = [
        (1, " a\tb\n\nc d ", "x", "small"),
        (2, long_text, None, None),
        (3, "unwanted " * 10, "x", "other"),
    ]
    mixed = mix(
        with_conflicting_columns(make_documents_df(spark, rows)),
        {"small": 11, None: 99_994},
        share=0.5,
    ).collect()
    assert unordered((row.doc_id, row.epoch, row.text) for row in mixed) == unordered(
        [
            (1, 0, rows[0][1]),
            (1, 1, rows[0][1]),
            (1, 2, " a\tb\n\nc"),
            (2, 0, " ".join(words(long_text)[:99_994])),
        ]
    )
    assert {(row.size, row.carried) for row in mixed} == {("mine", "mine")}


def test_oversized_budget_fills_every_source_to_epoch_cap(spark):
    planned = plan_mix(
        make_documents_df(spark, [(1, "a b", None, "x"), (2, "c", None, "y")]),
        word_count("text"),
        [1],
        share=9,
    )
    assert sorted(row.taken for row in planned.collect()) == [3, 6]


def test_empty_input_returns_no_rows(spark):
    assert mix(make_documents_df(spark, []), [1]).isEmpty()
