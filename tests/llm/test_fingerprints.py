import random
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from rosterline.llm.fingerprints import Fingerprinter, to_hex
from tests.llm.corpora import make_documents_df, random_text, with_conflicting_columns


def estimates(spark, minhash: Fingerprinter, pairs) -> list[float]:
    df = with_conflicting_columns(
        make_documents_df(spark, [(0, *pair) for pair in pairs])
    )
    similarity = minhash.similarity(
        minhash.fingerprint("text"), minhash.fingerprint("lang")
    )
    return [row[0] for row in df.select(similarity).collect()]


@pytest.mark.parametrize("bits", [1, 8])
@pytest.mark.parametrize("shingles", [4, 60, 1000])
def test_estimates_are_unbiased_regardless_of_empty_bins(spark, shingles, bits):
    def make_text(trial: int, start: int) -> str:
        return " ".join(
            f"w{trial}-{number}" for number in range(start, start + shingles + 4)
        )

    trials = range(60)
    shifts = (shingles // 4, shingles // 2)
    actual = estimates(
        spark,
        Fingerprinter(bits=bits),
        [(make_text(n, 0), make_text(n, shift)) for shift in shifts for n in trials],
    )
    assert fmean(actual[: len(trials)]) == pytest.approx(3 / 5, abs=0.03)
    assert fmean(actual[len(trials) :]) == pytest.approx(1 / 3, abs=0.03)


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    actual = estimates(spark, Fingerprinter(), [(f"a{n}", f"b{n}") for n in range(600)])
    assert 0 <= min(actual) <= max(actual) < 0.06


def test_similarity_of_edge_case_texts(spark):
    long_text = random_text(random.Random(1), 200_000)
    same_prefix_text = long_text[: len(long_text) // 2] + random_text(
        random.Random(2), 100_000
    )
    pairs = [
        (None, ""),
        (" \n", ""),
        ("Ab  É", "ab\té"),
        (long_text, long_text),
        (long_text, same_prefix_text),
    ]
    assert estimates(spark, Fingerprinter(), pairs) == [
        1,
        1,
        1,
        1,
        pytest.approx(1 / 3, abs=0.13),
    ]
    assert estimates(spark, Fingerprinter(), []) == []


def test_fingerprint_is_bit_packed_and_rejects_invalid_bin_count(spark):
    fingerprint = to_hex(
        Fingerprinter(bins=64, bits=2).fingerprint(F.lit("some words"))
    )
    assert len(spark.range(1).select(fingerprint).first()[0]) == 64 * 2 // 4
    with pytest.raises(ValueError, match="powers of two"):
        Fingerprinter(bins=100)
