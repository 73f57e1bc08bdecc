"""All addresses, numbers and credentials in these tests are synthetic or well-known test values."""

import hashlib
import random
import re

from rosterline.llm.jobs import personal_data
from rosterline.llm.pii import detect_pii
from tests.llm.corpora import make_documents_df, with_conflicting_columns


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + pos % 2), 10))
        for pos, digit in enumerate(extract_digits(value)[::-1])
    )
    return 13 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def test_job_matches_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        *"a_@.. -+(0179😀\n",
        "x@y.z",
        "1.2",
        "255.",
        "256",
        "0000",
        "+1 555",
        "4111 1111 1111 1111",
        " order ",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 80))) for _ in range(1500)] + [
        None
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for row, text in zip(
        sorted(personal_data(spark, tmp_path).collect()), texts, strict=True
    ):
        expected = [
            [
                f"{pii_type}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, text or "")
                if is_valid(m[0])
            ]
            for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        ]
        joined_spans = ",".join(span for spans in expected for span in spans)
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == list(
            map(len, expected)
        )
        assert row.spans.startswith(joined_spans)
        assert row.base_sha256 == hashlib.sha256(joined_spans.encode()).hexdigest()


def test_redaction_depends_on_checksums_and_context(spark):
    expected_redactions = {
        "😀 ann@mail.example, +1 (202) 555-0100.": "😀 [EMAIL], [PHONE].",
        "to GB82 WEST 1234 5698 7654 32 or DE89370400440532013000": "to [IBAN] or [IBAN]",
        "SSN 078-05-1120": "SSN [SSN]",
        "routing 011000015, NHS 943 476 5919": "routing [ROUTING], NHS [NHS]",
        "call (202) 555-0100": "call [LOCAL_PHONE]",
        "from 2001:db8::1, device 00:00:5e:00:53:01": "from [IPV6], device [MAC]",
        'api_key = "0a1b2c3d4e5f6a7b8c9d0e1f"': 'api_key = "[SECRET]"',
        "root@192.0.2.1 logged in": "[EMAIL] logged in",
    }
    unchanged = [
        "GB83 WEST 1234 5698 7654 32",
        "part 078-05-1120",
        "SSN 000-05-1120",
        "routing 011000016",
        "",
        None,
    ]
    unchanged += [
        "4111 1111 1111 1112",
        "1.2.3.256 at 12:30:45",
        "commit 0a1b2c3d4e5f6a7b8c9d0e1f",
        "plain words",
    ] * 2
    df = with_conflicting_columns(
        make_documents_df(
            spark, [(None, text) for text in [*expected_redactions, *unchanged]]
        )
    )
    assert [row.redacted for row in detect_pii(df).collect()] == [
        *expected_redactions.values(),
        *unchanged,
    ]


def test_context_words_adjust_score(spark):
    df = make_documents_df(
        spark, enumerate(["version 1.2.3.4", "see 1.2.3.4", "1.2.3.4 is my IP"])
    )
    assert [row.spans[0].score for row in detect_pii(df).collect()] == [0.5, 0.7, 1.0]


def test_handles_long_repetitive_texts_and_many_spans(spark):
    texts = [
        "a" * 500_000 + " @",
        "1 " * 100_000,
        "7" * 200_000,
        "a@" + "b." * 100_000,
        "é a@b.example" * 20_000,
    ]
    actual = detect_pii(make_documents_df(spark, enumerate(texts))).collect()
    assert [len(row.spans) for row in actual] == [0, 0, 0, 1, 20_000]
    assert actual[-1].redacted == "é [EMAIL]" * 20_000


def test_empty_input_returns_no_rows(spark):
    assert detect_pii(make_documents_df(spark, [])).isEmpty()
