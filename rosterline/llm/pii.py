"""Detect and redact PII in text using built-in Spark functions, without a shuffle.

A regex finds candidate spans, a validator such as a checksum confirms them, and context words adjust their score.
Patterns use possessive quantifiers and match only from the start of a run of their characters, so they take linear
time and cannot overflow the stack on long texts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.llm.corpus import null_to_empty
from rosterline.llm.expressions import let, find_match_spans, prefix_scan

_CONTEXT_CHARS = 40
_CONTEXT_BOOST = 0.35
_CONTEXT_PENALTY = 0.2
# Context words suggesting that a number identifies an object rather than a person.
_NEGATIVE_CONTEXT_WORDS = "order invoice version build release isbn sku serial checksum commit tracking sample"


@dataclass(frozen=True)
class Recogniser:
    """Detection rule for one PII type. `score` is the base score of a valid span, before context adjustments."""

    kind: str
    pattern: str
    score: float
    context: str
    is_valid: Callable[[Column], Column] = F.isnotnull
    # Prefilter: every match contains a character from this class, so texts without one are skipped.
    needs: str = "0-9"

    def spans(self, text: Column) -> Column:
        def score_span(span: Column) -> Column:
            boost = _CONTEXT_BOOST * _has_context_word(span["context"], self.context)
            penalty = _CONTEXT_PENALTY * _has_context_word(
                span["context"], _NEGATIVE_CONTEXT_WORDS
            )
            score = F.round(F.least(self.score + boost - penalty, F.lit(1.0)), 2)
            offsets = (span[name].alias(name) for name in ("start", "end"))
            return F.struct(
                F.lit(self.kind).alias("kind"), *offsets, score.alias("score")
            )

        candidates = find_match_spans(
            text, F.lit(self.pattern), context_chars=_CONTEXT_CHARS
        )
        return F.transform(
            F.filter(candidates, lambda span: self.is_valid(span["value"])), score_span
        )


def _has_context_word(context: Column, words: str) -> Column:
    return context.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words.split())})(?!\p{{L}})"
    ).cast("int")


def _extract_digits(value: Column) -> Column:
    return F.transform(
        F.regexp_extract_all(value, F.lit("[0-9]"), 0), lambda digit: digit.cast("int")
    )


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)


def _digit_count(value: Column) -> Column:
    return F.regexp_count(value, F.lit("[0-9]"))


def passes_luhn(value: Column) -> Column:
    """Validate the Luhn checksum: after doubling every second digit from the right, the digit sum must end in 0."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return (
        _array_sum(F.transform(F.reverse(_extract_digits(value)), weight_digit)) % 10
        == 0
    )


def passes_mod_97(value: Column) -> Column:
    """Validate the IBAN checksum.

    After moving the first four characters to the end and mapping A-Z to 10-35, the number modulo 97 must be 1.
    """

    def update_remainder(remainder: Column, char: Column) -> Column:
        return (
            remainder * F.when(char <= "9", 10).otherwise(100)
            + F.conv(char, 36, 10).cast("int")
        ) % 97

    chars = F.regexp_extract_all(
        F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4))), F.lit("[^ ]"), 0
    )
    return F.aggregate(chars, F.lit(0), update_remainder) == 1


def _make_checksum_validator(
    weights: Sequence[int], modulus: int
) -> Callable[[Column], Column]:
    def is_valid(value: Column) -> Column:
        return (
            _array_sum(
                F.zip_with(
                    _extract_digits(value),
                    F.lit(list(weights)),
                    lambda digit, weight: digit * weight,
                )
            )
            % modulus
            == 0
        )

    return is_valid


def _is_card_number(value: Column) -> Column:
    return _digit_count(value).between(13, 19) & passes_luhn(value)


def _is_ipv4(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_ipv6(value: Column) -> Column:
    num_groups = F.regexp_count(value, F.lit("[^:]+"))
    num_double_colons = F.regexp_count(value, F.lit(":(?=:)"))
    return ((num_double_colons == 0) & (num_groups == 8)) | (
        (num_double_colons == 1) & num_groups.between(2, 7)
    )


def _looks_random(value: Column) -> Column:
    return F.regexp_count(value, F.lit("[0-9][A-Za-z]|[A-Za-z][0-9]")) >= 3


# Valid spans of these PII types score at least 0.5 in any context.
CONTACT_AND_PAYMENT_RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        "email mail contact write correo courriel",
        needs="@",
    ),
    Recogniser(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.7,
        "ip address host client login",
        _is_ipv4,
    ),
    Recogniser(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        "card credit debit visa amex karte carte tarjeta",
        _is_card_number,
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        "phone call tel mobile cell fax telefon téléphone teléfono",
        lambda value: _digit_count(value).between(9, 15),
    ),
)
RECOGNISERS = (
    *CONTACT_AND_PAYMENT_RECOGNISERS,
    Recogniser(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}+|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b",
        0.9,
        "iban account bank konto compte cuenta",
        passes_mod_97,
    ),
    Recogniser(
        "routing",
        r"(?<![0-9])[0-9]{9}(?![0-9])",
        0.3,
        "routing aba rtn",
        _make_checksum_validator((3, 7, 1) * 3, 10),
    ),
    Recogniser(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.4,
        "ssn social security taxpayer",
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
    ),
    Recogniser(
        "nhs",
        r"(?<![0-9])[0-9]{3} ?[0-9]{3} ?[0-9]{4}(?![0-9])",
        0.3,
        "nhs patient",
        _make_checksum_validator(range(10, 0, -1), 11),
    ),
    Recogniser(
        "local_phone",
        r"(?<![0-9(+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        0.4,
        "phone call tel mobile cell fax",
    ),
    Recogniser(
        "ipv6",
        r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}+\p{XDigit}{1,4}+(?![\w:])",
        0.6,
        "ip host",
        _is_ipv6,
    ),
    Recogniser(
        "mac",
        r"(?<![\w:-])\p{XDigit}{2}(?:[:-]\p{XDigit}{2}){5}(?![\w:-])",
        0.4,
        "mac device ethernet hwaddr",
    ),
    Recogniser(
        "secret",
        r"(?<![\w+/-])[\w+/-]{20,}+={0,2}",
        0.35,
        "token key apikey secret password passwd bearer credential",
        _looks_random,
    ),
)


def find_pii_spans(
    text: Column | str,
    min_score: float = 0.5,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
) -> Column:
    """Return an array of (kind, start, end, score), ordered by recogniser and then start; empty for null text.

    Offsets are zero-based and count code points, and `end` is exclusive. Spans of different kinds may overlap.
    """
    text, char_classes = null_to_empty(text), sorted(
        {recogniser.needs for recogniser in recognisers}
    )

    def run_recognisers(has_class: Column) -> Column:
        spans = F.array(
            *(
                F.when(has_class[char_classes.index(r.needs)], r.spans(text))
                for r in recognisers
            )
        )
        return F.filter(
            F.flatten(F.array_compact(spans)), lambda span: span["score"] >= min_score
        )

    return let(
        F.array(*(text.rlike(f"[{char_class}]") for char_class in char_classes)),
        run_recognisers,
    )


def redacted(text: Column | str, spans: Column) -> Column:
    """Replace each span with a `[KIND]` placeholder, merging overlapping spans. Null text stays null."""

    def build_redacted_text(
        chars: Column, sorted_spans: Column, offsets: Column
    ) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            preceding_text = F.array_join(
                F.slice(chars, offsets[index] + 1, span["start"] - offsets[index]), ""
            )
            return F.when(
                span["start"] >= offsets[index],
                F.format_string("%s[%S]", preceding_text, span["kind"]),
            )

        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""),
            F.substr(text, F.element_at(offsets, -1) + 1),
        )

    def mask_spans(sorted_spans: Column) -> Column:
        running_max_ends = prefix_scan(
            F.array_prepend(sorted_spans["end"], 0), F.greatest
        )
        masked = let(
            F.split(text, ""),
            lambda chars: let(
                running_max_ends,
                lambda offsets: build_redacted_text(chars, sorted_spans, offsets),
            ),
        )
        return F.when(F.size(sorted_spans) > 0, masked)

    spans_by_start = F.array_sort(
        spans, lambda left, right: left["start"] - right["start"]
    )
    return F.coalesce(let(spans_by_start, mask_spans), text)


def detect_pii(documents: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add the PII `spans` and the `redacted` text, overwriting any existing columns with those names."""
    with_spans = documents.withColumn("spans", find_pii_spans("text", min_score))
    return with_spans.withColumn("redacted", redacted("text", F.col("spans")))
