"""PII detection and redaction using only native Spark expressions, with no shuffle.

A regex finds candidate spans, a validator checks them, and context keywords raise or lower their confidence score.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import let, or_empty, prefix_scan

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
CONTEXT_PENALTY = 0.2


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type.

    ``pattern`` is a Java regular expression, evaluated only on texts that match the much cheaper ``trigger`` prefilter.
    ``support`` and ``doubt`` are literal context keywords that raise and lower a match's score, respectively.
    """

    kind: str
    trigger: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    support: tuple[str, ...] = ()
    doubt: tuple[str, ...] = ()


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _any_match(match: Column) -> Column:
    return match.isNotNull()


def _is_card(match: Column) -> Column:
    """Check that the match has 13 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, i: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (1 + i % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    def validate_digits(digits: Column) -> Column:
        checksum = F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), luhn_term),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        return F.length(digits).between(13, 19) & (checksum % 10 == 0)

    return let(_extract_digits(match), validate_digits)


def _is_iban(match: Column) -> Column:
    """Check that the match has 15 to 34 characters and a valid IBAN mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(
        F.replace(match, F.lit(" "), F.lit("")), "^(.{4})(.*)$", "$2$1"
    )
    return F.length(rotated).between(15, 34) & (
        F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
    )


def _is_ip(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _is_ssn(match: Column) -> Column:
    """Check that the match is outside the SSN ranges that are never issued."""
    return ~match.rlike("^(?:000|666|9)|-00-|-0000$")


_DIGIT = "[0-9]"
_PHONE_WORDS = (
    "phone",
    "telephone",
    "tel",
    "call",
    "mobile",
    "cell",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_SERIAL_WORDS = ("order", "invoice", "serial", "tracking", "isbn", "sku")

# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on long alphanumeric runs.
# Base scores of 0.75 or more pass the default threshold in any context; those below 0.5 need a supporting keyword.
RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _any_match,
        0.9,
        ("email", "mail", "contact", "courriel", "correo"),
    ),
    Recognizer(
        "ip",
        _DIGIT,
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip,
        0.75,
        ("ip", "host", "client", "server", "address"),
        ("version", "release", "section"),
    ),
    Recognizer(
        "card",
        _DIGIT,
        r"[0-9](?:[ -]?[0-9])++",
        _is_card,
        0.8,
        (
            "card",
            "credit",
            "debit",
            "visa",
            "mastercard",
            "amex",
            "karte",
            "carte",
            "tarjeta",
        ),
        _SERIAL_WORDS,
    ),
    Recognizer(
        "phone",
        _DIGIT,
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone,
        0.75,
        _PHONE_WORDS,
        _SERIAL_WORDS,
    ),
    Recognizer(
        "iban",
        _DIGIT,
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?(?<=[0-9]))"
        r"(?![A-Za-z0-9])",
        _is_iban,
        0.8,
        ("iban", "account", "bank", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "ssn",
        _DIGIT,
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _is_ssn,
        0.35,
        ("ssn", "social security", "taxpayer"),
        _SERIAL_WORDS,
    ),
    Recognizer(
        "local_phone",
        _DIGIT,
        r"(?<![\w+(])(?<![0-9)][ .-])\(?[0-9]{2,5}\)?(?:[ .-][0-9]{2,8}){1,4}+(?!\w)",
        _is_phone,
        0.3,
        _PHONE_WORDS,
        _SERIAL_WORDS,
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``spans``, the PII matches in ``text`` scoring at least ``threshold``, in recognizer order and then by start.

    Each span has a ``kind``, code point offsets ``start`` and ``end`` (exclusive), UTF-8 byte offsets ``byte_start``
    and ``byte_end``, and a ``score``. Matches of one type are leftmost and non-overlapping, and a match that fails
    validation is dropped entirely. Spans of different types may overlap. A null text has no spans.
    """
    return docs.withColumn(
        "spans", _find_all_spans(or_empty("text"), recognizers, threshold)
    )


def redact(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Replace the spans that ``detect_pii`` finds in ``text`` with tags such as ``[EMAIL]``.

    Overlapping spans are merged under the first span's tag. Null texts and texts without PII are left unchanged.
    """

    def redact_spans(spans: Column) -> Column:
        redacted = let(
            F.col("text").cast("binary"),
            lambda text_bytes: _replace_spans_with_tags(text_bytes, spans),
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(F.col("text"))

    spans = F.array_sort(
        _find_all_spans(or_empty("text"), recognizers, threshold),
        lambda a, b: a["start"] - b["start"],
    )
    return docs.withColumn("text", let(spans, redact_spans))


def _find_all_spans(
    text: Column, recognizers: Sequence[Recognizer], threshold: float
) -> Column:
    span_arrays = [
        F.when(
            text.rlike(trigger),
            F.concat(*(_find_spans(text, recognizer) for recognizer in group)),
        ).otherwise(F.array())
        for trigger, group in groupby(
            recognizers, lambda recognizer: recognizer.trigger
        )
    ]
    return F.filter(F.concat(*span_arrays), lambda span: span["score"] >= threshold)


def _find_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return validated spans. Spark does not expose match offsets, so they are prefix sums of match and gap lengths."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def compute_end_offsets(length_fn: Callable[[Column], Column]) -> Column:
            return prefix_scan(
                F.transform(
                    matches,
                    lambda match, i: length_fn(F.get(gaps, i)) + length_fn(match),
                ),
                operator.add,
            )

        def build_span(match: Column, i: Column, ends: Column) -> Column:
            end = F.get(ends["chars"], i)
            byte_end = F.get(ends["bytes"], i)
            span = F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end - F.length(match)).alias("start"),
                end.alias("end"),
                (byte_end - F.octet_length(match)).alias("byte_start"),
                byte_end.alias("byte_end"),
                _score_match(recognizer, F.get(gaps, i), F.get(gaps, i + 1)).alias(
                    "score"
                ),
            )
            return F.when(recognizer.confirm(match), span)

        end_offsets = F.struct(
            compute_end_offsets(F.length).alias("chars"),
            compute_end_offsets(F.octet_length).alias("bytes"),
        )
        return let(
            end_offsets,
            lambda ends: F.array_compact(
                F.transform(matches, lambda match, i: build_span(match, i, ends))
            ),
        )

    def build_valid_spans(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern),
            lambda gaps: locate_matches(matches, gaps),
        )
        return F.when(F.exists(matches, recognizer.confirm), spans).otherwise(F.array())

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), build_valid_spans
    )


def _score_match(
    recognizer: Recognizer, text_before: Column, text_after: Column
) -> Column:
    """Score a match using up to ``CONTEXT_CHARS`` on each side, stopping at adjacent matches of the same pattern."""
    context = F.concat_ws(
        " ",
        F.substring(text_before, -CONTEXT_CHARS, CONTEXT_CHARS),
        F.substring(text_after, 1, CONTEXT_CHARS),
    )
    score = F.lit(recognizer.score)
    for keywords, adjustment in (
        (recognizer.support, CONTEXT_BONUS),
        (recognizer.doubt, -CONTEXT_PENALTY),
    ):
        if keywords:
            score += F.when(
                context.rlike(rf"(?iU)\b(?:{'|'.join(keywords)})\b"), adjustment
            ).otherwise(0.0)
    return F.round(F.least(score, F.lit(1.0)), 6)


def _replace_spans_with_tags(text_bytes: Column, spans: Column) -> Column:
    """Replace spans with tags, slicing by byte offset because code point indexing scans from the start of the string."""

    def decode_slice(start: Column, end: Column) -> Column:
        return F.substring(text_bytes, start + 1, end - start).cast("string")

    def join_segments(running_max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(running_max_ends, i - 1), F.lit(0))
            segment = F.concat(
                decode_slice(prev_end, span["byte_start"]),
                F.lit("["),
                F.upper(span["kind"]),
                F.lit("]"),
            )
            return F.when(span["byte_start"] >= prev_end, segment)

        return F.concat(
            F.array_join(F.transform(spans, build_segment), ""),
            decode_slice(F.element_at(running_max_ends, -1), F.length(text_bytes)),
        )

    return let(prefix_scan(spans["byte_end"], F.greatest), join_segments)
