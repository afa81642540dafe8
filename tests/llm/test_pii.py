import random
import re

from skyledger.llm.pii import detect_pii, redact
from tests.llm.corpus import assert_native_plan, make_documents

# Every address and number in this file is either synthetic or a published sample value.


def extract_digits(match):
    return [int(digit) for digit in re.sub("[^0-9]", "", match)]


def passes_luhn(digits):
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 13 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_spans(spark, texts):
    return [
        row.spans
        for row in detect_pii(make_documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    ]


def test_spans_match_regex_reference(spark):
    rng = random.Random(2)
    fragments = [
        "a@b.cd",
        "_x@",
        "4111 1111 1111 1111",
        "10.0.0.1",
        "0255",
        "256",
        "+1 (555) 010-0199",
        "12",
        "7",
        "é😀",
    ]
    fragments += [".", ".", " ", " ", "-", "+", "@", "\n", "99999999999"]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)),
    ]
    actual = [
        [span[:3] for span in spans if span.kind in REFERENCE_PII_RULES]
        for spans in collect_spans(spark, texts)
    ]
    assert actual == [reference_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(REFERENCE_PII_RULES)


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    expected = {
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 0.8)],
        "IBAN BE68 5390 0754 7034 BIC": [("iban", 1.0)],
        "pay GB83WEST12345698765432 now": [],
        "SSN: 078-05-1120": [("ssn", 0.65)],
        "part 078-05-1120": [],
        "SSN: 666-05-1120": [],
        "Téléphone (555) 010-0199": [("local_phone", 0.6)],
        "hotel (555) 010-0199": [],
        "call +1 (555) 010-0199": [("phone", 1.0)],
        "version 1.2.3.4": [("ip", 0.55)],
        "4111111111111112": [],
    }
    actual = [
        [(span.kind, span.score) for span in spans]
        for spans in collect_spans(spark, expected)
    ]
    assert dict(zip(expected, actual)) == expected


def test_scales_to_long_repetitive_text_and_many_matches(spark):
    texts = [
        "1 " * 300_000,
        "7" * 500_000,
        "a" * 500_000 + " @",
        "x@" + "b." * 200_000,
        "é 10.0.0.1 " * 20_000,
    ]
    actual = collect_spans(spark, texts)
    assert [len(spans) for spans in actual] == [0, 0, 0, 1, 20_000]
    assert actual[-1][-1].end == len(texts[-1]) - 1


def test_redaction_replaces_only_pii_spans(spark):
    expected = {
        "é😀 ann@example.org, 192.0.2.1 ü": "é😀 [EMAIL], [IP] ü",
        "4111111111111111@example.org": "[EMAIL]",
        "x +4222222222222 y 4111-1111-1111-1111": "x [PHONE] y [CARD]",
        "in 2024 there were 12": "in 2024 there were 12",
        "": "",
        None: None,
    }
    docs = make_documents(spark, [*enumerate(expected)] * 2)
    redacted = redact(docs)
    assert_native_plan(redacted)
    assert redacted.columns == docs.columns
    assert [row.text for row in redacted.orderBy("doc_id").collect()][::2] == list(
        expected.values()
    )
    assert redact(make_documents(spark, [])).collect() == []
