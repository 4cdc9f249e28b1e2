"""All addresses and numbers in these tests are synthetic."""

import hashlib
import random
import re

import pytest

from tallylake.llm.pii import BASE_RECOGNIZERS, detect_pii, redact_pii
from tallylake.llm.queries import personal_data_spans
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_rows,
    read_sample_rows,
)
from tests.support.probes import get_physical_plan


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    digits = extract_digits(match)[::-1]
    return (
        16 <= len(digits) <= 19
        and sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def find_expected_spans(text):
    return [
        (entity_type, *match.span())
        for entity_type, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_spans_by_row(spark, rows, *options):
    detections = detect_pii(documents(spark, rows), *options).collect()
    return sort_rows(
        (doc_id, [(span.kind, span.start, span.end) for span in spans])
        for doc_id, spans in detections
    )


def redact_texts(spark, *texts):
    return [
        row.text
        for row in redact_pii(documents(spark, [*enumerate(texts)]))
        .sort("doc_id")
        .collect()
    ]


def test_query_matches_brute_force_without_python_udfs_or_shuffle(spark, medium_dir):
    def build_expected_row(doc_id, text):
        spans = find_expected_spans(text)
        digest = hashlib.sha256(
            ",".join("{}:{}:{}".format(*span) for span in spans).encode()
        ).hexdigest()
        return (
            doc_id,
            *[
                sum(span[0] == entity_type for span in spans)
                for entity_type in REFERENCE_PATTERNS
            ],
            digest,
        )

    result_df = personal_data_spans(spark, medium_dir)
    assert collect_sorted_rows(result_df, *result_df.columns[:-1]) == sort_rows(
        build_expected_row(*row) for row in read_sample_rows(medium_dir)
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))


def test_edge_case_rows_and_fuzzed_texts_match_brute_force(spark):
    fragments = [*"..  --@@+()_aé😀\n07", "255", "256", "0001", "a@b.c", "1.2.3.4"]
    fragments += ["4111111111111111", "+1 555 0100"]
    rng = random.Random(9)
    rows = make_edge_case_rows() + [
        (100 + i, "".join(rng.choices(fragments, k=25))) for i in range(1_500)
    ]
    expected = sort_rows((doc_id, find_expected_spans(text)) for doc_id, text in rows)
    assert collect_spans_by_row(spark, rows, BASE_RECOGNIZERS) == expected


def test_additional_entity_types_are_validated_by_checksum_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": ["iban"],
        "pay GB83 WEST 1234 5698 7654 32 now": [],
        "Amex 378282246310005": ["short_card"],
        "count 378282246310005": [],
        "Amex 378282246310006": [],
        "4111111111111111 12 2031": ["adjoined_card"],
        "SSN: 219-09-9999": ["ssn"],
        "SSN: 666-09-9999": [],
        "part 219-09-9999": [],
        "(202) 555-0143 is my phone": ["local_phone"],
        "call about invoice 202-555-0143": ["local_phone"],
        "hotel 202-555-0143": [],
    }
    detections = sorted(collect_spans_by_row(spark, [*enumerate(cases)]))
    assert [
        [entity_type for entity_type, _, _ in spans] for _, spans in detections
    ] == list(cases.values())


def test_iban_match_excludes_trailing_uppercase_words_and_amounts(spark):
    texts = [
        "BE68 5390 0754 7034 BIC X",
        "ES9121000418450200051332 EUR 5",
        "AT61 1904 3002 3457 3201 2500 EUR",
    ]
    assert redact_texts(spark, *texts) == [
        "[IBAN] BIC X",
        "[IBAN] EUR 5",
        "[IBAN] 2500 EUR",
    ]


def test_distinguishes_ipv6_addresses_from_timestamps_and_code(spark):
    addresses = [
        "2001:db8::8a2e:370:7334",
        "2001:0DB8:0:0:0:0:0:1",
        "fe80::1ff:fe23:4567:890a",
    ]
    assert (
        redact_texts(spark, *[f"host:{address}." for address in addresses])
        == ["host:[IPV6]."] * 3
    )
    non_addresses = [
        "2025:12:30:45",
        "face::add",
        "2001::1::2",
        "2001:1:2:3:4:5:6:7:8",
        "x2001:db8::1",
        "2001:db8::12345",
    ]
    assert redact_texts(spark, *non_addresses, "2001:" * 60_000) == [
        *non_addresses,
        "2001:" * 60_000,
    ]


def test_context_words_adjust_confidence_score(spark):
    rows = [*enumerate(["version 10.2.3.4", "at 10.2.3.4", "client 10.2.3.4"])]
    detections = detect_pii(documents(spark, rows)).sort("doc_id").collect()
    assert [row.spans[0].score for row in detections] == pytest.approx([0.55, 0.75, 1])


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [
        "😀 a@b.example\ufeff, 10.0.0.1.",
        "x 1.2.3.4@mail.example y",
        "+44 20 7946 0958",
        "clean",
        "",
        None,
    ]
    assert redact_texts(spark, *texts) == [
        "😀 [EMAIL]\ufeff, [IP].",
        "x [IP] y",
        "[PHONE]",
        "clean",
        "",
        None,
    ]


def test_handles_long_character_runs_and_many_spans(spark):
    long_runs = [
        "a" * 300_000 + "@",
        "7" * 300_000,
        "1 " * 150_000,
        "+1" + "(" * 300_000,
    ]
    assert redact_texts(spark, *long_runs, "é a@b.example " * 20_000) == [
        *long_runs,
        "é [EMAIL] " * 20_000,
    ]


def test_empty_input_preserves_schema(spark):
    docs_df = documents(spark, [])
    assert detect_pii(docs_df).count() == 0
    assert redact_pii(docs_df).dtypes == docs_df.dtypes
