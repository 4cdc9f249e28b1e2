"""Detect and redact personally identifiable information (PII) using only Spark SQL expressions.

A recognizer's regex finds candidate spans, its validator checks them, and context words just before or
after a span raise or lower its score. Each document is processed within its own row, so there is no
shuffle, and the cost is roughly linear in the text length regardless of the number of spans.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm.steps import text_or_empty

MIN_SCORE = 0.5
CONTEXT_BOOST = 0.3
CONTEXT_PENALTY = 0.2
CHARS_BEFORE, CHARS_AFTER = 40, 20

# Context words suggesting that a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "build",
    "order",
    "invoice",
    "serial",
    "isbn",
    "sku",
    "tracking",
)

_SPANS_TYPE = "array<struct<start: int, end: int, kind: string, score: double>>"
# UTF-32 big-endian BOM.
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Used directly in a lambda, it is re-evaluated per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def _extract_digits(candidate: Column) -> Column:
    return F.regexp_replace(candidate, "[^0-9]", "")


def has_digits(candidate: Column, least: int, most: int) -> Column:
    """Check that the digit count is between `least` and `most`, inclusive."""
    return F.length(_extract_digits(candidate)).between(least, most)


def passes_luhn(candidate: Column, least: int, most: int) -> Column:
    """Check that the candidate has `least` to `most` digits and a valid Luhn check digit."""
    weighted_digits = F.transform(
        F.split(F.reverse(_extract_digits(candidate)), ""),
        lambda digit, i: digit.cast("int") * (1 + i % 2),
    )
    checksum = F.aggregate(
        weighted_digits, F.lit(0), lambda acc, x: acc + x - 9 * (x > 9).cast("int")
    )
    return F.when(has_digits(candidate, least, most), checksum % 10 == 0).otherwise(
        False
    )


def passes_mod97(candidate: Column) -> Column:
    """Check that an IBAN has a valid length and check digits (ISO 7064)."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    compact = F.regexp_replace(candidate, " ", "")
    rotated = F.regexp_replace(compact, "^(.{4})(.*)$", "$2$1")
    return F.length(compact).between(15, 34) & (
        F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
    )


def has_valid_octets(candidate: Column) -> Column:
    """Check that every IPv4 octet is at most 255."""
    return F.forall(
        F.split(candidate, r"\."),
        lambda octet: F.ifnull(octet.try_cast("int") <= 255, F.lit(False)),
    )


def has_ipv6_groups(candidate: Column) -> Column:
    """Check that an IPv6 address has eight groups, or three to seven with a single `::` zero compression."""
    num_groups = F.regexp_count(candidate, F.lit("[^:]+"))
    num_gaps = F.regexp_count(candidate, F.lit("::"))
    return F.when(num_gaps == 0, num_groups == 8).otherwise(
        (num_gaps == 1) & num_groups.between(3, 7)
    )


def is_issuable_ssn(candidate: Column) -> Column:
    """Check that a US Social Security number is outside the ranges that are never issued."""
    return ~candidate.rlike("^(000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type. Matches are leftmost and non-overlapping; invalid ones are not retried."""

    kind: str
    pattern: str  # Java regex that must not match the empty string
    score: float  # base score of a validated span, before context adjustments
    context: Sequence[str]  # context words that raise the score
    validator: Callable[[Column], Column] | None = None
    needs: Sequence[str] = (
        "0123456789"  # prefilter: text containing none of these is skipped
    )


_CARD_CONTEXT_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "carte",
    "tarjeta",
)
_IP_CONTEXT_WORDS = ("ip", "address", "host", "client", "login")
_PHONE_CONTEXT_WORDS = (
    "phone",
    "telephone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)

# Countries whose IBANs end in a full group of four, keyed by IBAN length. Only the length distinguishes
# the end of such an IBAN from a following uppercase word or amount.
_FULL_GROUP_IBANS = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    32: "LC",
}
_IBAN_PATTERNS = [
    *[
        f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{length // 4 - 1}}}"
        for length, codes in _FULL_GROUP_IBANS.items()
    ],
    "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
]

# These meet `MIN_SCORE` even with the context penalty. Possessive quantifiers and lookbehinds do not change
# the matches, but prevent quadratic backtracking and stack overflows on long runs of letters or digits.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("email", "mail", "contact", "courriel", "correo"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        0.75,
        _IP_CONTEXT_WORDS,
        has_valid_octets,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        _CARD_CONTEXT_WORDS,
        partial(passes_luhn, least=16, most=19),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.75,
        _PHONE_CONTEXT_WORDS,
        partial(has_digits, least=8, most=15),
        needs="+",
    ),
)

# Recognizers with a base score below `MIN_SCORE` only report matches near one of their context words.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        "iban",
        rf"(?=[A-Z][A-Z][0-9])(?<![A-Za-z0-9])(?:{'|'.join(_IBAN_PATTERNS)})(?![A-Za-z0-9])",
        0.8,
        ("iban", "account", "bank", "konto", "compte", "cuenta"),
        passes_mod97,
    ),
    # Global and local addresses begin with 2, 3 or f.
    Recognizer(
        "ipv6",
        r"[23fF](?<!\w.)(?<!\p{XDigit}{3}:.)(?<!::.)\p{XDigit}{3}(?:::?\p{XDigit}{1,4}+){2,7}+(?!:{0,2}\w)",
        0.6,
        _IP_CONTEXT_WORDS,
        has_ipv6_groups,
        needs=":",
    ),
    # A 16-digit card number next to another number, such as an expiry date, where the combined run fails validation.
    Recognizer(
        "adjoined_card",
        r"(?=[0-9])(?:(?<=[0-9][ -])[0-9]{16}(?![0-9])|(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){3}(?=[ -][0-9]))",
        0.6,
        _CARD_CONTEXT_WORDS,
        partial(passes_luhn, least=16, most=16),
    ),
    Recognizer(
        "short_card",
        r"[0-9](?:[ -]?[0-9])++",
        0.3,
        _CARD_CONTEXT_WORDS,
        partial(passes_luhn, least=13, most=15),
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        0.4,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        0.4,
        ("ssn", "social security", "taxpayer"),
        is_issuable_ssn,
        needs="-",
    ),
)

RECOGNIZERS = BASE_RECOGNIZERS + EXTENDED_RECOGNIZERS


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return one row per input row: `doc_id` and its PII `spans`, each with `start`, `end`, `kind` and `score`.

    Offsets are in code points, and `end` is exclusive. Spans are ordered by recognizer and then by start;
    spans of different kinds may overlap. The `min_score` threshold is inclusive.

    Null or empty text has no spans, and long text is not truncated. Duplicate rows yield duplicate results,
    null ids are preserved, other columns are ignored, and empty input yields an empty result.
    """
    return docs.select(
        "doc_id", find_pii_spans(text_or_empty(), recognizers, min_score).alias("spans")
    )


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each span found by `detect_pii` with a tag such as `[EMAIL]`, keeping all rows and columns.

    Overlapping spans are merged and take the tag of the first span. Null text stays null.
    """
    text = F.col("text").cast("string")
    sorted_spans = F.sort_array(find_pii_spans(text, recognizers, min_score))
    redacted = _bind_once(
        sorted_spans,
        lambda spans: F.when(F.size(spans) > 0, _replace(text, spans)).otherwise(text),
    )
    return docs.withColumn("text", redacted)


def find_pii_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    """Return the validated spans in `text` that score at least `min_score`."""

    def run_recognizers(prefilter_hits: Column) -> Column:
        span_arrays = [
            F.when(
                prefilter_hits[prefilters.index(recognizer.needs)],
                _find_recognizer_spans(text, recognizer),
            ).otherwise(F.array())
            for recognizer in recognizers
        ]
        return F.filter(F.concat(*span_arrays), lambda span: span["score"] >= min_score)

    prefilters = list(dict.fromkeys(recognizer.needs for recognizer in recognizers))
    predicates = [
        F.exists(F.lit(list(terms)), lambda term: F.contains(text, term))
        for terms in prefilters
    ]
    return _bind_once(F.array(*predicates), run_recognizers).cast(_SPANS_TYPE)


def _find_recognizer_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return a span for every regex match, with a null score if it fails validation.

    Spark does not return match offsets, so they are derived from the lengths of the matches and the gaps.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            context = F.concat_ws(
                " ",
                F.right(gaps[i], F.lit(CHARS_BEFORE)),
                F.left(gaps[i + 1], F.lit(CHARS_AFTER)),
            )
            is_valid = (
                recognizer.validator(matches[i])
                if recognizer.validator
                else F.lit(True)
            )
            return F.struct(
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                F.when(is_valid, _score_with_context(recognizer, context)).alias(
                    "score"
                ),
            )

        offset_deltas = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(
            _prefix_scan(offset_deltas, lambda left, right: left + right), build_span
        )

    def build_spans_or_empty(matches: Column) -> Column:
        spans = _bind_once(
            F.split(text, recognizer.pattern), partial(build_spans, matches)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return _bind_once(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), build_spans_or_empty
    )


def _score_with_context(recognizer: Recognizer, context: Column) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        alternation = "|".join(rf"\Q{word}\E" for word in words)
        return (
            context.rlike(rf"(?iu)(?<!\p{{L}})(?:{alternation})(?!\p{{L}})").cast("int")
            if words
            else F.lit(0)
        )

    adjustment = CONTEXT_BOOST * contains_any(
        recognizer.context
    ) - CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS)
    return F.least(F.round(recognizer.score + adjustment, 6), F.lit(1.0))


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a non-empty array in O(log n) passes."""

    def apply_pass(acc: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            acc,
            lambda value, i: F.when(
                i >= stride, combine(acc[i - stride], value)
            ).otherwise(value),
        )

    return _bind_once(
        values,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(arr)))), arr, apply_pass
        ),
    )


def _replace(text: Column, spans: Column) -> Column:
    """Replace `spans`, which must be sorted, with tags. Fixed-width UTF-32 allows slicing without scanning."""

    def build_redacted_text(encoded: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = F.substring(encoded, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), byte_slice), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.zeroifnull(F.get(max_ends, i - 1))
            tag = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), tag),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    running_max_ends = _prefix_scan(spans["end"], F.greatest)
    return _bind_once(
        F.encode(text, "UTF-32"),
        lambda encoded: _bind_once(
            running_max_ends, partial(build_redacted_text, encoded)
        ),
    )
