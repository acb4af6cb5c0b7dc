"""PII detection and masking using validated regex rules, plus a trained tagger for what the rules miss."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.frames import annotate
from vitalake.llm.tagger import Span, Tagger, fit_tagger
from vitalake.operators.relational import project

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_rule": pa.bool_(),
        }
    )
)


class _RegexRule(NamedTuple):
    """A regex ``pattern``, its ``valid`` check, and a cheap prefilter ``hint`` that every valid match contains."""

    hint: str
    pattern: re.Pattern
    valid: Callable[[str], bool]


def _extract_digits(found: str) -> list[int]:
    return [int(char) for char in found if char.isdigit()]


def _is_valid_ipv4(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_valid_card_number(found: str) -> bool:
    digits = _extract_digits(found)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


# The email and IP patterns scan a non-matching run of characters only once. Naive versions would
# retry from every character in the run and take quadratic time.
_RULES = {
    "email": _RegexRule(
        "@",
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda found: "@" in found,
    ),
    "ip": _RegexRule(
        r"\.[0-9]+\.[0-9]",
        re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
        _is_valid_ipv4,
    ),
    "card": _RegexRule(
        "[0-9][ -]?[0-9][ -]?[0-9]",
        re.compile(r"[0-9](?:[ -]?[0-9])+"),
        _is_valid_card_number,
    ),
    "phone": _RegexRule(
        r"\+[0-9]",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda found: 10 <= len(_extract_digits(found)) <= 15,
    ),
}
RULE_KINDS = tuple(_RULES)


def train_tagger(labelled_df: DataFrame, *, max_examples: int = 20_000) -> Tagger:
    """Train the tagger on sentences or paragraphs with ``text`` and ``spans`` (``kind``, ``start``, ``end``).

    Offsets are in code points, end exclusive, and ``kind`` can be any label. At most ``max_examples``
    rows are sampled by hash. Null texts and incomplete spans are ignored. A tagger trained without
    any spans detects nothing.
    """
    valid_spans_expr = (
        "filter(spans, span -> span.kind IS NOT NULL AND span.start < span.end)"
    )
    valid_df = project(
        labelled_df.filter("text IS NOT NULL"),
        text="string(text)",
        spans=valid_spans_expr,
    )
    sample = valid_df.orderBy(F.xxhash64("text", "spans")).limit(max_examples).toArrow()
    spans = [
        [Span(*map(span.get, Span._fields)) for span in row or ()]
        for row in sample["spans"].to_pylist()
    ]
    return fit_tagger(sample["text"].combine_chunks(), spans)


def detect_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Scan each full text and add PII ``spans`` (``kind``, ``start``, ``end``, ``by_rule``) without a shuffle.

    Regex rules detect email addresses, IPv4 addresses, card numbers that pass the Luhn check and
    international phone numbers. Rule spans are always retained, and different kinds may overlap. The
    tagger only adds spans outside them. Offsets are in code points, end exclusive. Spans are sorted
    by start offset, with ties broken by the order of :data:`RULE_KINDS`.

    A null or empty text has no spans. Rows are processed independently, so duplicates get identical
    results and empty input gives empty output.
    """
    return annotate(
        docs,
        lambda texts: {"spans": _detect_spans(texts, tagger)},
        pa.schema({"spans": _SPANS_TYPE}),
    )


def mask_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each :func:`detect_pii` span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans merge into one placeholder that uses the first span's kind. A null text stays null.
    """

    def mask_batch(texts: pa.Array) -> dict[str, list[str | None]]:
        texts_with_spans = zip(
            texts.to_pylist(), _detect_spans(texts, tagger), strict=True
        )
        return {
            "text": [
                _mask_spans(text, spans) if spans else text
                for text, spans in texts_with_spans
            ]
        }

    return annotate(docs, mask_batch, pa.schema({"text": pa.string()}))


def _detect_spans(
    texts: pa.Array, tagger: Tagger
) -> list[list[tuple[str, int, int, bool]]]:
    spans_by_text = [[] for _ in range(len(texts))]
    candidates = pc.indices_nonzero(pc.match_substring_regex(texts, "[0-9@]"))
    for kind, rule in _RULES.items():
        for row in candidates.filter(
            pc.match_substring_regex(texts.take(candidates), rule.hint)
        ).to_pylist():
            matches = rule.pattern.finditer(texts[row].as_py())
            spans_by_text[row] += [
                (kind, *match.span(), True) for match in matches if rule.valid(match[0])
            ]
    for text, spans, tagger_spans in zip(
        texts, spans_by_text, tagger.tag(texts), strict=True
    ):
        if tagger_spans:
            spans += [
                (*span, False)
                for span in _subtract_rule_spans(text.as_py(), tagger_spans, spans)
            ]
        spans.sort(key=lambda span: span[1])
    return spans_by_text


def _subtract_rule_spans(
    text: str, tagger_spans: list[Span], rule_spans: list[tuple]
) -> Iterator[Span]:
    """Yield the parts of tagger spans that fall outside all rule spans and contain a letter or digit."""
    covered = bytearray(len(text))
    for _, start, end, _ in rule_spans:
        covered[start:end] = b"\1" * (end - start)
    for span in tagger_spans:
        for gap in re.compile(b"\0+").finditer(covered, span.start, span.end):
            if any(map(str.isalnum, text[gap.start() : gap.end()])):
                yield Span(span.kind, *gap.span())


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
