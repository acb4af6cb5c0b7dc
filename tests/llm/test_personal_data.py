"""Tests for rule-based and tagger-based PII detection. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re

import pyarrow as pa
import pytest

from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_same_rows, rows
from vitalake.llm.personal_data import detect_pii, mask_pii, train_tagger
from vitalake.llm.queries import build_pii_report, read_table
from vitalake.llm.tagger import Span

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    "a@b.c",
    "_d",
    "1.2",
    "255",
    "256",
    "000",
    "+49 ",
    "4111 1111",
    "11111111",
    "é😀",
    *"@.(- \n",
]


def reference_pii_spans(text):
    def is_valid(kind, candidate):
        digits = re.sub("[^0-9]", "", candidate)
        luhn = sum(
            sum(map(int, str(int(digit) << i % 2)))
            for i, digit in enumerate(reversed(digits))
        )
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def make_examples(seeds):
    """Generate labelled sentences containing a titled name, a local phone number, or a hard negative for either."""
    examples = []
    for seed in seeds:
        name = generate_text(-seed, 2).title()
        number = str(random.Random(seed).randrange(1000, 10_000))
        variants = [
            ("Dr. ", name, "name"),
            ("", f"(555) 555-{number}", "phone"),
            ("", name, None),
            ("", number, None),
        ]
        title, value, kind = variants[seed % 4]
        prefix = f"{generate_text(seed, seed % 7, 'abcé')} {title}"
        spans = [Span(kind, len(prefix), len(prefix + value))._asdict()] if kind else []
        examples.append(
            {
                "text": f"{prefix}{value}{'.' * (seed % 3 == 0)} {generate_text(seed + 1, seed % 5)}",
                "spans": spans,
            }
        )
    return pa.Table.from_pylist(examples)


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(make_examples(range(400)))


@pytest.fixture(scope="module")
def tagger(labelled):
    return train_tagger(labelled, max_examples=300)


def test_pii_report_matches_reference_patterns(spark, data_dir, labelled):
    rng = random.Random(0)
    texts = [text for (text,) in rows(read_table(spark, data_dir, "documents"), "text")]
    texts += ["".join(rng.choices(FRAGMENTS, k=25)) for _ in range(2000)] + [
        "4111111111111111@1.2.3.4",
        None,
    ]

    report = sorted(
        rows(build_pii_report(make_documents_df(spark, enumerate(texts)), labelled))
    )

    for text, (_, *counts, digest, spans) in zip(texts, report, strict=True):
        expected_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in reference_pii_spans(text)
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in REFERENCE_PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span in expected_spans
        ] == expected_spans
    assert all(sum(row[col_idx] for row in report) > 5 for col_idx in range(1, 5))


def test_tagger_accuracy_on_held_out_sentences(tagger):
    held_out = make_examples(range(1000, 1300))

    predicted_spans = tagger.tag(held_out["text"].combine_chunks())

    expected_spans = [
        [Span(**span) for span in spans] for spans in held_out["spans"].to_pylist()
    ]
    assert sum(map(list.__eq__, predicted_spans, expected_spans)) >= 0.97 * len(
        expected_spans
    )


def test_mask_pii_masks_rule_and_tagger_spans(spark, tagger):
    cases = {
        "😀 ask Dr. Jane Roe.\nor (555) 555-0100 and jr@example.org": "😀 ask Dr. [NAME].\nor [PHONE] and [EMAIL]",
        "ring +1 (555) 555-0100 or me@10.0.0.1": "ring [PHONE] or [EMAIL]",
        "see Green Park in 1984": "see Green Park in 1984",
        None: None,
    }
    masked_df = mask_pii(make_documents_df(spark, enumerate(cases)), tagger)
    assert_same_rows(rows(masked_df, "doc_id", "text"), enumerate(cases.values()))


def test_detect_pii_handles_edge_cases_and_long_texts(spark, odd_docs, no_docs, tagger):
    long_rows = [
        (10, "a" * 300_000 + "@"),
        (11, "1" * 300_000 + ".1.1"),
        (12, f"{LONG_TEXT} Dr. Jane Roe or a@b.cd"),
    ]
    docs_df = odd_docs.unionByName(make_documents_df(spark, long_rows, clashing=True))

    actual_rows = rows(
        detect_pii(docs_df, tagger), "doc_id", "spans.kind", "spans.start", "measured"
    )

    no_pii_rows = [
        (doc_id, [], [], "extra") for doc_id, *_ in [*EDGE_CASE_ROWS, *long_rows[:2]]
    ]
    assert_same_rows(
        actual_rows,
        [
            *no_pii_rows,
            (12, ["name", "email"], [len(LONG_TEXT) + 5, len(LONG_TEXT) + 17], "extra"),
        ],
    )
    assert rows(detect_pii(no_docs, tagger)) == []


def test_detect_pii_falls_back_to_rules_without_labelled_spans(spark, labelled):
    docs_df = make_documents_df(spark, [(1, "Dr. Jane Roe a@b.cd")])
    for unlabelled_df in (
        labelled.filter("false"),
        labelled.selectExpr("text", "if(false, spans, NULL) AS spans"),
    ):
        assert rows(detect_pii(docs_df, train_tagger(unlabelled_df)), "spans.kind") == [
            (["email"],)
        ]
