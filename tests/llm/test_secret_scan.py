"""Test secret rules against regexes, and the CRF tagger against brute force and held-out text."""

import hashlib
import re
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from reelindex.llm.crf import OUTSIDE, decode
from reelindex.llm.queries import secret_scan
from reelindex.llm.secret_examples import generate_labelled_examples
from reelindex.llm.secret_scan import fit_tagger_to_corpus, scan_secrets, tag_secrets
from tests.compare import read_table_rows
from tests.llm.documents import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_rule_spans(text: str) -> list[tuple]:
    assignments = re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.ASCII | re.IGNORECASE)
    spans = [("assign", *m.span()) for m in assignments if len(m[2]) >= 8]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark):
    rng = Random(1)
    rows = [(n, generate_text(rng, 40).capitalize() + ".") for n in range(200)]
    return fit_tagger_to_corpus(
        documents(spark, rows + EDGE_CASE_ROWS), max_examples=1500
    )


def test_decode_returns_highest_scoring_tag_sequence():
    rng = np.random.default_rng(0)
    for _ in range(60):
        emissions = rng.normal(size=(6, 3)) * 2 + np.outer(
            rng.random(6) < 0.5, [12, 0, 0]
        )
        transitions = rng.normal(size=(3, 3))
        scores = {
            tags: emissions[range(6), tags].sum()
            + sum(
                transitions[tag_pair]
                for tag_pair in pairwise([OUTSIDE, *tags, OUTSIDE])
            )
            for tags in product(range(3), repeat=6)
        }
        assert tuple(decode(emissions, transitions)) == max(scores, key=scores.get)


def test_held_out_precision_and_recall(tagger):
    rng = Random(2)
    examples = generate_labelled_examples(
        [generate_text(rng, 30) for _ in range(300)], 600, seed=99
    )
    predicted = set(tag_secrets([text for text, _ in examples], tagger))
    expected = {(i, *span) for i, (_, spans) in enumerate(examples) for span in spans}
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))


def test_tagger_detects_secrets_missed_by_rules(spark, tagger):
    # These are fake test credentials.
    bearer_token = "Zk3Qw9Lr7Xc2Vb8Nm4Ty6Hp1"
    github_token = "ghp_" + "aB3dE5gH7jK9" * 3
    texts = [
        f"🙂 send it with Authorization: Bearer {bearer_token} each time",
        f"{LONG_TEXT} and {github_token}",
        "write to ann.42@mail3.example.com or 10.21.133.45 about the password reset",
    ]
    rows = scan_secrets(documents(spark, enumerate(texts)), tagger).collect()
    actual = [
        [(s.kind, row.text[s.start : s.end]) for s in row.secrets] for row in rows
    ]
    assert (
        actual[0] == [("tagged", bearer_token)]
        and actual[1][-1] == ("tagged", github_token)
        and not actual[2]
    )


def test_preserves_rule_matches_on_edge_case_rows(spark, as_if_large, tagger):
    # Synthetic values that almost match a rule or produce overlapping matches.
    texts = [
        f"🙂 Token = \"{'ab12' * 10}\" AKIA{'X' * 12} AKIA{'X' * 11} {'f' * 31}",
        "APIKEY:1234567 api_key':  '12345678 token=token = abcdefghij toKen=abcdefghij",
        f"secret\n=abcdefghij ſecret=abcdefghij AKIA{'1' * 32}",
    ]
    input_rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    rows = scan_secrets(documents(spark, input_rows), tagger).collect()
    assert [row[:2] for row in rows] == [row[:2] for row in input_rows]
    for row in rows:
        assert [
            span for span in row.secrets if span.kind != "tagged"
        ] == find_rule_spans(row.text or "")
        assert row.secrets == sorted(row.secrets, key=lambda span: span.start)


def test_batched_tagging_matches_unbatched(tagger):
    texts = [
        part
        for text, _ in generate_labelled_examples([], 40, seed=3)
        for part in text.split("=")
    ]
    unbatched = [
        (n, *span[1:])
        for n, text in enumerate(texts)
        for span in tag_secrets([text], tagger)
    ]
    assert list(tag_secrets(texts, tagger)) == unbatched


def test_empty_input(spark):
    docs = documents(spark, [])
    assert (
        scan_secrets(docs, fit_tagger_to_corpus(docs, max_examples=20)).collect() == []
    )


def test_query_matches_regex_reference(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    rows = secret_scan(spark, sample_dir).collect()
    flagged_by_tagger = 0
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        expected_spans = ",".join(
            ":".join(map(str, span)) for span in find_rule_spans(texts[row.doc_id])
        )
        counts = [expected_spans.count(kind) for kind in ("assign", "access", "hex")]
        assert row[1:5] == (
            *counts,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
        )
        flagged_by_tagger += row.spans != expected_spans
    assert flagged_by_tagger < 0.01 * len(rows)
