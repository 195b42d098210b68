"""Test license scanning against brute-force Dice coefficients over all passages."""

from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from reelindex.llm.license_scan import scan_licenses
from reelindex.llm.license_templates import CATEGORIES, Template, common_templates
from reelindex.llm.queries import license_scan
from tests.compare import read_table_rows
from tests.llm.documents import LONG_TEXT, EDGE_CASE_ROWS, documents


def dice(left: list[str], right: list[str]) -> float:
    bigrams = Counter(pairwise(left)), Counter(pairwise(right))
    return (
        2
        * (bigrams[0] & bigrams[1]).total()
        / (bigrams[0].total() + bigrams[1].total())
    )


def collect_licenses(spark, texts, **options) -> list[list]:
    scanned = scan_licenses(documents(spark, enumerate(texts)), **options)
    return [row.licenses for row in scanned.collect()]


def test_pruning_has_no_false_negatives(spark):
    rng = Random(1)
    template_words = [rng.choices("abcde", k=size) for size in (6, 9, 14, 60)]
    templates = [
        Template(str(n), "permissive", " ".join(w))
        for n, w in enumerate(template_words)
    ]
    texts = [" ".join(rng.choices("abcdex", k=rng.randint(0, 25))) for _ in range(300)]
    results = collect_licenses(spark, texts, templates=templates, threshold=0.6)
    assert 20 < sum(map(bool, results)) < 280
    for text, matches in zip(texts, results):
        for match in matches:
            expected_dice = dice(
                text[match.start : match.end].split(),
                template_words[int(match.license)],
            )
            assert match.dice == pytest.approx(expected_dice) and expected_dice >= 0.6
        for start in range(0, len(text), 2):
            for end in range(start + 1, len(text) + 1, 2):
                if any(
                    dice(text[start:end].split(), words) >= 0.6
                    for words in template_words
                ):
                    assert any(
                        match.start < end + 30 and start < match.end
                        for match in matches
                    )


def test_each_template_matches_only_its_own_license(spark):
    templates = common_templates()
    results = collect_licenses(
        spark, [f"Some text. {template.text} More text." for template in templates]
    )
    assert [[match[:3] for match in matches] for matches in results] == [
        [(template.license, template.category, 1.0)] for template in templates
    ]
    assert {template.category for template in templates} == set(CATEGORIES)


def test_tolerates_formatting_spelling_and_minor_edits(spark):
    mit_text = max((t.text for t in common_templates() if t.license == "MIT"), key=len)
    texts = [
        "/* "
        + mit_text.upper()
        .replace("\n", "\n * ")
        .replace("FREE OF CHARGE", "AT NO COST")
        + " */",
        "🙂 İ Licenced under the Apache Licence, v. 2.0; all rights reserved",
        f"{LONG_TEXT} CC BY-SA 4.0",
        "He drove under the bridge without a license, reserved all the rights and left MIT.",
    ]
    header_matches, notice_matches, trailing_matches, prose_matches = collect_licenses(
        spark, texts
    )
    assert [match.license for match in header_matches] == [
        "MIT"
    ] and 0.85 < header_matches[0].dice < 1
    assert [texts[1][match.start : match.end] for match in notice_matches] == [
        "under the Apache Licence, v. 2.0",
        "all rights reserved",
    ]
    assert [match.license for match in trailing_matches] == [
        "CC-BY-SA-4.0"
    ] and prose_matches == []


def test_handles_edge_case_rows(spark, as_if_large):
    rows = scan_licenses(documents(spark, EDGE_CASE_ROWS)).collect()
    assert [(*row[:2], row.licenses) for row in rows] == [
        (*row[:2], []) for row in EDGE_CASE_ROWS
    ]


def test_empty_input_or_templates(spark):
    assert collect_licenses(spark, []) == []
    assert collect_licenses(spark, ["All rights reserved"], templates=[]) == [[]]


def test_query_matches_phrase_search(spark, sample_dir):
    license_by_phrase = {
        "all rights reserved": "All-Rights-Reserved",
        "apache license": "Apache-2.0",
        "cc by-nc 4.0": "CC-BY-NC-4.0",
        "general public license, version 3": "GPL-3.0",
        "mit license": "MIT",
    }
    expected = {
        row["doc_id"]: ",".join(
            name
            for phrase, name in license_by_phrase.items()
            if phrase in row["text"].lower()
        )
        for row in read_table_rows(sample_dir, "documents")
    }
    rows = license_scan(spark, sample_dir).collect()
    assert (
        len(rows) == len(expected)
        and {row.doc_id: row.licenses for row in rows} == expected
    )
