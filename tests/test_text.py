"""Tests for the tokenizers, stemmers and analyzer."""

import random
import re
from collections import Counter
from dataclasses import replace
from itertools import product

import pytest
import regex

from reelindex.functions.stemming import english_stem, russian_stem
from reelindex.functions.text import Analyzer
from reelindex.operators.search import Searches
from reelindex.queries import text as queries
from tests.brute_force import is_one_edit_apart, split_on_word_boundaries
from tests.compare import assert_same_rows, run_duckdb_query

ANALYZER = Analyzer({"english": ["the", "and", "it"], "russian": ["и"]})

# Examples from Porter's paper with all steps applied, plus cases for the three departures from it.
ENGLISH_STEMS = """
caresses:caress ponies:poni ties:ti caress:caress cats:cat feed:feed agreed:agre plastered:plaster
bled:bled motoring:motor sing:sing conflated:conflat troubled:troubl sized:size hopping:hop
tanned:tan falling:fall hissing:hiss fizzed:fizz failing:fail filing:file happy:happi sky:sky
relational:relat conditional:condit rational:ration valenci:valenc digitizer:digit
conformabli:conform radicalli:radic differentli:differ vileli:vile analogousli:analog
vietnamization:vietnam predication:predic operator:oper feudalism:feudal decisiveness:decis
hopefulness:hope callousness:callous formaliti:formal sensitiviti:sensit sensibiliti:sensibl
triplicate:triplic formative:form formalize:formal electriciti:electr electrical:electr
goodness:good revival:reviv allowance:allow inference:infer airliner:airlin gyroscopic:gyroscop
adjustable:adjust defensible:defens irritant:irrit replacement:replac adjustment:adjust
dependent:depend adoption:adopt homologou:homolog communism:commun activate:activ
angulariti:angular effective:effect bowdlerize:bowdler probate:probat rate:rate cease:ceas
controll:control roll:roll generalizations:gener oscillators:oscil
as:as possibly:possibl apology:apolog director's:director' agreement:agreement
"""

RUSSIAN_STEMS = """
новые:нов книги:книг фильмы:фильм ёлки:елк важнейшие:важн важности:важност вагонов:вагон
валялась:валя павшего:павш прочитавшись:прочита безопасность:безопасн длинный:длин
читающий:чита мать:мат брр:брр я:я dogs:dogs
"""


def stem_words(spark, stemmer, words) -> dict[str, str]:
    tokens_df = spark.createDataFrame([(word,) for word in words], "token string")
    return dict(tokens_df.selectExpr("token", f"{stemmer('token')} AS stem").collect())


@pytest.mark.parametrize(
    ("stemmer", "examples"),
    [(english_stem, ENGLISH_STEMS), (russian_stem, RUSSIAN_STEMS)],
    ids=["english", "russian"],
)
def test_known_stems(spark, stemmer, examples):
    expected = dict(pair.split(":") for pair in examples.split())
    assert stem_words(spark, stemmer, expected) == expected


@pytest.mark.parametrize(
    ("language", "stemmer", "sql", "letters"),
    [
        ("english", english_stem, queries.ENGLISH_STEMS_SQL, "aeiouyyybllstzwxé'1"),
        ("russian", russian_stem, queries.RUSSIAN_STEMS_SQL, "аяеёиоыбвнншть1z"),
    ],
    ids=["english", "russian"],
)
def test_random_word_stems_match_reference_sql(
    spark, make_tables, language, stemmer, sql, letters
):
    rng = random.Random(5)
    suffixes = re.findall(r"(?<=[|(%:])[a-zа-я]+(?=[|)'?])", sql) + list(letters)
    words = {
        "".join(rng.choices(letters, k=rng.randrange(7)))
        + "".join(rng.choices(suffixes, k=rng.randint(1, 3)))
        for _ in range(60_000)
    }
    input_dir = make_tables(stop_words=[(language, word) for word in words])
    words_cte = f"WITH {language}_words AS (SELECT word AS token FROM stop_words)"
    expected = {
        row["token"]: row["stem"]
        for row in run_duckdb_query(input_dir, f"{words_cte} FROM ({sql})")
    }
    actual = stem_words(spark, stemmer, words)
    assert [(w, actual[w], expected[w]) for w in words if actual[w] != expected[w]][
        :10
    ] == []


def test_analyzer_preserves_position_gaps_for_stop_words(spark):
    expected = {
        "The Running Dogs": [None, "run", "dog"],
        "Новые книги и фильмы": ["нов", "книг", None, "фильм"],
        "director's it's": ["director'", "it'"],
        "İSTANBUL ΟΔΟΣ": ["i\u0307stanbul", "οδος"],
        "\\' ${x} --": ["x"],
        "": [],
    }
    assert Searches.analyze(spark, list(expected), ANALYZER).by_text == expected


def test_analyzer_step_order_is_configurable(spark):
    analyzer = replace(ANALYZER, steps=["possessive", "english_stop", "english_stem"])
    assert Searches.analyze(spark, ["director's it's"], analyzer).terms == ["director"]
    with pytest.raises(ValueError, match="german_stem"):
        replace(ANALYZER, steps=["german_stem"])


def test_long_texts_and_tokens_are_indexed_without_truncation(spark, make_tables):
    description = "dog " * 200_000 + "x'" * 50_000 + "ponies"
    input_dir = make_tables(movies=[{"id": "f", "description": description}])
    postings_df = queries.text_postings(spark, input_dir).filter(
        "field = 'description'"
    )
    assert dict(postings_df.select("term", "freq").collect()) == {
        "dog": 200_000,
        "x'" * 50_000 + "poni": 1,
    }


def boundary_tokens_by_id(spark, input_dir) -> dict[str, list[str]]:
    tokens = {}
    for row in (
        queries.tokenize_word_boundaries(spark, input_dir).orderBy("pos").collect()
    ):
        assert row.pos == len(tokens.setdefault(row.id, []))
        tokens[row.id].append(row.token)
    return tokens


def test_word_boundaries_preserve_numbers_and_dotted_words(spark, make_tables):
    title = "Pi 3.14, 1,000 don't q.x.z. Sci-Fi 森の星 🎬 _ " + "a" * 300
    tokens = boundary_tokens_by_id(
        spark, make_tables(movies=[{"id": "f", "title": title}])
    )
    assert tokens["f"] == [
        *"pi 3.14 1,000 don't q.x.z sci fi 森 の 星".split(),
        "a" * 255,
        "a" * 45,
    ]


def test_word_boundaries_match_brute_force_on_random_text(spark, make_tables):
    rng = random.Random(11)
    alphabet = "aaЯא1'\"’.:,;_ -\r\n\u0301\u00ad\u200dﾞカ森🎬ℹ🇦½"
    titles = {
        str(n): "".join(rng.choices(alphabet, k=rng.randrange(12))) for n in range(5000)
    }
    expected = {
        key: [
            segment.lower()
            for segment in split_on_word_boundaries(title)
            if regex.search(r"[\pL\pN]", segment)
        ]
        for key, title in titles.items()
    }
    input_dir = make_tables(
        movies=[{"id": key, "title": title} for key, title in titles.items()]
    )
    tokens = boundary_tokens_by_id(spark, input_dir)
    assert [titles[key] for key in titles if tokens.get(key, []) != expected[key]][
        :10
    ] == []


def test_word_boundaries_around_plain_words_and_separators(spark, make_tables):
    alphabet = "aא1'\".:,_ -\n\u0301\u200dﾞ🎬"
    titles = [
        "".join(chars)
        for length in range(1, 5)
        for chars in product(alphabet, repeat=length)
    ]
    input_dir = make_tables(movies=[{"id": title, "title": title} for title in titles])
    tokens = boundary_tokens_by_id(spark, input_dir)

    def get_expected_tokens(title: str) -> list[str]:
        return [
            segment
            for segment in split_on_word_boundaries(title)
            if regex.search(r"[\pL\pN]", segment)
        ]

    assert [
        title for title in titles if tokens.get(title, []) != get_expected_tokens(title)
    ][:10] == []


def test_word_boundaries_with_missing_text_and_duplicate_or_null_ids(
    spark, make_tables
):
    movies = [
        *[{"id": "twice", "title": "Dog"}] * 2,
        {"id": None, "description": "- " * 100_000 + "Cat"},
        {"id": "wordless", "title": "", "description": "?! ..."},
        {"id": "untitled"},
    ]
    tokens = queries.tokenize_word_boundaries(
        spark, make_tables(movies=movies)
    ).collect()
    assert Counter(tokens) == {
        ("twice", "title", 0, "dog"): 2,
        (None, "description", 0, "cat"): 1,
    }


def assert_suggestions_match_brute_force(spark, input_dir):
    tokens_sql = f"""SELECT DISTINCT token, id FROM ({queries.TOKENIZE_FIELDS_SQL})
        WHERE field IN ('title', 'description') AND len(token) >= 4"""
    doc_freqs = Counter(row["token"] for row in run_duckdb_query(input_dir, tokens_sql))
    common_words = sorted(
        (word for word in doc_freqs if doc_freqs[word] >= 3),
        key=lambda w: (-doc_freqs[w], w),
    )
    candidates_by_word = {
        w: [c for c in common_words if is_one_edit_apart(w, c)]
        for w in doc_freqs
        if doc_freqs[w] == 1
    }
    expected = [
        {
            "token": word,
            "suggestion": candidates[0],
            "suggestion_docs": doc_freqs[candidates[0]],
            "candidates": len(candidates),
        }
        for word, candidates in candidates_by_word.items()
        if candidates
    ]
    assert expected
    assert_same_rows(queries.spelling_suggestions(spark, input_dir), expected)


def test_spelling_suggestions(spark, sample_dir):
    assert_suggestions_match_brute_force(spark, sample_dir)


def test_spelling_suggestions_with_many_similar_words(spark, make_tables):
    rng = random.Random(2)
    words = ["".join(rng.choices("aя𐐨", k=rng.randint(3, 7))) for _ in range(2500)]
    movies = [{"id": str(n), "title": word} for n, word in enumerate(words)]
    assert_suggestions_match_brute_force(
        spark,
        make_tables(movies=[*movies, {"id": "long", "description": "ab" * 100_000}]),
    )
