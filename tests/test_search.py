"""Test search queries against Python reference implementations over SQL-computed postings."""

import math
from collections import Counter, defaultdict
from functools import cache

from reelindex.model import PEOPLE_FIELDS
from reelindex.queries import search as queries
from reelindex.queries.text import DECLARED_TERMS_SQL, TEXT_POSTINGS_SQL
from tests.compare import (
    assert_same_rows,
    collect_rows,
    run_duckdb_query,
    read_table_rows,
)
from tests.tables import STOP_WORDS


@cache
def places_by_field(folder: str) -> dict[tuple[str, str], dict[str, list[dict]]]:
    fields = defaultdict(dict)
    for posting in run_duckdb_query(folder, TEXT_POSTINGS_SQL):
        fields[posting["id"], posting["field"]][posting["term"]] = posting["places"]
    return dict(fields)


def get_search_terms(folder: str, text: str) -> dict[int, str]:
    words = text.lower().split()
    sql = f"WITH words AS (SELECT unnest({words}) AS token) FROM ({DECLARED_TERMS_SQL})"
    terms = {row["token"]: row["term"] for row in run_duckdb_query(folder, sql)}
    return {pos: terms[word] for pos, word in enumerate(words) if word in terms}


def compute_bm25_scores(folder: str, terms: set[str]) -> Counter:
    scores = Counter()
    for field in ("title", "description", "actors_names"):
        docs = {
            doc_id: postings
            for (doc_id, name), postings in places_by_field(folder).items()
            if name == field
        }
        lengths = {
            doc_id: sum(map(len, postings.values()))
            for doc_id, postings in docs.items()
        }
        avg_length = sum(lengths.values()) / len(docs)
        for term in terms:
            term_freqs = {
                doc_id: len(postings[term])
                for doc_id, postings in docs.items()
                if term in postings
            }
            idf = math.log(
                1 + (len(docs) - len(term_freqs) + 0.5) / (len(term_freqs) + 0.5)
            )
            for doc_id, freq in term_freqs.items():
                scores[doc_id] += (
                    idf
                    * freq
                    / (freq + 1.2 * (0.25 + 0.75 * lengths[doc_id] / avg_length))
                )
    return scores


def test_ranked_search(spark, data_dir):
    expected = []
    for text in queries.RANKED_SEARCHES:
        scores = compute_bm25_scores(
            data_dir, set(get_search_terms(data_dir, text).values())
        )
        top_hits = sorted(scores.items(), key=lambda hit: (-round(hit[1], 9), hit[0]))[
            :10
        ]
        expected += [
            {"search_text": text, "hit_no": rank, "id": doc_id, "score": score}
            for rank, (doc_id, score) in enumerate(top_hits, start=1)
        ]
    assert len(expected) == 40
    assert_same_rows(queries.search_ranked(spark, data_dir), expected)


def test_phrase_search(spark, data_dir):
    expected = []
    for text in queries.PHRASE_SEARCHES:
        terms = get_search_terms(data_dir, text)
        for (doc_id, field), postings in places_by_field(data_dir).items():
            starts = set.intersection(
                *(
                    {
                        occurrence["pos"] - (pos - min(terms))
                        for occurrence in postings.get(term, ())
                    }
                    for pos, term in terms.items()
                )
            )
            if starts and field in ("title", "description"):
                hit = {"search_text": text, "id": doc_id, "field": field}
                expected.append(
                    {**hit, "matches": len(starts), "first_pos": min(starts)}
                )
    assert expected
    assert_same_rows(queries.search_phrase(spark, data_dir), expected)


def test_phrase_with_repeated_term_counts_overlapping_matches(spark, make_tables):
    folder = make_tables(
        movies=[{"id": "f", "title": "cat dog dogs dog"}], stop_words=STOP_WORDS
    )
    hits = queries.search_phrase(spark, folder, ["the dog dog", "dog cat", "the"])
    assert collect_rows(hits.select("search_text", "matches", "first_pos")) == [
        {"search_text": "the dog dog", "matches": 2, "first_pos": 1}
    ]


def test_search_without_terms_returns_no_hits(spark, sample_dir):
    assert queries.search_ranked(spark, sample_dir, ["the and", "?!"]).isEmpty()


def test_person_search(spark, data_dir):
    expected = []
    for text in queries.PERSON_SEARCHES:
        terms = set(get_search_terms(data_dir, text).values())
        for movie in read_table_rows(data_dir, "movies"):
            for path in PEOPLE_FIELDS:
                postings = places_by_field(data_dir).get(
                    (movie["id"], f"{path}.full_name"), {}
                )
                if terms <= set(postings):
                    matching_indices = set.intersection(
                        *({p["value_no"] for p in postings[t]} for t in terms)
                    )
                    ids = sorted(
                        {movie[path][i]["id"] for i in matching_indices} - {None}
                    )
                    hit = {"search_text": text, "id": movie["id"], "path": path}
                    expected.append(
                        {
                            **hit,
                            "matching_people": len(matching_indices),
                            "person_ids": ids,
                        }
                    )
    assert any(hit["matching_people"] == 0 for hit in expected)
    assert_same_rows(queries.search_nested_person(spark, data_dir), expected)


def test_facets(spark, data_dir):
    fields = places_by_field(data_dir)
    ratings = defaultdict(list)
    for text in queries.FACET_SEARCHES:
        terms = set(get_search_terms(data_dir, text).values())
        for movie in read_table_rows(data_dir, "movies"):
            doc_terms = {
                t
                for f in ("title", "description")
                for t in fields.get((movie["id"], f), ())
            }
            if terms <= doc_terms:
                for genre in set(movie["genres"] or ()) - {None}:
                    ratings[text, genre].append(movie["rating"])
    expected = []
    for (text, genre), values in ratings.items():
        finite = [
            value for value in values if value is not None and math.isfinite(value)
        ]
        expected.append(
            {
                "search_text": text,
                "genre": genre,
                "hits": len(values),
                "rated_hits": len(finite),
                "mean_rating": sum(finite) / len(finite) if finite else None,
                "top_rating": max(finite, default=None),
            }
        )
    assert expected
    assert_same_rows(queries.search_facets(spark, data_dir), expected)
