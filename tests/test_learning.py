"""Evaluate the ML models on data and labels not seen during training."""

from collections import Counter, defaultdict
from decimal import Decimal
from random import Random
from statistics import fmean

import numpy as np
import pytest

from reelindex.operators.similarity import extract_description_terms
from reelindex.operators.themes import (
    find_similar_terms,
    assign_topics,
    build_term_vectors,
)
from reelindex.queries import learning
from reelindex.queries.documents import BUILD_DOCUMENTS_SQL
from reelindex.queries.text import load_analyzer, read_stored_documents
from tests.compare import assert_same_rows, run_duckdb_query, read_table_rows
from tests.costs import shuffled
from tests.settings import LARGE_DATA_SETTINGS
from tests.tables import SMALL_CATALOGUE, generate_random_tables


def assign_split(film_id: str, has_label: bool, unlabeled_split: str) -> str:
    return (
        unlabeled_split
        if not has_label
        else "test" if film_id[-1] in "012" else "train"
    )


def test_genre_suggestions_beat_majority_class_baseline(
    spark, large_sample_dir, target
):
    documents = run_duckdb_query(
        large_sample_dir, f"SELECT id, genres FROM ({BUILD_DOCUMENTS_SQL})"
    )
    labels = {row["id"]: set(row["genres"] or ()) for row in documents}
    rows = learning.suggest_genres(spark, large_sample_dir, scores=target).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (film_id, assign_split(film_id, bool(genres), "unlabeled"))
        for film_id, genres in labels.items()
    )
    train_counts = Counter(
        label for row in rows if row.split == "train" for label in labels[row.id]
    )
    assert all(
        row.suggested_genre in train_counts and 0 <= row.confidence <= 1 for row in rows
    )

    test_rows = [row for row in rows if row.split == "test"]
    baseline = fmean(
        train_counts.most_common(1)[0][0] in labels[row.id] for row in test_rows
    )
    accuracy = fmean(row.suggested_genre in labels[row.id] for row in test_rows)
    assert accuracy > baseline + 0.3
    assert target.read().collect() == [
        ("genre_accuracy", pytest.approx(accuracy), len(test_rows))
    ]


def test_rating_estimates_beat_mean_baseline(spark, large_sample_dir, target):
    rows = learning.estimate_ratings(spark, large_sample_dir, scores=target).collect()
    films = read_table_rows(large_sample_dir, "filmwork")
    ratings = {film["id"]: float(film["rating"] or 0) or None for film in films}
    assert sorted(row[:3] for row in rows) == sorted(
        (film_id, assign_split(film_id, bool(rating), "unrated"), rating)
        for film_id, rating in ratings.items()
    )
    train_ratings = [row.rating for row in rows if row.split == "train"]
    min_rating = min(train_ratings)
    mean_rating = fmean(train_ratings)
    max_rating = max(train_ratings)
    assert all(min_rating <= row.estimate <= max_rating for row in rows)

    test_rows = [row for row in rows if row.split == "test"]
    baseline_rmse = fmean((mean_rating - row.rating) ** 2 for row in test_rows) ** 0.5
    rmse = fmean((row.estimate - row.rating) ** 2 for row in test_rows) ** 0.5
    assert rmse < 0.92 * baseline_rmse
    assert target.read().collect() == [
        ("rating_error", pytest.approx(rmse), len(test_rows))
    ]


def test_rating_model_learns_separate_effect_per_genre(spark, make_tables):
    film_genres = [(f"{n}f", "fantasy" if n % 2 else "mystery") for n in range(40)]
    folder = make_tables(
        filmwork=[
            (film_id, None, None, Decimal(9 if g == "fantasy" else 3), None)
            for film_id, g in film_genres
        ],
        genre=[(name, name, None) for name in ("fantasy", "mystery")],
        genres_filmworks=film_genres,
    )
    rows = learning.estimate_ratings(spark, folder).collect()
    assert [row.estimate for row in rows] == pytest.approx(
        [row.rating for row in rows], abs=0.5
    )


@pytest.mark.parametrize("query", [learning.suggest_genres, learning.estimate_ratings])
def test_holdout_labels_do_not_leak_into_training(spark, make_tables, query):
    tables = generate_random_tables(seed=1)
    expected_df = query(spark, make_tables(**tables)).drop("rating")
    if query is learning.suggest_genres:
        tables["genres_filmworks"] = [
            (
                film_id,
                (
                    "g6"
                    if film_id and film_id[-1] in "012" and genre_id in ("g0", "g1")
                    else genre_id
                ),
            )
            for film_id, genre_id in tables["genres_filmworks"]
        ]
    else:
        tables["filmwork"] = [
            (
                film_id,
                title,
                description,
                Decimal(1) if rating and film_id[-1] in "012" else rating,
                updated_at,
            )
            for film_id, title, description, rating, updated_at in tables["filmwork"]
        ]
    assert_same_rows(query(spark, make_tables(**tables)).drop("rating"), expected_df)


def test_predictions_are_null_without_training_data(spark, make_tables):
    folder = make_tables(
        **{**SMALL_CATALOGUE, "filmwork": SMALL_CATALOGUE["filmwork"][:1]}
    )
    assert learning.suggest_genres(spark, folder).collect() == [
        ("f1", "test", None, None)
    ]
    assert learning.estimate_ratings(spark, folder).collect() == [
        ("f1", "test", 8.6, None)
    ]


def test_films_without_links_fall_back_to_mean_rating(spark, make_tables):
    estimates_df = learning.estimate_ratings(
        spark, make_tables(filmwork=SMALL_CATALOGUE["filmwork"])
    )
    assert [row.estimate for row in estimates_df.collect()] == pytest.approx([6.0] * 6)


@pytest.fixture
def planted_dir(make_tables):
    """Write descriptions mixing common words with terms from one of 24 topics (the id prefix)."""
    rng, movies = Random(6), [{"id": "empty"}]
    for i in range(2400):
        topic = i % 24
        words = [f"t{topic}w{rng.randrange(12)}" for _ in range(5)]
        words += [f"common{rng.randrange(200)}" for _ in range(10)]
        movies.append({"id": f"{topic}-{i}", "description": " ".join(words)})
    return make_tables(movies=movies)


def test_recovers_synthetic_topics(spark, planted_dir):
    rows = learning.description_topics(spark, planted_dir).collect()
    assert len(rows) == 2401
    assert [row for row in rows if row.topic is None] == [("empty", None, None)]
    assignments = [
        (row.id.split("-")[0], row.topic_terms[0])
        for row in rows
        if row.topic is not None
    ]
    assert (
        fmean(term.startswith(f"t{true_topic}w") for true_topic, term in assignments)
        > 0.95
    )


def test_related_terms_belong_to_same_synthetic_topic(spark, planted_dir):
    related_by_term = defaultdict(list)
    for row in learning.related_terms(spark, planted_dir).orderBy("rank").collect():
        assert row.related_term != row.term
        related_by_term[row.term].append(row)
    for rows in related_by_term.values():
        assert [row.rank for row in rows] == [1, 2, 3, 4, 5]
        assert rows == sorted(rows, key=lambda row: -row.similarity)
    topic_rows = [
        row
        for term, rows in related_by_term.items()
        if term.startswith("t")
        for row in rows
    ]
    assert (
        fmean(
            row.term.split("w")[0] == row.related_term.split("w")[0]
            for row in topic_rows
        )
        > 0.95
    )


def test_recovers_minority_topic_of_rare_terms_in_large_vocabulary(spark, make_tables):
    rng, movies = Random(7), []
    for i in range(6300):
        prefix, vocab_size, num_words = (
            ("rare", 200, 4) if i < 300 else (f"t{i % 10}w", 600, 25)
        )
        words = [f"{prefix}{rng.randrange(vocab_size)}" for _ in range(num_words)]
        words += [f"only{i}", "film"]
        movies.append({"id": f"{prefix}-{i}", "description": " ".join(words)})
    folder = make_tables(movies=movies)

    rows = learning.description_topics(spark, folder).collect()
    assert len(rows) == 6300 and all(row.topic is not None for row in rows)
    minority_rows = [row for row in rows if row.id.startswith("rare")]
    assert (
        fmean(
            any(t.startswith("rare") for t in row.topic_terms) for row in minority_rows
        )
        > 0.95
    )

    related = learning.related_terms(spark, folder).filter("rank = 1").collect()
    assert {row.term for row in related} == {
        w for m in movies for w in m["description"].split()
    }
    minority_terms = {
        word for movie in movies[:300] for word in movie["description"].split()
    } - {"film"}
    assert (
        fmean(
            row.related_term in minority_terms
            for row in related
            if row.term in minority_terms
        )
        > 0.95
    )


def test_related_terms_recall_against_brute_force_search(spark, large_sample_dir):
    terms_df = extract_description_terms(
        read_stored_documents(spark, large_sample_dir),
        load_analyzer(spark, large_sample_dir),
    )
    vectors_df = build_term_vectors(terms_df)
    arrow_table = vectors_df.toArrow()
    matrix = np.array(arrow_table["weights"].to_pylist())
    fifth_best_scores = np.sort(matrix[::40] @ matrix.T)[:, -6]
    thresholds = dict(
        zip(arrow_table["node"].to_pylist()[::40], fifth_best_scores - 1e-9)
    )
    actual = find_similar_terms(vectors_df).toArrow().to_pylist()
    assert len(actual) == 5 * len(arrow_table)
    assert (
        fmean(
            row["similarity"] >= thresholds[row["term"]]
            for row in actual
            if row["term"] in thresholds
        )
        > 0.9
    )


def test_unsupervised_topics_predict_genres(spark, large_sample_dir):
    genres = {
        row["id"]: set(row["genres"] or ())
        for row in read_table_rows(large_sample_dir, "movies")
    }
    counts_by_topic = defaultdict(Counter)
    for row in learning.description_topics(spark, large_sample_dir).collect():
        counts_by_topic[row.topic].update(genres[row.id])
    baseline_hits = max(sum(counts_by_topic.values(), Counter()).values())
    assert (
        sum(max(counts.values()) for counts in counts_by_topic.values())
        > 1.4 * baseline_hits
    )


@pytest.fixture
def long_texts(spark, configure):
    """Return 1,000 documents with 100,000 term occurrences from a 150-term vocabulary."""
    configure(LARGE_DATA_SETTINGS)
    terms_expr = "transform(sequence(1, 100), place -> 'w' || pmod(hash(id) + bigint(place), 150))"
    return spark.range(1000).selectExpr("string(id) AS id", f"{terms_expr} AS terms")


def test_topic_assignment_shuffles_fewer_rows_than_term_occurrences(spark, long_texts):
    with shuffled(spark) as shuffle_metrics:
        rows = assign_topics(long_texts, count=4).collect()
    assert len(rows) == 1000 and all(row.topic is not None for row in rows)
    assert shuffle_metrics.rows < 100_000


def test_term_vectors_shuffle_fewer_rows_than_term_occurrences(spark, long_texts):
    with shuffled(spark) as shuffle_metrics:
        assert len(build_term_vectors(long_texts, count=4).collect()) == 150
    assert shuffle_metrics.rows < 100_000
