"""Check that approximate aggregations stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pytest

from reelindex.model import PEOPLE_FIELDS
from reelindex.queries import estimates
from reelindex.queries.audit import TRACKED_NOTICES_SQL
from reelindex.queries.changes import FILM_LINKS_SQL
from reelindex.queries.text import TOKENIZE_FIELDS_SQL
from tests.compare import collect_rows, run_duckdb_query, read_table_rows
from tests.tables import day


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=min(count, 2))


def test_weekly_rebuilds(spark, data_dir):
    exact = run_duckdb_query(
        data_dir,
        f"""SELECT updated_at::DATE AS day, count(DISTINCT change_id) AS notices,
                   list_distinct(list(film_id)) AS films
            FROM ({TRACKED_NOTICES_SQL}) LEFT JOIN ({FILM_LINKS_SQL}) USING (source, id)
            WHERE updated_at IS NOT NULL GROUP BY day ORDER BY day""",
    )
    films_by_day = {row["day"]: row["films"] for row in exact}
    assert sorted(estimates.approx_weekly_rebuilds(spark, data_dir).collect()) == [
        (
            row["day"],
            row["notices"],
            approx_count(len(row["films"])),
            approx_count(
                len(
                    {
                        f
                        for lag in range(7)
                        for f in films_by_day.get(row["day"] - timedelta(lag), ())
                    }
                )
            ),
        )
        for row in exact
    ]


def test_day_with_no_affected_films_has_zero_rebuilds(spark, make_tables):
    folder = make_tables(change_feed=[(1, "person", "gone", day(1), day(1))])
    assert estimates.approx_weekly_rebuilds(spark, folder).collect() == [
        (day(1).date(), 1, 0, 0)
    ]


def test_vocabulary_sizes(spark, data_dir):
    exact = run_duckdb_query(
        data_dir,
        f"""SELECT coalesce(field, 'all') AS name, count(*) AS tokens, count(DISTINCT id) AS docs,
                   count(DISTINCT token) AS words
            FROM ({TOKENIZE_FIELDS_SQL}) GROUP BY ROLLUP (field) ORDER BY name""",
    )
    assert sorted(estimates.approx_vocabulary(spark, data_dir).collect()) == [
        (row["name"], row["tokens"], row["docs"], approx_count(row["words"]))
        for row in exact
    ]


def test_vocabulary_returns_zero_totals_for_empty_input(spark, make_tables):
    assert estimates.approx_vocabulary(spark, make_tables()).collect() == [
        ("all", 0, 0, 0)
    ]


def text_bytes(value) -> int:
    if isinstance(value, (dict, list)):
        return sum(
            map(text_bytes, value.values() if isinstance(value, dict) else value)
        )
    return len(value.encode()) if isinstance(value, str) else 0


def test_size_quantiles(spark, data_dir):
    movies = read_table_rows(data_dir, "movies")
    exact = {
        "text_bytes": sorted(map(text_bytes, movies)),
        "people": sorted(
            sum(bool(p) for f in PEOPLE_FIELDS for p in m[f] or ()) for m in movies
        ),
    }
    actual = estimates.approx_document_sizes(spark, data_dir).collect()
    assert len(actual) == 10
    for measure, permille, doc_count, estimate in actual:
        values = exact[measure]
        tolerance = 0 if permille == 1000 else 1 + doc_count / 2000
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert doc_count == len(movies) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= doc_count * permille / 1000 <= max_rank + tolerance
        )


def test_frequent_tokens(spark, data_dir):
    tokens = [
        row
        for row in run_duckdb_query(data_dir, TOKENIZE_FIELDS_SQL)
        if row["field"] != "id"
    ]
    token_counts = Counter((row["field"], row["token"]) for row in tokens)
    field_totals = Counter(row["field"] for row in tokens)
    stop_word_rows = read_table_rows(data_dir, "stop_words")
    stop_words = {
        row["word"] for row in stop_word_rows if row["lang"] in ("english", "russian")
    }

    actual = collect_rows(estimates.approx_frequent_tokens(spark, data_dir))
    heavy_hitters = {
        key
        for key, count in token_counts.items()
        if count >= 0.002 * field_totals[key[0]]
    }
    assert heavy_hitters <= {(row["field"], row["token"]) for row in actual}
    for row in actual:
        assert row["field_tokens"] == field_totals[row["field"]]
        assert (
            row["estimate"]
            == token_counts[row["field"], row["token"]]
            >= 0.001 * row["field_tokens"]
        )
        assert row["is_stop_word"] == (row["token"] in stop_words)
