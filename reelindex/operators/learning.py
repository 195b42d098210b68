"""Impute missing genres and ratings with models trained on the catalogue's labelled films.

Per-word and per-person weights grow with the data, so they stay in DataFrames and are applied with
joins. Each result has a ``split`` column; test films are held out and used only for evaluation.
"""

from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelindex.functions import literals
from reelindex.functions.arrays import lower_each
from reelindex.functions.text import raw_tokens
from reelindex.model import PEOPLE_FIELDS, ROOT_TABLE, Catalogue
from reelindex.operators.documents import collect_genres_per_film
from reelindex.operators.skew import skew_join
from reelindex.workspace import materialize

# Ids are random, so their last character gives a deterministic train/test split.
HOLDOUT_CONDITION = "right(id, 1) IN ('0', '1', '2')"

# Standard deviations above chance that a word-genre co-occurrence count needs to be significant.
_SIGNIFICANCE = 3

# Pseudo-counts of average films per word and per person, which shrink the weights of rare ones.
_WORD_SMOOTHING = 3
_PERSON_SMOOTHING = 5


def _split_expr(is_missing: str, split_name: str) -> str:
    return f"CASE WHEN {is_missing} THEN '{split_name}' WHEN {HOLDOUT_CONDITION} THEN 'test' ELSE 'train' END"


def _evaluate_on_test_set(
    predictions: DataFrame, metric_expr: str
) -> tuple[float | None, int]:
    return tuple(
        predictions.filter("split = 'test'").selectExpr(metric_expr, "count(*)").first()
    )


def _log_odds(probability: str) -> str:
    return f"ln(({probability}) / (1 - ({probability})))"


def _compute_word_weights(labelled: DataFrame, priors: DataFrame) -> DataFrame:
    """Return ``(word, label, prior, weight)``, where weight is the gain in the label's log-odds."""
    counts = (
        labelled.selectExpr("label", "explode(words) AS word")
        .groupBy("word", "label")
        .agg(F.expr("count(*) AS together"))
        .selectExpr("*", "max(together) OVER (PARTITION BY word) AS films")
    )
    count_threshold = (
        f"films * prior + {_SIGNIFICANCE} * sqrt(films * prior * (1 - prior))"
    )
    smoothed = f"(together + {_WORD_SMOOTHING} * prior) / (films + {_WORD_SMOOTHING})"
    weight = f"{_log_odds(smoothed)} - {_log_odds('prior')}"
    return (
        skew_join(counts.filter("together > 1"), priors, "label")
        .filter(f"together > {count_threshold}")
        .selectExpr("word", "label", "prior", f"{weight} AS weight")
    )


def predict_genres(catalogue: Catalogue) -> DataFrame:
    """Predict each film's genre with naive Bayes on significant title and description words.

    Returns ``(id, split, labels, suggested_genre, confidence)``. Films with no significant words
    fall back to the most frequent genre.
    """
    words = lower_each(raw_tokens("concat_ws(' ', title, description)"))
    films = materialize(
        catalogue[ROOT_TABLE]
        .join(collect_genres_per_film(catalogue), "id", "left")
        .selectExpr(
            "id",
            f"{_split_expr('genres IS NULL', 'unlabeled')} AS split",
            f"array_distinct({lower_each('genres')}) AS labels",
            f"array_distinct({words}) AS words",
        )
    )
    # Append a null label to every training film, so that label's counts give the totals.
    labelled = films.filter("split = 'train'").selectExpr(
        "words", "explode(array_append(labels, NULL)) AS label"
    )
    label_counts = labelled.groupBy("label").count()
    top_labels = label_counts.orderBy(F.desc("count"), "label").take(2)
    if not top_labels:
        return films.selectExpr(
            "id",
            "split",
            "labels",
            "string(NULL) AS suggested_genre",
            "double(NULL) AS confidence",
        )

    (_, train_count), (top_genre, top_genre_count) = top_labels
    priors = label_counts.selectExpr("label", f"count / {train_count + 1} AS prior")
    word_weights = _compute_word_weights(labelled, priors)
    best_labels = (
        skew_join(
            films.selectExpr("id", "explode(words) AS word"), word_weights, "word"
        )
        .groupBy("id", "label", "prior")
        .agg(F.expr(f"{_log_odds('prior')} + sum(weight) AS odds"))
        .groupBy("id")
        .agg(F.expr("max(struct(odds, label)) AS best"))
    )
    base_odds = _log_odds(f"{top_genre_count} / {train_count + 1}")
    prediction = f"greatest(best, struct({base_odds} AS odds, {literals.string(top_genre)} AS label))"
    return films.join(best_labels, "id", "left").selectExpr(
        "id",
        "split",
        "labels",
        f"{prediction}.label AS suggested_genre",
        f"1 / (1 + exp(-{prediction}.odds)) AS confidence",
    )


def genre_accuracy(predictions: DataFrame) -> tuple[float | None, int]:
    """Return the test accuracy and test set size. Any of a film's genres counts as correct."""
    return _evaluate_on_test_set(
        predictions, "avg(int(array_contains(labels, suggested_genre)))"
    )


def _with_genre_estimate(films: DataFrame, train_count: int) -> DataFrame:
    """Add ``by_genre``, the rating predicted by ridge regression on the normalised genre vector.

    There is one feature per genre name, plus one for films with no genre.
    """
    genre_tokens = "if(size(genres) > 0, transform(genres, name -> 'genre ' || name), array('none'))"
    films = films.withColumn("genres", F.expr(genre_tokens))
    vectorizer = CountVectorizer(
        inputCol="genres", outputCol="counts", vocabSize=2**31 - 1
    ).fit(films)
    normalizer = Normalizer(inputCol="counts", outputCol="features", p=1.0)
    features_df = normalizer.transform(vectorizer.transform(films))
    ridge = LinearRegression(
        labelCol="rating",
        predictionCol="by_genre",
        regParam=2 / train_count,
        standardization=False,
    )
    model = ridge.fit(features_df.filter("split = 'train'"))
    return model.transform(features_df).drop("counts", "features")


def predict_ratings(documents: DataFrame) -> DataFrame:
    """Predict each film's rating from its genres and people, as ``(id, split, rating, estimate)``.

    Genres give a baseline estimate. Each person then adds an effect fitted to the residuals of
    their training films in the same role, weighted by their share of that role.
    """
    credit_exprs = ", ".join(
        f"transform(coalesce({field}.id, array()), person -> named_struct("
        f"'credit', xxhash64('{field}', person), 'share', 1 / size({field})))"
        for field in PEOPLE_FIELDS
    )
    films = materialize(
        documents.selectExpr(
            "id",
            f"{_split_expr('rating IS NULL', 'unrated')} AS split",
            "rating",
            "array_distinct(coalesce(genres, array())) AS genres",
            f"concat({credit_exprs}) AS credits",
        )
    )
    train_count, min_rating, max_rating = (
        films.filter("split = 'train'")
        .selectExpr("count(*)", "min(rating)", "max(rating)")
        .first()
    )
    if min_rating == max_rating:
        return films.select(
            "id", "split", "rating", F.lit(min_rating).cast("double").alias("estimate")
        )

    films = _with_genre_estimate(films, train_count)
    effects = (
        films.filter("split = 'train'")
        .selectExpr("rating - by_genre AS surplus", "inline(credits)")
        .groupBy("credit")
        .agg(
            F.expr(
                f"sum(share * surplus) / (sum(share * share) + {_PERSON_SMOOTHING}) AS effect"
            )
        )
    )
    adjustments = (
        skew_join(films.selectExpr("id", "inline(credits)"), effects, "credit")
        .groupBy("id")
        .agg(F.expr("sum(share * effect) AS by_people"))
    )
    estimate = f"least(greatest(by_genre + coalesce(by_people, 0), {min_rating}D), {max_rating}D)"
    return films.join(adjustments, "id", "left").selectExpr(
        "id", "split", "rating", f"{estimate} AS estimate"
    )


def rating_error(predictions: DataFrame) -> tuple[float | None, int]:
    """Return the root mean squared error on the test set, and the test set size."""
    return _evaluate_on_test_set(predictions, "sqrt(avg(pow(estimate - rating, 2)))")
