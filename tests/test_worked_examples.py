"""Check results on small tables against hand-computed values."""

from math import log2, sqrt

import pytest
from tastegrid.models.base import Audience, RatingHistory
from tastegrid.models.neighborhood import UserCF
from tastegrid.models.popularity import Popularity
from tastegrid.plans import dataset
from tests.helpers import assert_same_rows, collect_rows
from tests.tables import add_file, make_df

#            movie 1  2  3
#   user 10        3  4  .
#   user 20        4  .  3
#   user 30        .  3  4
# Every row and column has L2 norm 5, and any two rows or two columns have dot product 12, so all cosine similarities are 0.48.
RATINGS = [
    (10, 1, 3.0, 0),
    (10, 2, 4.0, 0),
    (20, 1, 4.0, 0),
    (20, 3, 3.0, 0),
    (30, 2, 3.0, 0),
    (30, 3, 4.0, 0),
]
MOVIES = [
    (1, "One", "Opera|Noir"),
    (2, "Two", "Space Opera"),
    (3, None, "(no genres listed)"),
]
PAIR_SCHEMA = "user_id bigint, movie_id bigint"


def fit_model(spark, model_cls, ratings=RATINGS):
    return model_cls.fit(
        RatingHistory.stored(make_df(spark, "ratings", ratings))
    ).stored()


def get_recommendations(spark, model, user_id):
    recommendations_df = model.recommend(
        make_df(spark, "movies", MOVIES),
        Audience(make_df(spark, "user_id bigint", [(user_id,)])),
    )
    return collect_rows(
        recommendations_df.orderBy("rank").select(
            "movie_id", "title", "score", "explanation"
        )
    )


def test_popularity(spark):
    # The global mean stays 3.5. Movie 2 scores (12 + 175) / 53, movie 3 (7 + 175) / 52 and movie 1 (9 + 175) / 53.
    model = fit_model(spark, Popularity, [*RATINGS, (40, 1, 2.0, 0), (50, 2, 5.0, 0)])
    assert get_recommendations(spark, model, 40) == [
        (2, "Two", 3.5283, "Top 66.7% most popular — rated by 3 users with avg 4.00/5"),
        (
            3,
            "Unknown",
            3.5,
            "Top 33.3% most popular — rated by 2 users with avg 3.50/5",
        ),
    ]
    assert_same_rows(
        collect_rows(model.predict(make_df(spark, PAIR_SCHEMA, [(9, 1), (9, 9)]))),
        [(9, 1, 184 / 53), (9, 9, 3.5)],
    )


def test_user_cf_recommendations_and_predictions(spark):
    # User 40 has cosine similarity 0.6 with user 10 and 0.8 with user 20.
    model = fit_model(spark, UserCF, [*RATINGS, (40, 1, 1.0, 0)])
    assert get_recommendations(spark, model, 40) == [
        (
            2,
            "Two",
            4.0,
            "Liked by 1 users with similar taste (predicted rating: 4.00/5)",
        ),
        (
            3,
            "Unknown",
            3.0,
            "Liked by 1 users with similar taste (predicted rating: 3.00/5)",
        ),
    ]
    predictions_df = model.predict(
        make_df(spark, PAIR_SCHEMA, [(10, 1), (40, 2), (9, 1)])
    )
    assert_same_rows(
        collect_rows(predictions_df),
        [(10, 1, (0.48 * 4 + 0.6 * 1) / 1.08), (40, 2, 4.0), (9, 1, 3.5)],
    )


def test_movie_features(spark, tmp_path):
    add_file(tmp_path, "ratings", [(10, 1, 2.0, 0), (20, 1, 5.0, 0), (10, 2, 5.0, 0)])
    add_file(tmp_path, "movies", MOVIES)
    features_df = dataset.movie_features(spark, str(tmp_path))
    assert_same_rows(
        collect_rows(
            features_df.select(
                "title", "rating_count", "avg_rating", "rating_std", "bayes_avg"
            )
        ),
        [
            ("One", 2, 3.5, sqrt(4.5), (7 + 10 * 4) / 12),
            ("Two", 1, 5.0, 0.0, (5 + 10 * 4) / 11),
        ],
    )
