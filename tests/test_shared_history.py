"""Tests for RatingHistory, which lets models serving the same requests share one scan of the ratings."""

import pytest
from tastegrid.models.base import RatingHistory
from tastegrid.operators.matrix import user_profiles
from tests.helpers import assert_same_rows, collect_rows
from tests.tables import make_df

ROWS = [
    (1, 10, 4.0),
    (1, 10, 4.0),
    (1, 11, 3.0),
    (2, 10, 5.0),
    (2, 10, 1.0),
    (3, 11, 2.0),
    (3, 12, 1.0),
    (4, 12, 1.0),
]


@pytest.fixture(scope="module")
def history(spark):
    return RatingHistory.stored(
        make_df(spark, "user_id bigint, movie_id bigint, rating double", ROWS)
    )


@pytest.mark.parametrize("lowest", [1, 2, 6])
def test_filtered_history_profiles_match_filtered_ratings(history, lowest):
    filtered_df = history.ratings.where(f"rating >= {lowest}")
    assert_same_rows(
        collect_rows(history.narrowed_to(filtered_df).profiles),
        collect_rows(user_profiles(filtered_df)),
    )


def test_selecting_profiles_deduplicates_users_and_preserves_all_ratings(
    spark, history
):
    selected_history = history.with_profiles_of(
        make_df(spark, "user_id bigint", [(2,), (2,), (None,), (9,)])
    )
    assert collect_rows(selected_history.profiles) == [(2, [10], [6.0], [2])]
    assert selected_history.ratings.count() == len(ROWS)
