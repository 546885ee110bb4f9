"""Online learning: one SGD step on a user's vector for each of their ratings, in order.

A user's updates are sequential, but the data can be skewed: a shared account may send a third of all events.
Each step is a linear map of the state ``[factors, bias, 1]``, and linear maps compose. Events are therefore
range-partitioned evenly, ignoring user boundaries, and a user who spans several ranges is handled like a
prefix sum: each range reduces its last user's events to one transition matrix, the matrices are composed
to get each range's start state, and then all ranges are replayed in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from tastegrid.functions.ratings import is_valid_rating
from tastegrid.functions.vectors import dot
from tastegrid.operators.blocks import from_matrix, iter_slices, to_matrix
from tastegrid.operators.feedback import is_accepted
from tastegrid.operators.relational import union_all
from tastegrid.operators.skew import skew_aware_join
from tastegrid.session import checkpoint_root, map_concurrently, materialize

LEARNING_RATE = 0.01

_STEP_BATCH_SIZE = 64
_OUTCOMES = ("refused", "unknown_user", "unknown_movie", "total_updates")
_STEP_SCHEMA = "user_id bigint, event_id bigint, step bigint, error double, bias double, factors array<double>"


def filter_applicable_events(
    events: DataFrame, user_factors: DataFrame, movie_factors: DataFrame
) -> DataFrame:
    """Keep events that have a valid rating and whose user and movie are both in the model."""
    valid_events = events.where(is_valid_rating())
    user_ids = user_factors.select("user_id")
    movie_ids = movie_factors.select("movie_id")
    known_movie_events = skew_aware_join(
        valid_events, movie_ids, ["movie_id"], ["user_id"], "left_semi"
    )
    return skew_aware_join(
        known_movie_events, user_ids, ["user_id"], ["movie_id"], "left_semi"
    )


def stable_learning_rate(
    movie_factors: DataFrame, learning_rate: float = LEARNING_RATE
) -> float:
    """Return the learning rate, capped so that no step overshoots.

    Movie vectors from a matrix decomposition grow in norm with the number of users, so a fixed rate would diverge.
    """
    max_squared_norm = movie_factors.agg(F.max(dot("factors", "factors"))).first()[0]
    return (
        min(learning_rate, 0.5 / max_squared_norm)
        if max_squared_norm
        else learning_rate
    )


def check_learning_rate(movie_factors: DataFrame, learning_rate: float) -> None:
    """Raise ``ValueError`` if a step on the movie vector with the largest norm would increase the error."""
    stable_rate = stable_learning_rate(movie_factors, learning_rate)
    if learning_rate > 2 * stable_rate:
        raise ValueError(
            f"a learning rate of {learning_rate:g} makes user vectors diverge on these movie vectors; "
            f"the stable rate is {stable_rate:.3g}"
        )


def apply_sgd_updates(
    events: DataFrame,
    user_factors: DataFrame,
    movie_factors: DataFrame,
    learning_rate: float = LEARNING_RATE,
    order_by: Sequence[str] = ("event_id",),
) -> DataFrame:
    """Apply events from :func:`filter_applicable_events` in the given order. Each must have an ``event_id``.

    Returns one row per event: a ``step`` number that increases in that order, the ``error`` before the step,
    and the user's ``bias`` and ``factors`` after it.
    """
    checkpoint_root(events.sparkSession)
    events_with_factors = skew_aware_join(
        events, movie_factors, ["movie_id"], ["event_id"]
    )
    # A user's initial state sorts before their events as a row with a null event_id and the bias in the rating column.
    initial_states = user_factors.join(
        events.select("user_id").distinct(), "user_id", "left_semi"
    )
    ranges = (
        events_with_factors.unionByName(
            initial_states.selectExpr("user_id", "bias AS rating", "factors"),
            allowMissingColumns=True,
        )
        .orderBy("user_id", *map(asc_nulls_first, order_by))
        .select("user_id", "event_id", "rating", "factors")
        .withColumns(
            {"range": spark_partition_id(), "step": monotonically_increasing_id()}
        )
        .checkpoint()
    )
    step_size = 2 * learning_rate
    start_states = events.sparkSession.sparkContext.broadcast(
        _compute_range_start_states(ranges, step_size)
    )

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            vectors, ratings, is_initial_state = _unpack_batch(batch)
            if state is None and not is_initial_state[0]:
                state = start_states.value[batch["range"][0].as_py()].copy()
            errors = np.zeros(len(ratings))
            biases = np.zeros(len(ratings))
            updated_factors = np.zeros_like(vectors)
            for start, stop in _user_row_ranges(is_initial_state):
                if is_initial_state[start]:
                    state = _build_state_vector(vectors[start], ratings[start])
                    start = start + 1
                user_slice = slice(start, stop)
                updated_factors[user_slice], biases[user_slice] = (
                    state[:-2, 0],
                    state[-2, 0],
                )
                errors[user_slice] = _apply_sgd_steps(
                    state, vectors[user_slice], ratings[user_slice], step_size
                )
                updated_factors[user_slice] += np.cumsum(
                    step_size * errors[user_slice, None] * vectors[user_slice], axis=0
                )
            id_columns = {name: batch[name] for name in ("user_id", "event_id", "step")}
            result_columns = {
                "error": errors,
                "bias": biases,
                "factors": from_matrix(updated_factors),
            }
            yield pa.record_batch(id_columns | result_columns).filter(~is_initial_state)

    return ranges.mapInArrow(replay_partition, _STEP_SCHEMA)


def get_latest_vectors(steps: DataFrame) -> DataFrame:
    """Return each updated user's number of ``updates``, ``last_event_id``, ``bias`` and final ``factors``."""
    return steps.groupBy("user_id").agg(
        count("*").alias("updates"),
        max_by("event_id", "step").alias("last_event_id"),
        F.max("bias").alias("bias"),
        max_by("factors", "step").alias("factors"),
    )


def learner_report(
    feedback: DataFrame,
    user_factors: DataFrame,
    movie_factors: DataFrame,
    learning_rate: float = LEARNING_RATE,
) -> DataFrame:
    """Return one row with feedback counts by outcome and the RMSE with and without online updates."""
    events = filter_applicable_events(
        feedback, user_factors, movie_factors
    ).withColumnRenamed("feedback_id", "event_id")
    online_errors = apply_sgd_updates(
        events, user_factors, movie_factors, learning_rate
    ).selectExpr("error AS online_error")
    outcome = (
        when(~is_accepted(), "refused")
        .when(isnull("bias"), "unknown_user")
        .when(isnull("movie_vector"), "unknown_movie")
        .otherwise("total_updates")
    )
    frozen_error = when(
        is_accepted(), col("rating") - col("bias") - dot("factors", "movie_vector")
    )
    movie_vectors = movie_factors.selectExpr("movie_id", "factors AS movie_vector")
    joined = skew_aware_join(
        feedback, user_factors, ["user_id"], ["feedback_id"], "left"
    )
    joined = skew_aware_join(
        joined, movie_vectors, ["movie_id"], ["feedback_id"], "left"
    )
    outcomes = joined.select(
        outcome.alias("outcome"), frozen_error.alias("frozen_error")
    )
    return outcomes.unionByName(online_errors, allowMissingColumns=True).selectExpr(
        *(f"count_if(outcome = '{name}') AS {name}" for name in _OUTCOMES),
        "sqrt(avg(online_error * online_error)) AS rmse_online",
        "sqrt(avg(frozen_error * frozen_error)) AS rmse_frozen",
    )


def compare_learning_rates(
    events: DataFrame,
    user_factors: DataFrame,
    movie_factors: DataFrame,
    learning_rates: Sequence[float],
) -> DataFrame:
    """Return the prequential ``rmse`` for each learning rate, predicting every event just before training on it."""
    applicable_events = materialize(
        filter_applicable_events(events, user_factors, movie_factors)
    )

    def evaluate_rate(rate: float) -> DataFrame:
        steps = apply_sgd_updates(applicable_events, user_factors, movie_factors, rate)
        metrics = steps.selectExpr(
            "count(*) AS updates", "sqrt(avg(error * error)) AS rmse"
        )
        return metrics.select(lit(float(rate)).alias("learning_rate"), "*")

    return union_all(
        map_concurrently(events.sparkSession, evaluate_rate, learning_rates)
    )


def _compute_range_start_states(
    ranges: DataFrame, step_size: float
) -> dict[int, np.ndarray]:
    """Map each range to the end state of the previous range. Collects one vector per Spark partition."""
    num_partitions = ranges.rdd.getNumPartitions()
    if num_partitions <= 1:
        return {}

    def compute_transition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        state = last_row = None
        for batch in batches:
            vectors, ratings, is_initial_state = _unpack_batch(batch)
            start, _ = _user_row_ranges(is_initial_state)[-1]
            if is_initial_state[start]:
                state = _build_state_vector(vectors[start], ratings[start])
                start = start + 1
            elif state is None:
                state = np.eye(vectors.shape[1] + 2)
            _apply_sgd_steps(state, vectors[start:], ratings[start:], step_size)
            last_row = batch.select(["user_id", "range"])[-1:]
        if state is not None:
            yield last_row.append_column("transition", pa.array([state.tolist()]))

    def compose_transitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            batch_end_states = []
            for entry in batch["transition"]:
                transition = to_matrix(entry.values)
                state = transition if transition.shape[1] == 1 else transition @ state
                batch_end_states.append(state[:, 0])
            yield pa.record_batch(
                {
                    "range": batch["range"],
                    "state": from_matrix(np.array(batch_end_states)),
                }
            )

    transitions = ranges.mapInArrow(
        compute_transition, "user_id bigint, range int, transition array<array<double>>"
    )
    sorted_transitions = transitions.repartition("user_id").sortWithinPartitions(
        "user_id", "range"
    )
    end_states = sorted(
        sorted_transitions.mapInArrow(
            compose_transitions, "range int, state array<double>"
        ).collect()
    )
    return {
        next_row["range"]: np.array(row["state"])[:, None]
        for row, next_row in zip(end_states, end_states[1:])
    }


def _unpack_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    is_initial_state = batch["event_id"].is_null().to_numpy(zero_copy_only=False)
    return to_matrix(batch["factors"]), batch["rating"].to_numpy(), is_initial_state


def _user_row_ranges(is_initial_state: np.ndarray) -> Sequence[tuple[int, int]]:
    starts = [0, *(np.flatnonzero(is_initial_state[1:]) + 1)]
    return list(zip(starts, [*starts[1:], len(is_initial_state)]))


def _build_state_vector(factors: np.ndarray, bias: float) -> np.ndarray:
    return np.append(factors, [bias, 1.0])[:, None]


def _apply_sgd_steps(
    state: np.ndarray, vectors: np.ndarray, ratings: np.ndarray, step_size: float
) -> np.ndarray:
    """Apply the SGD steps to every column of ``state`` in place and return the last column's errors.

    Each error depends linearly on the earlier ones, so a batch of steps is solved as one triangular system.
    """
    errors = np.empty(len(ratings))
    for batch_slice in iter_slices(len(ratings), _STEP_BATCH_SIZE):
        movie_vectors = vectors[batch_slice]
        initial_errors = (
            ratings[batch_slice, None] * state[-1]
            - state[-2]
            - movie_vectors @ state[:-2]
        )
        coefficients = np.eye(len(movie_vectors)) + step_size * np.tril(
            movie_vectors @ movie_vectors.T, -1
        )
        # Reversing makes the system upper triangular, so it is solved by back substitution without pivoting.
        batch_errors = np.linalg.solve(coefficients[::-1, ::-1], initial_errors[::-1])[
            ::-1
        ]
        state[:-2] += step_size * movie_vectors.T @ batch_errors
        errors[batch_slice] = batch_errors[:, -1]
    return errors
