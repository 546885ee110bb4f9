"""Sequential reference implementations of the order-dependent logic, used as test oracles."""

import math
from collections import Counter

import numpy as np


def is_valid_rating(user, movie, rating):
    return (
        user is not None
        and movie is not None
        and rating is not None
        and 0.5 <= rating <= 5
    )


class ReferenceLearner:
    def __init__(self, user_factors, movie_factors):
        self.bias = {user: bias for user, bias, _ in user_factors}
        self.users = {user: np.array(vector) for user, _, vector in user_factors}
        self.movies = {movie: np.array(vector) for movie, vector in movie_factors}
        self.moved = set()

    def predict(self, user, movie):
        return float(self.bias[user] + self.users[user] @ self.movies[movie])

    def step(self, user, movie, rating):
        """Apply one SGD update and return the pre-update error, or None if the event is skipped."""
        if not (
            is_valid_rating(user, movie, rating)
            and user in self.users
            and movie in self.movies
        ):
            return None
        error = rating - self.predict(user, movie)
        self.users[user] = self.users[user] + 0.02 * error * self.movies[movie]
        self.moved.add(user)
        return error


class ReferenceRecommender:
    """Recommend movies by popularity or from a factor model that a learner updates online."""

    def __init__(self, learner, popular_movies, seen_pairs):
        self.learner = learner
        self.popular = popular_movies
        self.seen = seen_pairs

    def score(self, user, movie):
        prediction = self.learner.predict(user, movie)
        return (
            min(max(prediction, 0.5), 5.0) if user in self.learner.moved else prediction
        )

    def movies(self, model, user, n, exclude_seen):
        if model == "popularity":
            ranked_movies = self.popular
        else:
            candidates = self.learner.movies if user in self.learner.users else []
            ranked_movies = sorted(
                candidates,
                key=lambda movie: (-round(self.score(user, movie), 9), movie),
            )
        return [
            movie
            for movie in ranked_movies
            if exclude_seen is False or (user, movie) not in self.seen
        ][:n]


class ReferenceService:
    """Simulate the full service with the popularity and SVD models, one request or feedback row at a time."""

    def __init__(self, recommender, arms, ttl_seconds):
        self.lists = recommender
        self.bandit = ReferenceBandit(arms)
        self.ttl_seconds = ttl_seconds
        self.cache = {}
        self.counts = Counter()
        self.overlaps = []

    def take_feedback(self, _, user, movie, rating, model, ts):
        if is_valid_rating(user, movie, rating):
            model = "svd" if model is None else model
            self.bandit.pull(model, ((rating >= 3) + (rating >= 4)) / 2)
            self.counts[model, "clicks"] += 1
        if self.lists.learner.step(user, movie, rating) is not None:
            self.cache = {
                key: entry for key, entry in self.cache.items() if key[0] != user
            }

    def respond(self, request_id, user, model, n, exclude_seen, use_cache, shadow, ts):
        """Serve one request and return ``(request_id, model, status, cache_hit, movies)``."""
        model = "svd" if shadow else model or self.bandit.choice()
        n = 10 if n is None else n
        if not 1 <= n <= 50:
            return request_id, model, "bad_n", False, None
        if model not in ("svd", "popularity"):
            return request_id, model, "unknown_model", False, None
        cache_key = (user, model, n)
        movies = self.lists.movies(model, user, n, exclude_seen)
        if shadow:
            shadow_movies = self.lists.movies(
                "popularity", user, min(n, 3), exclude_seen
            )
            self.overlaps.append(
                len(set(movies[:3]) & set(shadow_movies)) / max(1, len(movies[:3]))
            )
        elif use_cache is not False:
            cache_hit = (
                cache_key in self.cache
                and (ts - self.cache[cache_key][0]).total_seconds() <= self.ttl_seconds
            )
            self.counts[model, "hits" if cache_hit else "misses"] += 1
            if cache_hit:
                return request_id, model, "ok", True, self.cache[cache_key][1]
            self.cache[cache_key] = (ts, movies)
            if not movies:
                del self.cache[cache_key]
        self.counts[model, "impressions"] += bool(movies)
        return (
            request_id,
            model,
            "ok" if movies else "no_recommendations",
            False,
            movies or None,
        )


class ReferenceCache:
    def __init__(self, ttl_seconds=3600):
        self.ttl_seconds = ttl_seconds
        self.entries = {}

    def look_up(self, request_id, user, key, ts):
        """Return the ID of the request that populated the entry, caching this request on a miss."""
        entries = self.entries.setdefault(user, {})
        if (
            key not in entries
            or (ts - entries[key][1]).total_seconds() > self.ttl_seconds
        ):
            entries[key] = (request_id, ts)
        return entries[key][0]

    def forget(self, user):
        self.entries.pop(user, None)


class ReferenceBandit:
    def __init__(self, arms):
        self.arms = {
            model: (pulls, total_reward)
            for model, _, pulls, total_reward in sorted(arms, key=lambda arm: arm[1])
        }

    def choice(self):
        exploration_factor = 2 * math.log(
            max(1, sum(pulls for pulls, _ in self.arms.values()))
        )
        ucb_scores = {
            model: (
                round(total_reward / pulls + math.sqrt(exploration_factor / pulls), 9)
                if pulls
                else math.inf
            )
            for model, (pulls, total_reward) in self.arms.items()
        }
        return max(ucb_scores, key=ucb_scores.get)

    def pull(self, model, reward):
        if model in self.arms:
            pulls, total_reward = self.arms[model]
            self.arms[model] = (pulls + 1, total_reward + reward)
