"""Command line: ``python -m tastegrid``, or this file under ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count

from tastegrid.jobs.batch_service import BatchService
from tastegrid.jobs.evaluation import Exam
from tastegrid.jobs.publishing import PublishedLists
from tastegrid.jobs.serving import PRIMARY_MODEL
from tastegrid.jobs.shadow import serve_with_shadows
from tastegrid.jobs.training import train
from tastegrid.models.base import Audience, Recommender
from tastegrid.models.neighborhood import ItemCF, UserCF
from tastegrid.models.registry import MODELS, ModelStore
from tastegrid.operators.bandit import STRATEGIES, Policy, arm_report, create_arms
from tastegrid.operators.experiments import agreement
from tastegrid.operators.online import LEARNING_RATE, stable_learning_rate
from tastegrid.operators.requests import TOP_N
from tastegrid.plans.catalog import analyses
from tastegrid.session import build_session, map_concurrently
from tastegrid.sources.stored import StoredTable
from tastegrid.sources.tables import read_table, stream_table
from tastegrid.streaming.live_service import LiveService
from tastegrid.streaming.service_records import ServiceRecords


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Prepare the data, fit and save models, and evaluate them."""
    options = dict.fromkeys(
        [UserCF.name, ItemCF.name], {"approximate": args.approximate_neighbors}
    )
    make_exam = Exam.quick if args.quick_evaluation else Exam.full
    return train(
        spark,
        args.data,
        args.out,
        args.models,
        args.skip_evaluation,
        options,
        make_exam,
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Precompute every known user's list from each saved model."""
    published = PublishedLists(spark, f"{args.out}/published")
    movies = StoredTable(spark, f"{args.out}/processed/movies").read()
    models = ModelStore(spark, f"{args.out}/models").load_for_serving().values()
    audience = Audience(n=args.n)
    map_concurrently(
        spark,
        lambda model: published.publish(model.name, model.recommend(movies, audience)),
        models,
    )
    return published.responses().groupBy("model").count()


def _serve(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer the requests that have no response yet."""
    service = BatchService(spark, f"{args.out}/models", f"{args.out}/served")
    service.serve(
        read_table(spark, args.data, "rec_requests"), _build_policy(args), args.cached
    )
    return service.served.responses.read().groupBy("status", "cache_hit").count()


def _shadow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer new shadow-endpoint requests from the primary model, and compare the other models with it."""
    models = ModelStore(spark, f"{args.out}/models").load_for_serving()
    primary = _get_primary_model(models)
    shadows = {
        name: partial(models.get, name) for name in models if name != primary.name
    }
    compared = serve_with_shadows(
        read_table(spark, args.data, "rec_requests"),
        primary,
        shadows,
        f"{args.out}/shadow",
    )
    return (
        compared.comparisons()
        .groupBy("shadow_model")
        .agg(count("*"), avg(agreement()).alias("avg_overlap"))
    )


def _feedback(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Take new feedback into the click log, the bandit and the user vectors that serving loads."""
    service = BatchService(spark, f"{args.out}/models", f"{args.out}/served")
    service.take_feedback(
        read_table(spark, args.data, "feedback"),
        _resolve_learning_rate(args, service.models),
    )
    return arm_report(service.ledger.bandit.read())


def _live(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the whole service over the streams of requests and feedback."""
    folder = ModelStore(spark, f"{args.out}/models")
    models = folder.load_for_serving()
    arms = create_arms(spark, models)
    rate = _resolve_learning_rate(args, models)
    service = LiveService(
        spark,
        f"{args.out}/live",
        models,
        arms,
        folder.titles(),
        _build_policy(args),
        rate,
    )
    streams = (
        stream_table(spark, args.data, name) for name in ("rec_requests", "feedback")
    )
    service.run(*streams, f"{args.out}/live/checkpoint", args.every).awaitTermination()
    return service.records.status()


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report on the live service, running or stopped, from what it has stored."""
    records = ServiceRecords(spark, f"{args.out}/live")
    return records.status() if args.status else records.report(args.model)


def _analyze(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the ready-made analyses and store its result."""
    table = StoredTable(spark, f"{args.out}/analyses/{args.name}")
    table.replace(analyses()[args.name](spark, args.data))
    return table.read()


def _build_policy(args: argparse.Namespace) -> Policy:
    return Policy(args.strategy, args.epsilon, args.seed)


def _get_primary_model(models: Mapping[str, Recommender]) -> Recommender:
    if PRIMARY_MODEL not in models:
        raise KeyError(f"train the {PRIMARY_MODEL!r} model first")
    return models[PRIMARY_MODEL]


def _resolve_learning_rate(
    args: argparse.Namespace, models: Mapping[str, Recommender]
) -> float:
    return (
        stable_learning_rate(_get_primary_model(models).movies, args.learning_rate)
        if args.stable_rate
        else args.learning_rate
    )


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    """The chosen command as ``run``, with its options."""
    parser = argparse.ArgumentParser(
        prog="tastegrid", description="Movie recommendation analytics on Spark."
    )
    commands = parser.add_subparsers(required=True)

    def command(run, reads_data: bool = True) -> argparse.ArgumentParser:
        options = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        if reads_data:
            options.add_argument("--data", required=True, help="folder of input tables")
        options.add_argument(
            "--out", required=True, help="folder for models and job outputs"
        )
        options.set_defaults(run=run)
        return options

    training = command(_train)
    training.add_argument("--models", nargs="+", choices=MODELS, default=list(MODELS))
    training.add_argument("--skip-evaluation", action="store_true")
    training.add_argument(
        "--quick-evaluation", action="store_true", help="on 5,000 ratings and 500 users"
    )
    training.add_argument(
        "--approximate-neighbors", action="store_true", help="for very many users"
    )
    command(_publish, reads_data=False).add_argument(
        "-n", type=int, default=TOP_N, help="list length"
    )
    serving = command(_serve)
    feedback = command(_feedback)
    live = command(_live)
    serving.add_argument(
        "--cached",
        action="store_true",
        help="reuse lists until feedback or training changes them",
    )
    live.add_argument(
        "--every", help="keep running, one batch per interval such as '1 minute'"
    )
    for choosing in (serving, live):
        choosing.add_argument("--strategy", choices=STRATEGIES, default=Policy.strategy)
        choosing.add_argument(
            "--epsilon",
            type=float,
            default=Policy.epsilon,
            help="chance of a random arm",
        )
        choosing.add_argument("--seed", type=int, default=Policy.seed)
    for learning in (feedback, live):
        learning.add_argument("--learning-rate", type=float, default=LEARNING_RATE)
        learning.add_argument(
            "--stable-rate",
            action="store_true",
            help="lower the rate until no step overshoots",
        )
    command(_shadow)
    report = command(_report, reads_data=False)
    report.add_argument("--model", choices=MODELS)
    report.add_argument(
        "--status", action="store_true", help="settings, best arm and backlog instead"
    )
    command(_analyze).add_argument("name", choices=analyses(), metavar="name")
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the head of its summary."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tastegrid").setLevel(logging.INFO)
    args.run(build_session(), args).show(truncate=60)


if __name__ == "__main__":
    main()
