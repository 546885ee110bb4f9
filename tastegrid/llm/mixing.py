"""Mix sources to target weights with weighted fair queueing, using only built-in Spark functions.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its source's
cumulative word count up to and including it, divided by the source's target. Sorting all queues by that time
interleaves them so that every prefix of the stream has the target proportions; the stream ends at the budget.
Running sums are computed over sorted ranges, so no source, however large, is processed by a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    get,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from tastegrid.llm.frames import stored, text_or_empty, temp_column_name
from tastegrid.operators.partitioning import fits_broadcast
from tastegrid.operators.sequence import with_row_number, with_running_sums
from tastegrid.operators.skew import salted_join

_BYTES_PER_SOURCE = 256


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null text counts as 0."""
    return regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+")).cast("long")


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for mixing a DataFrame with ``doc_id``, ``text`` and ``source`` columns.

    Null is treated as a separate source. Text that is null or has no words has size 0 and is never sampled. Every
    row is a document, including duplicates and rows with a null ``doc_id``. Finish time ties are broken by source.
    The same rows and seed produce the same mix regardless of partitioning, and empty input produces an empty mix.
    """

    docs: DataFrame
    entries: DataFrame
    draws: DataFrame

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: Mapping[str | None, float] | Sequence[float],
        budget_share: float = 1.0,
        max_epochs: int = 3,
        seed: int = 0,
    ) -> MixPlan:
        """Allocate a budget of ``budget_share`` times the corpus word count across sources by weight.

        ``weights`` is either a mapping from source to weight, defaulting to 0, or a list assigned cyclically
        to the sources in code point order, nulls last. Each target is capped at ``max_epochs`` times its source's
        size; the excess is redistributed to the other sources by weight. Documents are never split.
        """
        weight_values = list(
            weights.values() if isinstance(weights, Mapping) else weights
        )
        if (
            not weight_values
            or min(weight_values) < 0
            or budget_share < 0
            or max_epochs < 1
        ):
            raise ValueError(
                "a mix needs weights and a budget that are not negative, and at least one epoch"
            )
        source = col("source").cast("string")
        queue_key = struct(
            source.isNull().alias("unnamed"), coalesce(source, lit("")).alias("name")
        ).alias("queue")
        row_id = monotonically_increasing_id().alias("row")
        doc_sizes = stored(
            docs.select(
                row_id,
                _row_key().alias("identity"),
                queue_key,
                word_count().alias("size"),
            )
        )
        sources, budget = _compute_source_targets(
            doc_sizes, weights, budget_share, max_epochs
        )

        estimated_bytes = (
            sources.agg(F.sum(octet_length("queue.name") + _BYTES_PER_SOURCE)).first()[
                0
            ]
            or 0
        )
        if fits_broadcast(sources, estimated_bytes):
            entries = doc_sizes.join(broadcast(sources), "queue").drop("queue")
        else:
            entries = stored(
                salted_join(doc_sizes, sources, ["queue"], ["row"]).drop("queue")
            )

        epochs = explode(sequence(lit(1), lit(max_epochs)))
        queued = entries.where("size > 0 AND target > 0").withColumn("epoch", epochs)
        shuffle_order = [
            "number",
            "epoch",
            xxhash64(lit(seed), "epoch", "identity"),
            "identity",
            "row",
        ]
        queued = with_running_sums(queued, shuffle_order, {"sent": col("size")})
        finish_time = (col("sent") - col("words_before") * max_epochs) / col("target")
        scheduled = queued.select(
            "row", "identity", "size", "number", "epoch", finish_time.alias("finish")
        )
        sum_exprs = {"words": col("size"), "position": lit(1)}
        stream = with_running_sums(
            scheduled, ["finish", "number", "identity"], sum_exprs
        )
        # Include the document that crosses the budget if at least half of it fits.
        return cls(
            docs, entries, stream.where(col("words") - col("size") / 2 <= budget)
        )

    def report(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, source ``target``, words ``taken`` and ``copies``."""
        with_counts = self.entries.join(
            self.draws.groupBy("row").count(), "row", "left"
        )
        copies = coalesce("count", lit(0))
        usage_cols = [(copies * col("size")).alias("taken"), copies.alias("copies")]
        return with_counts.select(
            "identity.doc_id", "size", "source_size", "target", *usage_cols
        )

    def documents(self) -> DataFrame:
        """Return one row per sampled copy in stream order, adding or replacing ``position`` (1-based) and ``epoch``."""
        # A single plain join key on both sides lets the join reuse the deduplication shuffle.
        join_key = temp_column_name(self.docs)
        deduplicated = self.docs.withColumn(
            join_key, _row_key().cast("string")
        ).dropDuplicates([join_key])
        samples = self.draws.select(
            col("identity").cast("string").alias(join_key), "position", "epoch"
        )
        return (
            deduplicated.drop("position", "epoch")
            .join(samples, join_key)
            .drop(join_key)
            .orderBy("position")
        )


def _row_key() -> Column:
    """Build a key that is equal only for rows that are interchangeable in a mix."""
    return struct(
        "doc_id", xxhash64(isnull("source"), "source", text_or_empty()).alias("content")
    )


def _compute_source_targets(
    doc_sizes: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget_share: float,
    max_epochs: int,
) -> tuple[DataFrame, float]:
    """Return each source's ``number``, size, ``target`` and word offset among sampled sources, plus the budget."""
    sources = with_row_number(
        doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size")),
        ["queue"],
        "number",
        start=0,
    )
    if isinstance(weights, Mapping):
        name = when(~col("queue.unnamed"), col("queue.name"))
        weight = coalesce(
            *(
                when(name.eqNullSafe(key), float(value))
                for key, value in weights.items()
            ),
            lit(0.0),
        )
    else:
        weight = get(
            lit([float(value) for value in weights]),
            (col("number") % len(weights)).cast("int"),
        )
    cap = when(weight > 0, col("source_size") * max_epochs).otherwise(0)
    sources = sources.withColumns({"weight": weight, "cap": cap})
    total_words, total_cap = sources.agg(F.sum("source_size"), F.sum("cap")).first()
    budget = (total_words or 0) * budget_share

    # Water-filling: for each prefix, assume only its sources stay below their caps. The words per unit of weight
    # that would then exhaust the budget never exceed the true water level, and equal it for the correct prefix.
    capacity_order = [desc(col("cap") / col("weight")), "number"]
    sum_exprs = {"weights": col("weight"), "caps": col("cap")}
    prefix_sums = with_running_sums(
        sources.where("weight > 0"), capacity_order, sum_exprs
    )
    water_level = (
        prefix_sums.agg(
            F.max((col("caps") + (budget - (total_cap or 0))) / col("weights"))
        ).first()[0]
        or 0.0
    )

    sources = sources.withColumn(
        "target", least(col("cap").cast("double"), col("weight") * water_level)
    )
    queued_words = when(col("target") > 0, col("source_size")).otherwise(0)
    sources = with_running_sums(sources, ["number"], {"words": queued_words})
    words_before = (col("words") - queued_words).alias("words_before")
    return (
        stored(
            sources.select("queue", "number", "source_size", "target", words_before)
        ),
        budget,
    )
