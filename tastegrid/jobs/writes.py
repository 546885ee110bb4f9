"""Write helpers that make jobs idempotent.

A job with multiple outputs first appends its new input rows, along with any decisions made for them, to
a single *journal* table. Every other output is then updated incrementally from the journal and tracks
its own offset, so a failure between two writes neither loses nor duplicates rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tastegrid.operators.relational import latest_per_key
from tastegrid.operators.sequence import with_row_number
from tastegrid.sources.stored import StoredTable


def propagate_journal(
    journal: StoredTable,
    target: StoredTable,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Transform the journal rows that ``target`` has not yet processed and append or upsert the result."""
    if pending := journal.appended_after(target.position()):
        offset, pending_df = pending
        (target.upsert if target.key else target.append)(transform(pending_df), offset)


def assign_next_ids(
    log_table: StoredTable, df: DataFrame, id_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Assign sequential ids starting after the highest id in ``log_table``, or at 1 if it is empty."""
    return with_row_number(
        df, order_cols, id_col, start=(log_table.last_id(id_col) or 0) + 1
    )


def upsert_latest(
    table: StoredTable,
    updates_df: DataFrame,
    recency_cols: Sequence[str],
    per: Sequence[str] = (),
) -> None:
    """Upsert the latest row per table key and ``per`` columns, making writes idempotent and order-independent."""
    existing_df = table.read().join(
        updates_df.select(*table.key).distinct(), table.key, "left_semi"
    )
    table.upsert(
        latest_per_key(
            updates_df.unionByName(existing_df), [*table.key, *per], recency_cols
        )
    )
