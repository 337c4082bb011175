"""Queue mail for a downstream sender through idempotent appends to outbox tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lotwatch.sources.ledger import Ledger


def append_to_outbox(
    messages: DataFrame, root: str, table: str, batch: str
) -> DataFrame:
    """Append a batch to an outbox table unless already committed, and return the full table."""
    outbox = Ledger(messages.sparkSession, root, {table: messages.schema})
    batch_id = f"{table}: {batch}"
    if not outbox.has_batch(batch_id):
        with outbox.transaction(batch_id) as transaction:
            transaction.append(table, messages)
    return outbox.read(table)
