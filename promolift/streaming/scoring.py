"""Score offers as members receive them, to monitor a running campaign's expected response."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from promolift.models.scoring import score_receipts
from promolift.operators.events import flatten
from promolift.schemas import RECEIVED
from promolift.sources.saved import ModelStore, TableStore
from promolift.sources.scratch import cached
from promolift.streaming.runs import build_checkpointed_writer


def track_receipt_scores(
    events: DataFrame,
    model_location: str,
    members: DataFrame,
    offers: DataFrame,
    output: str,
) -> DataStreamWriter:
    """Score each offer receipt with the saved model and append it to the table at ``output`` exactly once."""
    model = ModelStore(events.sparkSession, model_location).load()
    receipts_df = (
        flatten(events)
        .filter(col("event") == RECEIVED)
        .select("event_id", "person", "offer", "time")
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = TableStore(batch_df.sparkSession, output)
        if store.note("batch", -1) < batch_id:
            # Scoring reads the receipts three times; cache them to avoid flattening the whole batch each time.
            with cached(batch_df):
                store.append(
                    score_receipts(model, batch_df, members, offers), batch=batch_id
                )

    return build_checkpointed_writer(receipts_df, output).foreachBatch(score_batch)
