"""Compute, save and incrementally refresh the impact table."""

from pyspark.sql import DataFrame, SparkSession

from promolift.operators.attribution import aggregate_activity
from promolift.operators.bloom import bloom_filter_rows
from promolift.operators.lift import impact_from_activity, offer_impact
from promolift.operators.updates import merge_event_updates, get_affected_persons
from promolift.plans.history import EventHistory
from promolift.plans.ingest import RelabelFn, import_feeds
from promolift.sources.saved import SavedResultNotFoundError, TableStore
from promolift.sources.scratch import materialize


def load_or_recompute_impact(
    transcript: DataFrame, portfolio: DataFrame, location: str, update: bool = False
) -> DataFrame:
    """Load the impact table saved at ``location``, or recompute and overwrite it if ``update`` is set."""
    table = TableStore(transcript.sparkSession, location)
    return table.save(offer_impact(transcript, portfolio)) if update else table.load()


def impact_from_files(
    spark: SparkSession,
    portfolio: str,
    transcript: str,
    output: str,
    relabel: RelabelFn | None = None,
) -> DataFrame:
    """Import JSON-lines files and compute the impact table, saving all tables and quarantined lines under ``output``."""
    feeds = import_feeds(
        spark, {"portfolio": portfolio, "transcript": transcript}, output, relabel
    )
    return load_or_recompute_impact(
        feeds["transcript"].table,
        feeds["portfolio"].table,
        f"{output}/offer_impact",
        update=True,
    )


def rewrite_members(
    table: TableStore,
    persons: DataFrame,
    activity: DataFrame,
    portfolio: DataFrame,
    **notes,
) -> None:
    """Replace the saved impact rows of ``persons`` with rows recomputed from their full ``activity``.

    A late event shifts a mean time, which can change any of a member's runs, so members are recomputed in full.
    """
    table.upsert(
        impact_from_activity(activity, portfolio), ["person"], clear=persons, **notes
    )


def refresh_impact(
    transcript: DataFrame, updates: DataFrame, portfolio: DataFrame, location: str
) -> DataFrame:
    """Apply ``updates`` to the saved impact table of ``transcript`` and return the affected persons.

    Only the affected members' events are shuffled, and only their rows are written.
    The call is idempotent.
    """
    table = TableStore(transcript.sparkSession, location)
    if not table.exists():
        raise SavedResultNotFoundError(location)
    affected_persons = materialize(
        get_affected_persons(transcript, updates), "touched-members"
    )
    _recompute_members(
        table,
        affected_persons,
        merge_event_updates(
            bloom_filter_rows(transcript, affected_persons, "person"), updates
        ),
        portfolio,
    )
    return affected_persons


def refresh_from_history(
    history: EventHistory, updates: DataFrame, portfolio: DataFrame, location: str
) -> DataFrame:
    """Apply one batch of updates to a stored history and its saved impact table, and return the affected persons.

    Only the buckets of the updated events and the affected members are read. Batches may
    arrive out of order or more than once, and an interrupted call is safe to retry.
    """
    table = TableStore(updates.sparkSession, location)
    if not table.exists():
        raise SavedResultNotFoundError(location)
    with history.applying(updates) as affected_persons:
        _recompute_members(
            table, affected_persons, history.events.lookup(affected_persons), portfolio
        )
    return affected_persons


def _recompute_members(
    table: TableStore,
    affected_persons: DataFrame,
    events: DataFrame,
    portfolio: DataFrame,
) -> None:
    # Defer the exact semi join until after aggregation, when no person is a hot key any more.
    rewrite_members(
        table,
        affected_persons,
        aggregate_activity(events).join(affected_persons, "person", "left_semi"),
        portfolio,
    )
