"""Base classes for streaming jobs: checkpointing, exactly-once batches and quarantine of malformed pages.

Input can arrive arbitrarily late and must still be counted, so a watermark could never evict operator state, and a
state store would pin a hot key to one partition. State is kept in tables instead. Each batch reads the snapshot
before its own commit ID and writes under that ID, so a replay after a failure completes the batch without duplicates.
"""

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollmatch.sources.feed import PAGE_QUARANTINE_TABLE, parse_pages, unreadable_pages
from rollmatch.sources.tables import Store, Table
from rollmatch.workspace import persisted, run_concurrently, short_lived_steps


class StreamJob(ABC):
    """A streaming job that keeps its checkpoint and tables in ``store`` and resumes when restarted on that store."""

    output: Table

    def __init__(self, store: Store):
        self.store = store

    @abstractmethod
    def apply(self, batch: DataFrame, commit_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    def result(self) -> DataFrame:
        """Return the job's output as of the latest processed batch."""
        return self.output.read()

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, e.g. ``"5 minutes"``. If omitted, stop once caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            stream.writeStream.foreachBatch(self._process)
            .option("checkpointLocation", self.store.path_of("checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream).awaitTermination()
        if not self.output.exists():
            # No input has arrived yet. Commit 0 is reserved for the empty state.
            self.apply(self.store.spark.createDataFrame([], stream.schema), 0)
        return self.result()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        with short_lived_steps(self.store.spark):
            self.apply(batch, batch_id + 1)

    def _append(self, commit_id: int, *writes: tuple[Table, DataFrame]) -> None:
        """Append to several tables concurrently. Order does not matter because appends are idempotent per commit."""
        run_concurrently(
            self.store.spark,
            *(partial(table.append, df, commit_id) for table, df in writes)
        )


class PageStreamJob(StreamJob):
    """A streaming job over raw feed pages. Each payload is parsed once; malformed pages go to ``quarantine``."""

    def __init__(self, store: Store):
        super().__init__(store)
        self.quarantine = store.table(PAGE_QUARANTINE_TABLE)

    @abstractmethod
    def apply_pages(self, pages: DataFrame, commit_id: int) -> None:
        """Apply one micro-batch of parsed pages to the job's tables."""

    def apply(self, batch: DataFrame, commit_id: int) -> None:
        with persisted(parse_pages(batch)) as pages:
            self.quarantine.append(unreadable_pages(pages), commit_id)
            self.apply_pages(pages, commit_id)


def read_previous_state(table: Table, commit_id: int, template: DataFrame) -> DataFrame:
    """Read the snapshot before ``commit_id``. If there is none, return an empty DataFrame in ``template``'s schema."""
    return (
        table.read(before=commit_id)
        if table.exists(before=commit_id)
        else template.limit(0)
    )
