"""Ingest events from external CSV feeds, which may contain late-arriving or duplicate records."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.changes import upsert_latest
from tallyhouse.operators.joins import union_all
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.dataset import Dataset, Update
from tallyhouse.sinks.derived import refresh_derived_table
from tallyhouse.sinks.layout import ByPrefix, Layout
from tallyhouse.sinks.merge import merge_by_key
from tallyhouse.sources.feeds import CsvFeed
from tallyhouse.sources.files import (
    land_files,
    list_files,
    read_raw_records,
    iter_pending_file_batches,
)

OTHER_EVENTS = "other_events"
# Each campaign or send job has a large number of events, so a partition covers only 100 IDs.
RANGE_DIGITS = 2


@dataclass(frozen=True)
class EventFeed:
    """Load a CSV feed's records into deduplicated event tables.

    Attributes:
        identify: Adds the ``keys`` to typed records and drops records with an incomplete key.
        order: Ordering columns for deduplication; the record with the greatest values is kept for each event.
        tables: Maps each value of the first key, the event kind, to its target table.
        numbered_by: The key used to range-partition the tables; new events touch only a few partitions.
    """

    feed: CsvFeed
    identify: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    order: Sequence[str]
    tables: Mapping[str, str]
    numbered_by: str

    @property
    def layout(self) -> Layout:
        """The partition layout of the event tables and their aggregate tables."""
        return Layout(ByPrefix(self.numbered_by, RANGE_DIGITS))

    def events(self, feed_lines: DataFrame) -> DataFrame:
        """Parse a table of landed file lines and deduplicate to one row per event."""
        return self._upsert(None, self.identify(self.feed.records(feed_lines)))

    def load(self, dataset: Dataset, folder: str) -> DataFrame:
        """Land new and changed files, upsert them into the event tables in the same commit, and return all events."""
        spark, kind = dataset.spark, F.col(self.keys[0])
        table_filters = {name: kind == value for value, name in self.tables.items()} | {
            OTHER_EVENTS: ~kind.isin(*self.tables)
        }
        upsert = partial(
            merge_by_key, keys=self.keys, layout=self.layout, combine=self._upsert
        )
        for paths in iter_pending_file_batches(
            dataset, list_files(spark, folder, self.feed.file_pattern)
        ):
            with dataset.update() as update:
                records = self.identify(
                    self.feed.typed(land_files(update, paths, self.feed))
                )
                run_concurrently(
                    spark,
                    (
                        partial(
                            upsert, update, name, records.filter(table_filters[name])
                        )
                        for name in table_filters
                    ),
                )
        return self.stored(dataset)

    def stored(
        self, dataset: Dataset, partitions: Collection[str | None] | None = None
    ) -> DataFrame:
        """Read the deduplicated events written by :meth:`load`, optionally from the given ``partitions`` only."""
        if not dataset.tables:
            return self.identify(self.feed.typed(read_raw_records(dataset, self.feed)))
        return union_all(dataset.read(name, partitions) for name in self._table_names())

    def refresh_totals(
        self,
        update: Update,
        table: str,
        dataset: Dataset,
        aggregate: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Incrementally refresh ``table`` by applying ``aggregate`` to the stored events of changed partitions only.

        The aggregate's grouping keys must include :attr:`numbered_by`.
        """

        def aggregate_partitions(
            partitions: Collection[str | None] | None,
        ) -> DataFrame:
            return aggregate(self.stored(dataset, partitions))

        return refresh_derived_table(
            update,
            table,
            self.layout,
            dataset,
            self._table_names(),
            aggregate_partitions,
        )

    def _table_names(self) -> list[str]:
        return [*self.tables.values(), OTHER_EVENTS]

    def _upsert(self, existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
        return upsert_latest(existing, incoming, self.keys, self.order)
