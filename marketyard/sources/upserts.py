"""Warehouse tables that support upserts by key."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketyard.operators.ranking import get_latest_per_key
from marketyard.sources.warehouse import MAX_FOLDERS, Release, Snapshot


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that keeps the row with the highest `version` for each non-null `key`.

    The result does not depend on arrival order, so late and replayed batches are safe. Each batch is appended
    as a delta and deduplicated on read. The table is compacted only when the deltas reach the size of the base
    or become too numerous, so the cost of an upsert scales with the batch rather than the table.
    """

    name: str
    key: tuple[str, ...]
    version: tuple[str, ...]

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the latest row for each key. Only keys that appear in the deltas are deduplicated."""
        base_folder, *delta_folders = snapshot.folders(self.name)
        base_df = snapshot.read(self.name, [base_folder])
        if not delta_folders:
            return base_df
        delta_df = snapshot.read(self.name, delta_folders)
        key_columns = list(self.key)
        unmatched_df, matched_df = (
            base_df.join(delta_df, key_columns, how)
            for how in ("left_anti", "left_semi")
        )
        return self._winners(delta_df.unionByName(matched_df)).unionByName(unmatched_df)

    def upsert(self, release: Release, batch_df: DataFrame) -> None:
        """Merge a batch into the table, creating the table if it does not exist."""
        if self.name in release and self._needs_rewrite(release):
            release.replace(
                self.name, self._winners(release.read(self.name).unionByName(batch_df))
            )
        else:
            release.append(self.name, self._winners(batch_df))

    def _winners(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self.key, self.version)

    def _needs_rewrite(self, snapshot: Snapshot) -> bool:
        base_size, *delta_sizes = (
            snapshot.root.usage(folder).bytes for folder in snapshot.folders(self.name)
        )
        return sum(delta_sizes) >= base_size or len(delta_sizes) + 1 >= MAX_FOLDERS
