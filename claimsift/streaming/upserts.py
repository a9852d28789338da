"""A keyed table that serves as an upsert sink for streaming queries."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimsift.operators.keyed import last_per_key
from claimsift.sources.commits import CommittedTable


class UpsertTable:
    """A merge-on-read table exposing the latest row per key, ordered by ``precedence``.

    Each batch commits only its changed rows, and readers deduplicate by key. Every ``fold_every``
    batches, the table is compacted into a full snapshot to bound the cost of reads.
    Replaying a batch is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        precedence: Sequence[str] = ("batch_id",),
        fold_every: int = 32,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = keys
        self.precedence = precedence
        self.fold_every = fold_every
        self._folds = CommittedTable(spark, f"{path}/folds")

    def upsert(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Commit a batch and return the rows stored for it."""
        batch_df = batch_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        changelog = self._changes()
        if len(changelog.numbers()) + 1 < self.fold_every:
            return changelog.commit(batch_df, batch_id)
        snapshot = self._folds.commit(self._winners(self.versions(batch_df)))
        return snapshot.filter(col("batch_id") == batch_id)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._winners(self.versions()).drop("batch_id")

    def versions(self, *extra_dfs: DataFrame) -> DataFrame:
        """Return stored rows with their ``batch_id``, including superseded ones. Does not shuffle."""
        dfs, changelog = list(extra_dfs), self._changes()
        if self._folds.numbers():
            dfs.append(self._folds.latest())
        if changelog.numbers() or not dfs:
            dfs.append(changelog.read_all())
        return reduce(DataFrame.unionByName, dfs)

    def _changes(self) -> CommittedTable:
        snapshot_version = max(self._folds.numbers(), default=0)
        return CommittedTable(
            self.spark, f"{self.path}/changes/after-{snapshot_version:08d}"
        )

    def _winners(self, versions: DataFrame) -> DataFrame:
        return last_per_key(versions, self.keys, self.precedence)
