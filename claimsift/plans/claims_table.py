"""The persistent claims table that the jobs read and write."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from claimsift.operators.dashboards import view_definitions
from claimsift.operators.keyed import bloom_semi_join, bloom_anti_join
from claimsift.rulebook import RULE_FLAGS
from claimsift.schema import (
    ADJUSTER_COLUMNS,
    AMOUNT,
    CLAIM_COLUMNS,
    RESULT_COLUMNS,
    TABLE_SCHEMAS,
    build_schema_ddl,
)
from claimsift.sources import filesystem, views
from claimsift.sources.commits import COMMIT_MARKER, CommittedTable
from claimsift.sources.tables import read_table

_SNAPSHOT_SCHEMA = f"{TABLE_SCHEMAS['claims']}, reject_reason string, outcome string"
_BATCH_SCHEMA = f"""
    run_no bigint, batch_no bigint, {build_schema_ddl(("claim_id", AMOUNT, *RESULT_COLUMNS))},
    {", ".join(f"{flag} boolean" for flag in RULE_FLAGS)}, table_rows bigint,
    reply_id bigint, ai_raw string, parsed boolean"""

# Commits are mostly text and retained indefinitely, so compress them more than Spark's default.
_COMPRESSION = "zstd"

# Whether a decision is an override depends on the row's recommended action. Rows with the same id
# can only have different actions if they already differ in the snapshot.
_ROW_VARIANT_HASH = "xxhash64(claim.ai_recommended_action)"


def _build_current_rows_sql(
    snapshot: str, batches: str | None, decisions: str | None, *extra_exprs: str
) -> str:
    """Build SQL that applies committed changes to a snapshot, each given as a relation name."""
    select_exprs = {name: f"claim.{name}" for name in CLAIM_COLUMNS}
    from_clause, hints = f"{snapshot} claim", []

    def overwrite_columns(columns: Sequence[str], alias: str) -> None:
        # Same hint as without_broadcast, written in SQL so that published views retain it.
        hints.append(f"/*+ MERGE({alias}) */")
        for name in columns:
            select_exprs[name] = (
                f"IF({alias}.claim_id IS NULL, claim.{name}, {alias}.{name}) AS {name}"
            )

    if batches:
        overwrite_columns(RESULT_COLUMNS, "score")
        from_clause += f" LEFT JOIN {batches} score ON score.parsed AND score.claim_id = claim.claim_id"
    if decisions:
        overwrite_columns(ADJUSTER_COLUMNS, "decision")
        # As in join_on, adding the hash to the join keys lets AQE split a skewed id.
        from_clause += f"""
            LEFT JOIN (
                SELECT claim_id, row_variant, latest.* FROM (
                    SELECT claim_id, row_variant,
                        max_by(struct({", ".join(ADJUSTER_COLUMNS)}), commit_no) AS latest
                    FROM {decisions} WHERE reject_reason IS NULL GROUP BY claim_id, row_variant)
            ) decision ON xxhash64(decision.claim_id) = xxhash64(claim.claim_id)
                AND decision.claim_id = claim.claim_id AND decision.row_variant = {_ROW_VARIANT_HASH}"""
    return f"SELECT {' '.join(hints)} {', '.join((*select_exprs.values(), *extra_exprs))} FROM {from_clause}"


def _apply_changes(
    snapshot: DataFrame,
    changes: dict[str, DataFrame],
    metadata_columns: Sequence[str],
    is_stored: bool,
) -> DataFrame:
    """Apply committed changes to a snapshot and add the requested ``metadata_columns``."""
    metadata_exprs = {
        "outcome": "claim.outcome" if is_stored else "string(NULL)",
        "scored_now": "score.claim_id IS NOT NULL" if "batches" in changes else "false",
        "row_variant": _ROW_VARIANT_HASH,
    }
    placeholders = (
        f"{{{name}}}" if name in changes else None for name in ("batches", "decisions")
    )
    extra_exprs = (f"{metadata_exprs[name]} AS {name}" for name in metadata_columns)
    query = _build_current_rows_sql("{snapshot}", *placeholders, *extra_exprs)
    return snapshot.sparkSession.sql(query, snapshot=snapshot, **changes)


class ClaimsTable:
    """A merge-on-read table: a claims snapshot plus later scoring batches and decisions.

    An incremental commit stores only the affected claims, so its size is independent of the table
    size. Replacing the table starts a new snapshot with no incremental commits. The jobs store
    their side tables, such as the quarantine, under the same ``path``.

    ``seed`` acts as the snapshot until the first one is written. It defaults to the plain Parquet
    table ``claims.parquet`` under ``path``, which is never modified.
    """

    def __init__(
        self, spark: SparkSession, path: str, seed: DataFrame | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self._seed = seed
        self._snapshots = self._part("claims", _SNAPSHOT_SCHEMA)

    def side_table(self, name: str) -> CommittedTable:
        """Return the named table stored alongside the claims."""
        return CommittedTable(self.spark, f"{self.path}/{name}")

    def batches(self) -> CommittedTable:
        """Return the scoring attempts for the current snapshot, one commit per batch."""
        return self._changes_on(self._version())["batches"]

    def decisions(self) -> CommittedTable:
        """Return the accepted and rejected decisions for the current snapshot."""
        return self._changes_on(self._version())["decisions"]

    def attempts(self) -> DataFrame | None:
        """Return the scoring attempts across all snapshots, or None if there are none."""
        folders = [
            filesystem.escape_glob(folder)
            for version in (0, *self._snapshots.numbers())
            for folder in self._changes_on(version)["batches"].folders().values()
        ]
        return (
            self.spark.read.schema(_BATCH_SCHEMA).parquet(*folders) if folders else None
        )

    def read(self, *metadata_columns: str) -> DataFrame:
        """Return the current claims, with all committed scores and decisions applied.

        ``metadata_columns`` may include ``outcome`` (from the upsert that wrote the snapshot),
        ``scored_now`` (whether a batch has since scored the row) and ``row_variant`` (part of the
        key for stored decisions).
        """
        version = self._version()
        snapshot = self._snapshot(version)
        changes = self._committed_changes(version)
        if not changes and not metadata_columns:
            return snapshot.drop("outcome")
        if not changes:
            return _apply_changes(snapshot, {}, metadata_columns, version > 0)
        # Use a Bloom filter so that claims with no committed changes can skip the joins.
        changed_ids = reduce(
            DataFrame.union, (df.select("claim_id") for df in changes.values())
        )
        changed = _apply_changes(
            bloom_semi_join(snapshot, changed_ids, "claim_id"),
            changes,
            metadata_columns,
            version > 0,
        )
        unchanged = _apply_changes(
            bloom_anti_join(snapshot, changed_ids, "claim_id"),
            {},
            metadata_columns,
            version > 0,
        )
        return changed.union(unchanged)

    def read_around(self, keys: DataFrame, *metadata_columns: str) -> DataFrame:
        """Read the claims whose ``claim_id`` is in ``keys``, plus Bloom filter false positives.

        The remaining claims and their changes are scanned, but not shuffled. ``keys`` is counted
        first to size the filter, so frequent small commits broadcast no more than they need.
        """
        version, key_count = self._version(), keys.count()
        snapshot = bloom_semi_join(
            self._snapshot(version), keys, "claim_id", key_count=key_count
        )
        changes = {
            name: bloom_semi_join(df, keys, "claim_id", key_count=key_count)
            for name, df in self._committed_changes(version).items()
        }
        return _apply_changes(snapshot, changes, metadata_columns, version > 0)

    def replace(self, claims: DataFrame) -> DataFrame:
        """Atomically write ``claims`` as the new snapshot and return the stored rows.

        Columns outside the declared schema are stored too, to record each row's lineage or how
        this write changed it. ``read`` excludes those columns, as well as any row with a
        ``reject_reason``.
        """
        return self._snapshots.commit(claims)

    @contextmanager
    def replacing(self, claims: DataFrame) -> Iterator[DataFrame]:
        """Like ``replace``, but yield the staged rows and commit unless the block raises."""
        with self._snapshots.transaction(claims) as staged:
            yield staged

    def publish(self, database: str) -> list[str]:
        """Create the ``claims`` view and the dashboard views in a catalog database.

        The views reflect every later commit in all sessions that share the catalog with the
        committing job. Returns the names of the dashboard views.
        """
        if self._version() == 0:
            self.replace(self.read())
        folder = f"{self.path}/views/{database}"
        views.create_database(self.spark, database, folder)
        if database not in self._published_in():
            filesystem.create_empty_file(self.spark, f"{folder}/{COMMIT_MARKER}")
        self._point_view(database)
        definitions = view_definitions(f"{database}.claims")
        for name, query in definitions.items():
            views.create_view(self.spark, f"{database}.{name}", query, self.path)
        return list(definitions)

    def _published_in(self) -> list[str]:
        return filesystem.list_folders_containing(
            self.spark, f"{self.path}/views", "", COMMIT_MARKER
        )

    def _point_view(self, database: str) -> None:
        version = self._version()
        snapshot = views.parquet_relation(
            self.spark, [self._snapshots.folders()[version]]
        )
        if "reject_reason" in self.spark.table(snapshot).columns:
            snapshot = f"(SELECT * FROM {snapshot} WHERE reject_reason IS NULL)"
        changes = (
            views.parquet_relation(self.spark, list(change_table.folders().values()))
            for change_table in self._changes_on(version).values()
        )
        query = _build_current_rows_sql(snapshot, *changes)
        views.create_view(self.spark, f"{database}.claims", query, self.path)

    def _after_commit(self) -> None:
        for database in self._published_in():
            if views.is_view_of_table(self.spark, f"{database}.claims", self.path):
                self._point_view(database)

    def _version(self) -> int:
        return max(self._snapshots.numbers(), default=0)

    def _snapshot(self, version: int) -> DataFrame:
        if version > 0:
            stored = self._snapshots.read([version])
            return stored.filter("reject_reason IS NULL").drop("reject_reason")
        return (
            read_table(self.spark, self.path, "claims")
            if self._seed is None
            else self._seed
        )

    def _changes_on(self, version: int) -> dict[str, CommittedTable]:
        return {
            "batches": self._part(f"batches/on-{version:08d}", _BATCH_SCHEMA),
            "decisions": self._part(f"decisions/on-{version:08d}", None),
        }

    def _committed_changes(self, version: int) -> dict[str, DataFrame]:
        valid_row_filters = {"batches": "parsed", "decisions": "reject_reason IS NULL"}
        return {
            name: change_table.read_all().filter(valid_row_filters[name])
            for name, change_table in self._changes_on(version).items()
            if change_table.has(1)
        }

    def _part(self, name: str, schema: str | None) -> CommittedTable:
        path = f"{self.path}/{name}"
        return CommittedTable(
            self.spark, path, schema, self._after_commit, _COMPRESSION
        )
