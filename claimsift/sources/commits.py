"""Parquet tables with atomic commits.

Parquet cannot be updated in place, and an overwrite deletes the old data before the new data is
durable. Each write therefore goes to a new numbered folder, which becomes visible only once it
contains a commit marker. Nothing is deleted: a failed write leaves a folder that readers ignore,
and a table can be rewritten from its own data. Each table supports only one writer at a time.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from claimsift.sources import filesystem

COMMIT_MARKER = "_COMMITTED"


class CommitLog:
    """A log of numbered folders under one path, each visible only once committed."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        on_commit: Callable[[], None] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self._on_commit = on_commit
        self._latest_own: int | None = None

    def folders(self) -> dict[int, str]:
        """Return the committed folder paths, keyed by commit number."""
        names = filesystem.list_folders_containing(
            self.spark, self.path, "", COMMIT_MARKER
        )
        return {int(name.partition("-")[0]): f"{self.path}/{name}" for name in names}

    def numbers(self) -> list[int]:
        """Return the commit numbers in ascending order."""
        return sorted(self.folders())

    def has(self, number: int) -> bool:
        """Return whether a commit with this number exists."""
        return bool(
            filesystem.list_folders_containing(
                self.spark, self.path, f"{number:08d}-", COMMIT_MARKER
            )
        )

    def next_number(self) -> int:
        """Return the next commit number. Consecutive commits list the full log only once."""
        if self._latest_own is None or self.has(self._latest_own + 1):
            return max(self.numbers(), default=0) + 1
        return self._latest_own + 1

    @contextmanager
    def new_folder(self, number: int | None = None) -> Iterator[str]:
        """Yield a path to write to, and commit it unless the block raises.

        ``number`` defaults to the next commit number. Commits are idempotent per number, so a
        stream that passes its batch ID can replay a batch after a crash without duplicating rows.
        """
        already_committed = number is not None and self.has(number)
        if number is None:
            number = self.next_number()
        folder = filesystem.generate_unique_path(self.path, f"{number:08d}")
        yield folder
        if already_committed:
            return
        if self.has(number):
            raise RuntimeError(
                f"another job has committed to {self.path} in the meantime"
            )
        filesystem.create_empty_file(self.spark, f"{folder}/{COMMIT_MARKER}")
        self._latest_own = number
        if self._on_commit is not None:
            self._on_commit()


class CommittedTable(CommitLog):
    """A table backed by a commit log. Use ``latest()`` for snapshots, ``read_all()`` for appends.

    With an explicit ``schema``, a table without commits reads as empty instead of failing.
    ``compression`` is the Parquet codec and defaults to the session's.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        on_commit: Callable[[], None] | None = None,
        compression: str | None = None,
    ) -> None:
        super().__init__(spark, path, on_commit)
        self.schema = schema
        self._compression = compression

    @contextmanager
    def transaction(
        self, df: DataFrame, number: int | None = None
    ) -> Iterator[DataFrame]:
        """Write ``df``, yield a DataFrame over the output, and commit unless the block raises."""
        with self.new_folder(number) as folder:
            df.write.parquet(folder, compression=self._compression)
            yield self.spark.read.schema(df.schema).parquet(
                filesystem.escape_glob(folder)
            )

    def commit(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Write and commit ``df``, and return a DataFrame over the output."""
        with self.transaction(df, number) as written_df:
            return written_df

    def read(self, numbers: Iterable[int], schema: str | None = None) -> DataFrame:
        """Read the given commits, using the table's schema unless ``schema`` overrides it."""
        folders = self.folders()
        paths = [filesystem.escape_glob(folders[number]) for number in numbers]
        if schema or self.schema:
            return self.spark.read.schema(schema or self.schema).parquet(*paths)
        if not paths:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        return self.spark.read.parquet(*paths)

    def latest(self) -> DataFrame:
        """Read the latest commit."""
        return self.read(self.numbers()[-1:])

    def read_all(self) -> DataFrame:
        """Read the union of all commits."""
        return self.read(self.numbers())
