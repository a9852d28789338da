from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from claimsift.sources.commits import CommittedTable
from claimsift.sources.scratch import materialize, get_checkpoint_dir
from claimsift.streaming.upserts import UpsertTable
from tests.tables import columns


def collect_sorted_ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


@pytest.fixture
def table(spark, tmp_path):
    return CommittedTable(spark, str(tmp_path / "a table [1]"))


def test_table_can_be_rewritten_from_its_latest_commit(spark, table):
    table.commit(spark.range(2))
    table.commit(table.latest().withColumn("id", col("id") + 10))
    assert collect_sorted_ids(table.latest()) == [10, 11]
    assert collect_sorted_ids(table.read_all()) == [0, 1, 10, 11]


def test_failed_writes_and_aborted_transactions_are_not_visible(spark, table):
    table.commit(spark.range(1))
    with pytest.raises(PySparkException):
        table.commit(spark.range(8).selectExpr("1 DIV (id - 7) AS id"))
    with pytest.raises(InterruptedError), table.transaction(spark.range(5)) as staged:
        assert staged.count() == 5
        raise InterruptedError
    assert collect_sorted_ids(table.read_all()) == [0]


def test_duplicate_commit_number_is_ignored(spark, table):
    table.commit(spark.range(1), number=0)
    table.commit(spark.range(5), number=0)
    assert collect_sorted_ids(table.read_all()) == [0]


def test_concurrent_write_conflict_rejects_later_commit(spark, table):
    with pytest.raises(RuntimeError, match="another job"), table.transaction(
        spark.range(5)
    ):
        table.commit(spark.range(1))
    assert collect_sorted_ids(table.read_all()) == [0]


def test_reading_table_without_commits_requires_schema(spark, table):
    with pytest.raises(FileNotFoundError):
        table.latest()
    assert (
        collect_sorted_ids(CommittedTable(spark, table.path, "id bigint").latest())
        == []
    )


def test_upserts_are_correct_after_compaction_and_batch_replay(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], fold_every=3)
    expected = {}
    for batch_id in [0, 1, 1, 2, 3, 4, 4, 5]:
        keys = [batch_id % 4, 10 + batch_id]
        table.upsert(
            columns(spark, key=keys, value=[batch_id] * 2).drop("place"), batch_id
        )
        expected |= dict.fromkeys(keys, batch_id)
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert len({Path(file).parent for file in table.versions().inputFiles()}) <= 3


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3, numPartitions=1), "test").inputFiles()
    assert get_checkpoint_dir(spark).removeprefix("file:") in file


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
