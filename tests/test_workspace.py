from pathlib import Path
from unittest.mock import Mock

import pytest

from bandwatch.plans.market.series import publish_latest_snapshots
from bandwatch.schemas import SNAPSHOT_SCHEMA
from bandwatch.session import preferring
from bandwatch.workspace import (
    keeps_only_its_result,
    materialize,
    replace_table,
    scratch_scope,
    get_checkpoint_dir,
)
from tests.rows import make_df, make_snapshot, values


def test_scratch_tables_are_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    initial_paths = set(checkpoint_dir.iterdir())
    with scratch_scope():
        outer_df = materialize(spark.range(3))
        with scratch_scope():
            materialize(spark.range(3))
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
        assert outer_df.count() == 3
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_iterative_function_cleans_up_intermediate_tables(spark):
    @keeps_only_its_result
    def repeat_self_union(df):
        for _ in range(3):
            df = materialize(df.union(df))
        return df

    checkpoint_dir = Path(get_checkpoint_dir(spark))
    initial_paths = set(checkpoint_dir.iterdir())
    with scratch_scope():
        assert repeat_self_union(spark.range(1)).count() == 8
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_publish_overwrites_previous_version_but_not_unrelated_directory(
    spark, tmp_path
):
    path = str(tmp_path / "latest")
    publish_latest_snapshots(
        make_df(spark, SNAPSHOT_SCHEMA, [make_snapshot("old")]), path
    )
    assert values(
        publish_latest_snapshots(
            make_df(spark, SNAPSHOT_SCHEMA, [make_snapshot("new")]), path
        ),
        "symbol",
    ) == ["new"]
    with pytest.raises(FileExistsError, match="holds latest"):
        publish_latest_snapshots(make_df(spark, SNAPSHOT_SCHEMA, []), str(tmp_path))


def test_replace_table_preserves_data_on_failure_and_overwrites_on_empty_input(
    spark, tmp_path
):
    path = str(tmp_path / "table")
    replace_table(spark.range(3), path)
    with pytest.raises(Exception, match="no id"):
        replace_table(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('no id')) AS id"),
            path,
        )
    assert values(spark.read.parquet(path), "id") == [0, 1, 2]
    assert (
        replace_table(spark.range(3).filter("id > 5"), path).isEmpty()
        and spark.read.parquet(path).isEmpty()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master.invalid:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    session = Mock()
    session.sparkContext.master = master
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)

    session.conf.get.return_value = "hdfs:///shared/"
    assert get_checkpoint_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_preferred_settings_apply_only_to_unset_keys_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with preferring(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )
