from unittest.mock import Mock

import pytest

from tallyloom import filesystem, workspace


def session(master, configured_dir, current_dir=None):
    """Return a mock SparkSession with the given master and configured and current checkpoint directories."""
    spark = Mock()
    spark.conf.get.return_value = configured_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = current_dir
    return spark


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(session("yarn", None))


@pytest.mark.parametrize("in_use", [None, "file:/elsewhere/app"])
def test_uses_configured_checkpoint_dir(in_use):
    spark = session("yarn", "hdfs:///shared/", in_use)
    workspace.get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_reuses_checkpoint_dir_under_configured_path():
    spark = session("yarn", "hdfs:///shared/", "hdfs://cluster/shared/app")
    assert workspace.get_shared_dir(spark) == "hdfs://cluster/shared/app"
    spark.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize("store", [workspace.materialise, workspace.materialise_bulk])
def test_materialised_results_are_not_recomputed(spark, store):
    materialised_df = store(
        spark.range(3).selectExpr(
            "reflect('java.lang.System', 'nanoTime') AS computed_at"
        )
    )
    assert sorted(materialised_df.select("*").collect()) == sorted(
        materialised_df.select("*").collect()
    )


def test_temporary_results_are_deleted_on_exit_unless_marked_outlive(spark):
    def list_checkpoint_dirs():
        return set(filesystem.glob(spark, f"{workspace.get_shared_dir(spark)}/*"))

    dirs_before = list_checkpoint_dirs()
    with workspace.temporary_results(spark):
        with workspace.temporary_results(spark):
            intermediate_df = workspace.materialise_bulk(
                workspace.materialise(spark.range(3))
            )
            result_df = workspace.materialise_bulk(intermediate_df, outlive=True)
            assert len(list_checkpoint_dirs() - dirs_before) >= 2
        assert len(list_checkpoint_dirs() - dirs_before) == 1 and result_df.count() == 3
    assert not list_checkpoint_dirs() - dirs_before
