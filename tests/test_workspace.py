from unittest.mock import Mock

import pytest

from mixwell.workspace import cached, default_settings, pin, release, get_shared_folder
from tests.helpers import list_checkpoints


def _mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = _mock_cluster_session("hdfs:///shared")
    assert get_shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(_mock_cluster_session(None))


def test_cached_preserves_existing_cache(spark):
    with cached(spark.range(3)) as outer_df:
        with cached(outer_df):
            pass
        assert outer_df.storageLevel.useMemory
    assert not outer_df.storageLevel.useMemory


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None


def test_release_deletes_only_checkpoints_written_by_pin(spark):
    checkpoints_before = list_checkpoints(spark)
    retained_df = pin(spark.range(3))
    released_df = pin(spark.range(4))
    assert len(list_checkpoints(spark) - checkpoints_before) == 2
    release(released_df, released_df, retained_df.select("id"), spark.range(5))
    assert len(list_checkpoints(spark) - checkpoints_before) == 1
    assert retained_df.count() == 3
