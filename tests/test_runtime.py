from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from kpiwatch.runtime import (
    CHECKPOINT_SETTING,
    materialize,
    shared_folder,
    staged,
    transient_tables,
)
from tests.helpers import tables_left


def mock_cluster_session(master, settings):
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=context, conf=settings)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(mock_cluster_session(master, {}))


def test_checkpoint_dir_is_read_from_session_config():
    session = mock_cluster_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared"})
    shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_explicit_settings_override_recommended_defaults(spark):
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "TIMESTAMP_MICROS"
    assert spark.conf.get("spark.sql.session.timeZone") == "America/St_Johns"


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = shared_folder(spark).removeprefix("file:")
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(shared_dir in uri for uri in files)


def test_staged_result_is_deleted_on_exit(spark):
    with staged(spark.range(3, numPartitions=1), spark) as staged_df:
        (file,) = [Path(urlparse(uri).path) for uri in staged_df.inputFiles()]
        assert file.exists() and staged_df.count() == 3
    assert (
        not file.parent.exists() and Path(urlparse(shared_folder(spark)).path).exists()
    )


def test_transient_tables_are_deleted_unless_retained(spark):
    with tables_left(spark) as remaining_tables, transient_tables(
        spark
    ) as retain_outer:
        with transient_tables(spark) as retain_inner:
            inner_df = retain_inner(materialize(spark.range(3)))
        result_df = retain_outer(materialize(inner_df))
    assert (len(remaining_tables), result_df.count()) == (1, 3)
