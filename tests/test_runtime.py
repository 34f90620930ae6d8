from unittest.mock import Mock

import pytest

from creditloom import runtime
from creditloom.errors import TooLargeError


def session_stub(master: str, checkpoint_dir: str | None) -> Mock:
    stub = Mock()
    stub.conf.get.return_value = checkpoint_dir
    stub.sparkContext.master = master
    stub.sparkContext.getCheckpointDir.return_value = None
    return stub


def test_scratch_path_is_under_configured_checkpoint_dir():
    scratch_path = runtime.new_scratch_path(
        session_stub("yarn", "hdfs:///shared/"), "matrix"
    )
    assert scratch_path.startswith("hdfs:///shared/matrix-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(session_stub(master, None))


def test_local_session_gets_default_checkpoint_dir():
    stub = session_stub("local[2]", None)
    checkpoint_dir = runtime.get_shared_folder(stub)
    stub.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


@pytest.mark.parametrize(
    "collect", [runtime.collect_bounded, runtime.collect_bounded_arrow]
)
def test_bounded_collect_raises_instead_of_truncating(spark, collect):
    assert len(collect(spark.range(5), 5, "ids")) == 5
    with pytest.raises(TooLargeError):
        collect(spark.range(6), 5, "ids")


def test_parallel_map_preserves_order_and_inherits_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "risk")
    results = runtime.parallel_map(
        spark, lambda i: (i, sc.getLocalProperty("team")), range(20)
    )
    assert results == [(i, "risk") for i in range(20)]
