from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from riskloom.sources import scratch


def make_stub_session(master, **settings):
    """Build a minimal SparkSession stub for resolving the checkpoint directory."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", **{"spark.checkpoint.dir": "hdfs:///work"})
    assert scratch.ensure_checkpoint_dir(session) == "hdfs:///work"
    assert session.sparkContext.getCheckpointDir() == "hdfs:///work"


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.ensure_checkpoint_dir(make_stub_session("yarn"))


def test_checkpoint_dataframe_writes_reliable_checkpoint_files(spark):
    checkpointed_df = scratch.checkpoint_dataframe(spark.range(3))
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    assert any(checkpoint_dir.glob("rdd-*/part-*"))
    assert checkpointed_df.count() == 3
