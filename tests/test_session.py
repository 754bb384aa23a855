"""Where jobs store their output."""

import os
from types import SimpleNamespace

import pytest

from staffwise.session import storage_root


def session(master, **conf):
    """What ``storage_root`` asks of a session, for masters that a test cannot connect to."""
    conf = {name.replace("_", "."): value for name, value in conf.items()}
    return SimpleNamespace(conf=SimpleNamespace(get=lambda name, default=None: conf.get(name, default)),
                           sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None))


UNSET = f"file:{os.getcwd()}/spark-warehouse"


@pytest.mark.parametrize("master, warehouse, root", [
    ("spark://head:7077", UNSET, "file:/shared/checkpoints/warehouse"),
    ("spark://head:7077", "file:/shared/tables", "file:/shared/tables"),
    ("local-cluster[3,4,10240]", UNSET, "file:/shared/checkpoints/warehouse"),
    ("local[4]", UNSET, UNSET),
])
def test_output_goes_to_storage_that_executors_reach(master, warehouse, root):
    assert storage_root(session(master, spark_sql_warehouse_dir=warehouse, spark_checkpoint_dir="file:/shared/checkpoints/")) == root
