"""Outputs go to a folder that every executor can reach."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest

from citygauge.plans.publish import Outputs


def session(master: str, settings: dict[str, str], checkpoints: str | None = None) -> SimpleNamespace:
    settings = {"spark.sql.warehouse.dir": f"file:{os.getcwd()}/spark-warehouse"} | settings
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: checkpoints)
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)))


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "local-cluster[3,2,1024]"])
def test_clusters_without_a_shared_warehouse_use_the_checkpoint_folder(master):
    assert Outputs.for_session(session(master, {"spark.checkpoint.dir": "/shared/"})).root == "/shared/citygauge"
    assert Outputs.for_session(session(master, {}, "file:/shared/one-application")).root == "file:/shared/citygauge"


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077"])
def test_clusters_of_several_machines_need_a_shared_folder(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        Outputs.for_session(session(master, {}))


def test_other_sessions_use_the_warehouse():
    assert Outputs.for_session(session("yarn", {"spark.sql.warehouse.dir": "hdfs:/tables"})).root == "hdfs:/tables/citygauge"
    for master in ("local", "local[2]", "local-cluster[3,2,1024]"):
        assert Outputs.for_session(session(master, {})).root == f"file:{os.getcwd()}/spark-warehouse/citygauge"
