import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from ludomine import runtime
from ludomine.errors import SettingError
from ludomine.operators.spatial.distances import nearest_centres


def make_stub_session(master, conf):
    checkpoint_dirs = [None]
    sc = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=sc, conf=conf)


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(SettingError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(make_stub_session("yarn", {}))
    assert (
        runtime.get_shared_dir(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///work"})
        )
        == "hdfs:///work"
    )


def test_local_session_defaults_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(runtime.tempfile, "tempdir", str(tmp_path))
    assert runtime.get_shared_dir(make_stub_session("local[2]", {})).startswith(
        str(tmp_path)
    )


def test_task_code_unpickles_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['ludomine'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(nearest_centres),
        cwd=tmp_path,
        check=True,
    )


def test_size_estimates_stay_bounded_across_iterative_joins(spark):
    df = spark.range(100)
    for _ in range(4):
        df, metrics = runtime.materialise_with_metrics(
            df.join(df, "id").join(df, "id"), F.count("*"), F.max("id")
        )
    assert (
        metrics == [100, 99]
        and df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**63
    )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert runtime.run_concurrently(spark, spark.range(5).count, lambda: "second") == [
        5,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda: 1 / 0)
