import pytest
from pyspark.sql import functions as F

from tallylake.storage.scratch import Scratch, get_shared_folder


@pytest.fixture
def with_shared_folder(configured, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    return configured({**allow_core_confs, "spark.checkpoint.dir": tmp_path})


def test_scratch_uses_shared_folder_and_cleans_up_only_its_own_files(
    with_shared_folder, tmp_path
):
    (tmp_path / "of_another_job").touch()
    with Scratch(with_shared_folder) as scratch:
        saved = scratch.save(with_shared_folder.range(5), total=F.sum("id"))
        assert saved.path.startswith(str(tmp_path))
        assert (saved.rows.count(), saved.row_count, saved.measures["total"]) == (
            5,
            5,
            10,
        )
    assert [path.name for path in tmp_path.iterdir()] == ["of_another_job"]


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda _, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)
