from types import SimpleNamespace

import pytest

from bipush import OptionError
from bipush.storage import Folder, ScratchFolder, materialize, get_shared_folder
from tests.helpers import local_path


def test_spark_and_python_resolve_same_folder(spark, tmp_path):
    folder = Folder.at(spark, tmp_path / "with space")
    assert folder.uri.startswith("file:")
    assert (folder.read("note"), folder.has("note"), folder.entries()) == (
        None,
        False,
        [],
    )
    folder.write("note", b"one ", b"two")
    assert [entry.base_name for entry in folder.entries()] == ["note"]
    assert spark.read.text(folder.uri).first().value == "one two"


def test_unsupported_filesystem_error_includes_uri():
    with pytest.raises(OptionError, match="cannot open unheard://of/"):
        Folder("unheard://of/folder").entries()


def test_scratch_folder_removes_only_itself_on_error(tmp_path):
    (tmp_path / "keep").touch()
    with pytest.raises(RuntimeError), ScratchFolder(
        Folder(str(tmp_path)), "work"
    ) as folder:
        folder.write("draft")
        raise RuntimeError
    assert [path.name for path in tmp_path.iterdir()] == ["keep"]


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(4).selectExpr("rand() AS x"))
    assert materialized_df.collect() == materialized_df.collect()
    shared_path = local_path(get_shared_folder(spark).uri)
    assert all(
        local_path(file).is_relative_to(shared_path)
        for file in materialized_df.inputFiles()
    )


def test_corrupt_materialized_file_raises_despite_ignore_corrupt_files(
    spark, configure
):
    configure({"spark.sql.files.ignoreCorruptFiles": True})
    materialized_df = materialize(spark.range(0, 4, 1, 2))
    local_path(materialized_df.inputFiles()[0]).write_text(
        "damage made up for the test"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        materialized_df.collect()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://example:7077", "local-cluster[2,1,512]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(OptionError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
