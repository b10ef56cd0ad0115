import os

from sluice.session import is_directory, new_work_path, shared_dir


def test_work_paths_are_fresh_and_below_the_shared_folder(spark):
    base = shared_dir(spark)
    first, second = new_work_path(spark, "job"), new_work_path(spark, "job")
    assert first != second
    assert first.startswith(f"{base}/sluice/job-") and second.startswith(f"{base}/sluice/job-")


def test_is_directory(spark, tmp_path):
    (tmp_path / "f.txt").write_text("x")
    assert is_directory(spark, str(tmp_path))
    assert not is_directory(spark, str(tmp_path / "f.txt"))
    assert not is_directory(spark, str(tmp_path / "missing"))
    assert os.path.exists(str(tmp_path / "f.txt"))
