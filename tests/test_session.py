"""Session helpers: the shared work folder comes from the session."""

from skyfact.session import checkpoint_dir, fresh_work_path, work_path


def test_work_paths_live_under_the_checkpoint_folder(spark):
    base = checkpoint_dir(spark)
    assert base
    assert work_path(spark, "a", "b").startswith(base.rstrip("/") + "/skyfact/")
    one, two = fresh_work_path(spark, "t"), fresh_work_path(spark, "t")
    assert one != two and one.startswith(base.rstrip("/"))
