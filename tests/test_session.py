"""Where jobs write: the session's settings decide, in a fixed order."""

from streamstar.session import WAREHOUSE_CONF, checkpoint_dir, new_run_dir, warehouse_root


def test_root_follows_the_session(spark, scratch):
    assert warehouse_root(spark) == checkpoint_dir(spark) + "/streamstar"
    spark.conf.set(WAREHOUSE_CONF, scratch + "/explicit/")
    try:
        assert warehouse_root(spark) == scratch + "/explicit"
        first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
        assert first != second and first.startswith(scratch + "/explicit/job/run-")
    finally:
        spark.conf.unset(WAREHOUSE_CONF)
