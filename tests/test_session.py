from aerosent.session import checkpoint_root, recommended_conf, work_dir


def test_recommended_conf_sizes_shuffle_partitions():
    conf = recommended_conf(100 * 1024 ** 4)
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert int(conf["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (128 * 1024 ** 2)
    assert "spark.sql.shuffle.partitions" not in recommended_conf()


def test_work_dirs_are_fresh_and_below_the_checkpoint_root(spark):
    a, b = work_dir(spark, "x"), work_dir(spark, "x")
    assert a != b and a.startswith(checkpoint_root(spark))
