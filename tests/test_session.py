from snapcast.session import checkpoint_root, scratch_path, shuffle_partitions_for


def test_scratch_paths_are_fresh_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_shuffle_partition_sizing():
    gib = 1024**3
    assert shuffle_partitions_for(0, 8) == 16
    assert shuffle_partitions_for(10 * gib, 8) == 40
    assert shuffle_partitions_for(100 * 1024**4, 4000) == 409600
