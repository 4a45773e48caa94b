"""Partition sizing for the recommended session."""

from utility_ledger.session import MB, cluster_conf, shuffle_partitions


def test_partitions_follow_input_size():
    assert shuffle_partitions(10 * MB, cores=8) == 16
    assert shuffle_partitions(100 * 1024**4, cores=8000) == 819200


def test_conf_enables_adaptive_skew_handling():
    conf = cluster_conf(1024**3, cores=8)
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert conf["spark.sql.session.timeZone"] == "UTC"
