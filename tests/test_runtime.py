from lakegate.streaming.runtime import start_with_state_partitions


def test_state_partitions_apply_only_while_starting(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    seen = {}

    def start():
        seen["during"] = spark.conf.get("spark.sql.shuffle.partitions")
        return "started"

    assert start_with_state_partitions(spark, 3, start) == "started"
    assert seen["during"] == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert start_with_state_partitions(spark, None, start) == "started" and seen["during"] == before
