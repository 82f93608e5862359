"""Tables written to shared storage."""

from arrmotion.functions.storage import written


def test_written_tables_are_compact(spark):
    assert ".zstd." in written(spark.range(10), "numbers").inputFiles()[0]
