"""Test that the JVM leaves off-heap memory available to the Python workers."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, sha2

from poolflow.llm.workers import prepare_workers

VECTORED_IO_CONFIG_KEY = "parquet.hadoop.vectored.io.enabled"


def get_off_heap_buffer_bytes(spark) -> int:
    """Return the off-heap memory used by the JVM's direct buffers, in bytes."""
    bean_class = spark._jvm.Class.forName("java.lang.management.BufferPoolMXBean")
    pools = spark._jvm.java.lang.management.ManagementFactory.getPlatformMXBeans(
        bean_class
    )
    return sum(pool.getMemoryUsed() for pool in pools if pool.getName() == "direct")


def test_parquet_read_does_not_retain_text_off_heap(spark, out):
    session = spark.newSession()
    text_bytes = 64 * 2**20
    text_col = sha2(col("id").cast("string"), 256).alias("text")
    session.range(text_bytes // 64, numPartitions=1).select(text_col).write.parquet(out)
    prepare_workers(session)
    bytes_before = get_off_heap_buffer_bytes(spark)
    assert session.read.parquet(out).agg(F.sum(length("text"))).first()[0] == text_bytes
    assert get_off_heap_buffer_bytes(spark) - bytes_before < text_bytes / 4


@pytest.mark.parametrize(
    "setting", [VECTORED_IO_CONFIG_KEY, f"spark.hadoop.{VECTORED_IO_CONFIG_KEY}"]
)
def test_preserves_explicit_vectored_io_setting(spark, setting):
    session = spark.newSession()
    session.conf.set(setting, "true")
    prepare_workers(session)
    assert session.conf.get(VECTORED_IO_CONFIG_KEY) == "true"
