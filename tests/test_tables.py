"""Tables that are stored between the steps of a job."""

import time

import pyarrow as pa

from recordkit.sources.tables import SHUFFLE_CLEANUP, materialize


def test_a_stored_table_leaves_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        return str(disk.getAllFiles().mkString(" ")).count("shuffle_")

    before, setting = shuffles(), spark.conf.get(SHUFFLE_CLEANUP)
    table = materialize(spark.range(1000).repartition(7, "id"), "numbers")
    for _ in range(50):
        if shuffles() <= before:
            break
        time.sleep(0.1)
    assert shuffles() <= before
    assert table.count() == 1000
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting


def test_stored_rows_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n", "size"])

    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    setting = spark.conf.get(key)
    rows = spark.range(0, 5000, 1, 1).selectExpr("repeat('x', 3000) AS text")
    found = materialize(rows.mapInArrow(sizes, "n long, size long"), "batches").collect()
    assert sum(r["n"] for r in found) == 5000
    assert max(r["size"] for r in found) < 5_000_000
    assert spark.conf.get(key) == setting
