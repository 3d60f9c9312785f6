"""A value the schema cannot convert stops the load instead of being
skipped, in batch and in streaming."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from revcell import specs
from revcell.plans import wide


@pytest.fixture(scope="module")
def bad_root(spark, sf0001):
    root = tempfile.mkdtemp(prefix="revcell-bad-")
    for t in specs.DAILY_TABLES + ("schema_registry",):
        df = spark.read.parquet(os.path.join(sf0001, f"{t}.parquet"))
        if t == "s_profile":
            # Made-up bad row for the test: an age that is not an integer.
            first = df.where(F.col("phonenum").isNotNull()).limit(1)
            df = df.unionByName(first.withColumn("age", F.lit("forty")).withColumn("phonenum", F.lit("8610000000999")))
        df.write.parquet(os.path.join(root, f"{t}.parquet"))
    return root


def test_batch_load_fails_on_bad_value(spark, bad_root):
    day = spark.read.parquet(os.path.join(bad_root, "s_profile.parquet")).where("age = 'forty'").first().day
    with pytest.raises(Exception, match="cannot convert field 'age'"):
        wide.daily_cell_set(spark, bad_root, day).collect()
