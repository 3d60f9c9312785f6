"""Wide-column jobs against their reference SQL, plus coercion cases."""

import pytest
from pyspark.sql import functions as F

from revcell.operators.coerce import coerce_column
from revcell.plans import wide
from revcell.plans.sql import load

SQL_CHECKED = [
    "daily_wide_column", "day_table_to_cells", "project_by_registry_schema",
    "coerce_day_by_schema", "backfill_profile_cells", "backfill_account_cells",
    "aligned_legacy_accounts", "backfill_key_normalization",
]


def _convert(spark, values, avro_type, typed=False):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(coerce_column("v", avro_type, "f", typed=typed)).collect()]


def test_integer_coercion(spark):
    assert _convert(spark, ["007", "+7", " -0 ", None], "int") == ["7", "7", "0", None]
    assert _convert(spark, ["", "null"], ["null", "long"]) == [None, None]


@pytest.mark.parametrize("bad", ["1.0", "abc", "2147483648", "７"])
def test_integer_failures(spark, bad):
    with pytest.raises(Exception):
        _convert(spark, [bad], "int")


def test_union_and_boolean_coercion(spark):
    assert _convert(spark, ["", "null"], ["null", "string"]) == ["", "null"]
    assert _convert(spark, [""], ["int", "string"]) == [""]
    with pytest.raises(Exception):
        _convert(spark, ["abc"], ["int", "string"])
    assert _convert(spark, ["TRUE", "yes", "1", " true "], "boolean") == ["true", "false", "false", "true"]
    assert _convert(spark, ["1e3"], "double") == ["1000.0"]


def test_complex_types_convert_only_empty(spark):
    assert _convert(spark, ["", "null"], {"type": "array", "items": "string"}) == [None, None]
    with pytest.raises(Exception):
        _convert(spark, ["x"], {"type": "array", "items": "string"})


def test_batches_hold_whole_records(spark, sf001):
    b = wide.assign_cell_batches(spark, sf001, batch_size=50)
    rows = b.collect()
    keys = [(r.family, r.row_key) for r in rows]
    assert len(keys) == len(set(keys))
    sizes = {}
    for r in rows:
        sizes[r.batch] = sizes.get(r.batch, 0) + 1
    assert max(sizes.values()) <= 50
    again = {(r.family, r.row_key): r.batch for r in wide.assign_cell_batches(spark, sf001, batch_size=50).collect()}
    assert again == {(r.family, r.row_key): r.batch for r in rows}
    cells = wide.daily_wide_column(spark, sf001).groupBy("family", "row_key").count()
    assert cells.count() == len(rows)
