"""Jobs on small rows built here, odd rows included, against answers
worked out by hand."""

import os
import tempfile

DOC = "phonenum string, attriname string, attrivalue string, id string, date bigint, day string"


def test_loading_an_empty_day_appends_nothing(spark, sf0001):
    from revcell.plans import index, store

    assert store.write_cell_store(spark, sf0001, day="19990101").count() == 0
    assert index.daily_reverse_index(spark, sf0001, day="19990101").count() == 0
