"""Intermediate tables go at the end of their block, and kept ones with the block around it."""

import pytest

from cardrisk.llm.frames import intermediates, saved
from cardrisk.session import path_exists


def test_kept_tables_outlive_their_block(spark):
    save = lambda **more: saved(spark.range(3), "test-table", **more)
    there = lambda df: path_exists(spark, df.inputFiles()[0])
    with intermediates(spark):
        outer = save()
        with intermediates(spark):
            inner, kept = save(), save(keep=True)
            files = [df.inputFiles()[0] for df in (outer, inner, kept)]
        assert [path_exists(spark, f) for f in files] == [True, False, True]
        last = save(keep=True)
    assert [path_exists(spark, f) for f in files] == [False, False, False] and there(last)
    with pytest.raises(KeyError):
        with intermediates(spark):
            gone = save().inputFiles()[0]
            raise KeyError
    assert not path_exists(spark, gone) and last.count() == 3
