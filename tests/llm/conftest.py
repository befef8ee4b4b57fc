import os

import pytest

from cardrisk.session import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session("local[4]", shuffle_partitions=4, app="cardrisk-tests")


def documents(spark, texts, **more):
    """Documents numbered from 0, with a further column whose name operators use themselves."""
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, size string").repartition(3)


@pytest.fixture(scope="session")
def mid_documents(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
