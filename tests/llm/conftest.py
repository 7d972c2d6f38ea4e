import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def docs(spark):
    import samples

    return samples.table(spark).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    import samples

    return samples.table(spark, [])
