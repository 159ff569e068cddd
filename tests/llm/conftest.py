import pytest
from pyspark.sql import SparkSession


@pytest.fixture()
def documents(spark: SparkSession):
    """Documents from (doc_id, text) pairs, with an extra column whose name operators also use."""
    def make(*rows):
        return spark.createDataFrame([(i, t, "kept as it is") for i, t in rows],
                                     "doc_id long, text string, source string")
    return make
