import os

import pytest
from pyspark.sql import SparkSession

os.environ["PYTHONPATH"] = os.pathsep.join([os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))), os.environ.get("PYTHONPATH", "")])


@pytest.fixture()
def documents(spark: SparkSession):
    """Makes a documents table from (doc_id, text) rows, with the other columns filled in."""

    def make(rows):
        full = [(k, t, "en", f"s{(k or 0) % 3}", None if t is None else len(t)) for k, t in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")

    return make
