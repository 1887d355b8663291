from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from keelmark.frames import session_with
from keelmark.llm.vocabulary import Vocabulary, load_vocabulary


@pytest.fixture(scope="session")
def no_broadcast(spark: SparkSession) -> SparkSession:
    """Return a session with auto-broadcast disabled, so that joins use the same strategy as at scale."""
    return session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_vocabulary()
