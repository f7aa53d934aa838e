import pytest
from hypothesis import HealthCheck, settings
from tokenizers import Tokenizer

from plantroom.llm.vocabulary import load_tokenizer_json

# Disable Hypothesis timing checks: Spark runs on the same machine and makes timings unreliable.
settings.register_profile(
    "beside spark",
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
    database=None,
)
settings.load_profile("beside spark")


@pytest.fixture(scope="session")
def spark(spark):
    """Return a separate session with small Arrow batches to exercise operators across batch boundaries."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    return session


@pytest.fixture(scope="session")
def library():
    """Return the reference Hugging Face tokenizer, used to encode whole texts."""
    return Tokenizer.from_str(load_tokenizer_json())
