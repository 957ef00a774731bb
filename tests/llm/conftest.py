"""Fixtures for the LLM tests. Automatic broadcast joins are disabled to exercise the plans used for large inputs."""

import os

import pytest

from dealsift.session import session_settings


@pytest.fixture(scope="session")
def tokenizers():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the vocabularies")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def spark(spark):
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "3",
        },
    ):
        yield spark
