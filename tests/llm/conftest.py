import os

import pytest
from tokenizers import Tokenizer

from reeltally.llm import packets
from reeltally.llm.tokenizer import ByteBpe
from tests.support import clone_session


@pytest.fixture(scope="session")
def cramped(spark):
    """Return a session that splits even small tables into many Arrow batches and disables auto-broadcast joins."""
    return clone_session(
        spark,
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": 17,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 3,
        },
    )


@pytest.fixture(scope="module")
def relayed():
    """Lower the fan-out to route packets through relays, as happens for corpora larger than a few gigabytes."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(packets, "FAN_OUT", 7)
        yield


@pytest.fixture(scope="session")
def samples(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer() -> ByteBpe:
    return ByteBpe()


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
