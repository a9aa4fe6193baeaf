import pytest

from reeltally.session import run_concurrently
from reeltally.toolkit.scratch import materialize, short_lived_scratch
from tests.support import clone_session


@pytest.fixture
def session(spark, tmp_path):
    session = clone_session(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    )
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    return session


def list_scratch_purposes(checkpoint_dir):
    return {
        path.parent.name.split("-")[0] for path in checkpoint_dir.rglob("*.parquet")
    }


def test_materialize_writes_to_shared_checkpoint_dir(session, tmp_path):
    assert materialize(session.range(3), "numbers").count() == 3
    assert list_scratch_purposes(tmp_path) == {"numbers"}


def test_short_lived_scratch_cleans_up_only_its_own_results(session, tmp_path):
    materialize(session.range(3), "before")
    with short_lived_scratch(session):
        run_concurrently(session, lambda: materialize(session.range(3), "inside"))
        assert list_scratch_purposes(tmp_path) == {"before", "inside"}
    materialize(session.range(3), "after")
    assert list_scratch_purposes(tmp_path) == {"before", "after"}
