import os
from contextlib import ExitStack

import pytest

from grandstand.session import build_session, session_settings
from grandstand.streaming.runner import RunConfig
from tests.conditions import FORCE_SHUFFLE_SETTINGS

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC, with daylight saving, to catch results that depend on the session time zone.
    session = build_session(
        "local[*]",
        {
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Override session settings for one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            session_settings(spark, {name: value})
        )


@pytest.fixture
def scattered(spark):
    with session_settings(spark, FORCE_SHUFFLE_SETTINGS):
        yield


def _recorded(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of recorded tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _recorded("sf0.001")


@pytest.fixture(scope="session")
def tables() -> str:
    return _recorded("sf0.01")


@pytest.fixture
def run(tmp_path) -> RunConfig:
    return RunConfig(f"{tmp_path}/state", drain=True)
