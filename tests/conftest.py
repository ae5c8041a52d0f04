"""Shared Spark session and dataset fixtures."""

import os
from functools import cache
from pathlib import Path

import pytest

from moodwire.operators.lexicon import Lexicon
from moodwire.operators.scoring import lexicon_scorer
from moodwire.schemas import LEXICON_TERM_SCHEMA
from moodwire.session import build_session
from moodwire.streaming.runner import StreamSettings
from tests import awkward
from tests.support import create_df

# Without its native library, Hadoop spawns a process for nearly every local file it accesses.
LOCAL_FILESYSTEM_CONF = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    session = build_session(
        "moodwire tests",
        {
            # Allow two attempts per task, so that tests can inject a task failure.
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # A half-hour UTC offset with daylight saving exposes any dependence on local time.
            "spark.sql.session.timeZone": "America/St_Johns",
            **LOCAL_FILESYSTEM_CONF,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def dataset(tmp_path_factory):
    """Return a function that maps ``sample``, ``awkward`` or ``empty`` to that dataset's path."""

    @cache
    def get_dataset_path(kind: str) -> str:
        if kind == "sample":
            if "TEST_DATA_DIR" not in os.environ:
                pytest.fail(
                    "set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False
                )
            return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))
        path = tmp_path_factory.mktemp(kind)
        awkward.write_tables(
            path, awkward.generate_tables() if kind == "awkward" else {}
        )
        return str(path)

    return get_dataset_path


@pytest.fixture(scope="session")
def lexicon(spark):
    return Lexicon(create_df(awkward.LEXICON, LEXICON_TERM_SCHEMA))


@pytest.fixture(scope="session")
def scorer(lexicon):
    return lexicon_scorer(lexicon)


@pytest.fixture
def drain(tmp_path):
    """Return settings for a stream that processes all available data and stops."""
    return StreamSettings(
        str(tmp_path / "checkpoint"), "earliest", drain=True, state_partitions=2
    )
