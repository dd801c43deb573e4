import os
from pathlib import Path

import pytest

from quayside.llm.frames import MAX_BROADCAST_ROWS_SETTING
from tests.helpers import session_settings


@pytest.fixture
def as_if_huge(spark, as_if_large):
    """Force the large-input code paths: split groups and also disable broadcasts based on row count."""
    with session_settings(spark, {MAX_BROADCAST_ROWS_SETTING: -1}):
        yield


@pytest.fixture(scope="session")
def tokenizers():
    return Path(os.environ["TOKENIZER_DIR"])
