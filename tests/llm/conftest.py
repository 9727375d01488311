import os

import pytest
from tokenizers import Tokenizer

from matchlake.llm import frames, jobs


@pytest.fixture(scope="session")
def vocabulary():
    return jobs.read_vocabulary()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Force the code path used for tables that are too large to broadcast."""
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
