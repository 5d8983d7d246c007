import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_files() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of tokenizer files")
    return os.environ["TOKENIZER_DIR"]
