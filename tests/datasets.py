"""Where the test datasets are."""

import os


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]
