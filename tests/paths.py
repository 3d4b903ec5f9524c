"""Where the test tables are: TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 and odd."""

import os


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)
