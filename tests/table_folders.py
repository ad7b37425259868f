"""Where the test tables lie."""

import os
from pathlib import Path


def data_dir(scale: str) -> str:
    """Folder of one scale of the marketplace test tables, from TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)
