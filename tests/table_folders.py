"""Table folders of the tests; ``TEST_DATA_DIR`` names the folder that holds them."""

from __future__ import annotations

import os


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
