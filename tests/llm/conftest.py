from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def larger_dir(sample_dir):
    """Return a data directory with enough labeled rows to evaluate a classifier."""
    return str(Path(sample_dir).with_name("sf0.1"))
