"""The larger sample folder, for held-out accuracy."""

import pytest

from tests.conftest import data_root


@pytest.fixture(scope="session")
def large() -> str:
    return f"{data_root()}/sf0.1"
