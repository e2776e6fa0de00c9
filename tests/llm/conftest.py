import pytest


@pytest.fixture(scope="session")
def shared_dir(test_data) -> str:
    return str(test_data / "sf0.01")
