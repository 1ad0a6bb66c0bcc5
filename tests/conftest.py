"""Shared fixtures for the Spark session and small marketplace datasets."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from tests import shops
from tests.support import sample_folder, start_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return start_session()


@pytest.fixture(scope="session")
def sample_shop() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def messy_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return shops.messy_shop(seed=1).save(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return shops.Shop().save(tmp_path_factory.mktemp("empty"))
