from __future__ import annotations

import os
from pathlib import Path

import pytest

from carekin.operators import (
    components,
    neighbours,
)
from carekin.session import start_session
from tests import odd_tables
from tests.brute_force import Population


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "3g",
        "spark.buffer.pageSize": "1m",
        # The tests run many short jobs, which are faster with only the C1 JIT compiler enabled.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        f" -XX:+UseParallelGC -Xmn400m -Dderby.system.home={base_dir}",
    }
    return start_session("tests", "local[*]", conf)


def sample_folder(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to the smallest sample dataset (100 patients)."""
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_sample() -> str:
    """Path to the 1,000-patient dataset, large enough to evaluate models and approximations."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return odd_tables.write(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(odd_tables.build(), [])
    )


@pytest.fixture(scope="session")
def odd_population(odd) -> Population:
    return Population(odd)


@pytest.fixture(scope="session")
def larger_population(larger_sample) -> Population:
    return Population(larger_sample)
