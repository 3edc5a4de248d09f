import os
import threading
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.support import awkward
from tests.support.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Local SparkSession in a time zone with daylight saving, to expose any UTC assumptions."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(temp_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample tables and the small edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def written_plans(
    monkeypatch: pytest.MonkeyPatch, capsys: pytest.CaptureFixture
) -> dict[str, str]:
    """Capture the physical plan of each Parquet write in the test, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet
    capture_lock = threading.Lock()

    def capture_plan_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        with capture_lock:
            writer._df.explain("formatted")
            plans[path] = capsys.readouterr().out
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
