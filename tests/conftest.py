import os

import pyarrow.parquet as pq
import pytest

from riskloom.schema import TABLE_SCHEMAS
from riskloom.session import build_session
from tests import awkward_tables
from tests.support import run_sql


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time; results must not depend on the time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, sample_dir):
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_all_tables(output_dir, like=sample_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, sample_dir):
    """Dataset in which every table is empty except ``saved_models`` and ``model_runs``."""
    output_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        output_table = table if name in ("saved_models", "model_runs") else table[:0]
        pq.write_table(output_table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def stray_codes_dir(tmp_path_factory, sample_dir):
    """Six copies of the sample exams, five of which have a unique ``thal`` value in every row."""
    output_dir = tmp_path_factory.mktemp("stray")
    query = """SELECT exams.* REPLACE (row_number() OVER () AS exam_id,
                    IF(copy = 0, thal, 10 + row_number() OVER () / 2) AS thal)
                FROM exams, range(6) AS copies(copy)"""
    pq.write_table(run_sql(query, sample_dir), output_dir / "exams.parquet")
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
