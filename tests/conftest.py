import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
# Spark's Python workers import the package too
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, *filter(None, [os.environ.get("PYTHONPATH")])])


@pytest.fixture(scope="session")
def spark():
    from feedlens.plans.params import set_defaults
    from feedlens.session import build_session

    # the days that the example logs cover
    set_defaults(as_of="2024-03-28 12:00:00", start="2024-03-01 00:00:00", end="2024-03-29 00:00:00",
                 first_day="2024-03-01", last_day="2024-03-28", user_ids=(1001, 4242, 100405))

    root = tempfile.mkdtemp(prefix="feedlens-tests-")
    session = build_session("local[4]", app_name="feedlens-tests", shuffle_partitions=4,
                            extra={"spark.driver.memory": "4g", "spark.checkpoint.dir": root})
    yield session
    session.stop()
