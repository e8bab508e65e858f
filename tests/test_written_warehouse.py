"""Reports over a written warehouse equal reports over the landed exports."""

import pytest

from crmlake.plans import loads, reports
from crmlake.plans.warehouse import MaterializedWarehouse, Warehouse


@pytest.fixture(scope="module")
def written(spark, data_dir):
    folder, counts = loads.load_warehouse(spark, f"{data_dir}/sf0.001")
    assert counts.count() == 9
    return folder


def test_folder_is_recognised(spark, data_dir, written):
    assert isinstance(Warehouse.open(spark, written), MaterializedWarehouse)
    assert not isinstance(Warehouse.open(spark, f"{data_dir}/sf0.001"), MaterializedWarehouse)
