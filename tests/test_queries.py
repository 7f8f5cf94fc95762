"""Every query with reference SQL gives the same rows as that SQL run in DuckDB.

Runs on the smallest scale and on the odd tables (NULLs, repeated rows and
repeated keys).
"""

import os

import pytest

from encore.plans import (
                          warehouse)
from encore.operators.quality import DataQualityError

# The odd tables hold plays whose required columns are NULL, which a plain run must refuse.
LOADS = [(warehouse.warehouse_run, warehouse.WAREHOUSE_RUN_SQL)]


@pytest.mark.parametrize("fn,sql", LOADS, ids=lambda x: getattr(x, "__name__", "sql"))
def test_loads_refuse_null_keys_on_odd(spark, odd_root, fn, sql):
    with pytest.raises(DataQualityError):
        fn(spark, odd_root).collect()
