"""Queries without a SQL statement of their result, checked another way: ids by their
uniqueness, and the song scan by parsing the same lines in plain Python."""

import json
import os
import re

from pyspark.sql import functions as F

from encore.plans import lake
from encore.sources import tables
from tests.compare import spark_rows


def _root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_surrogate_ids_unique_complete_and_rows_unchanged(spark):
    with_ids = lake.surrogate_play_ids(spark, _root())
    assert with_ids.where(F.col("songplay_id").isNull()).count() == 0
    assert with_ids.select("songplay_id").distinct().count() == with_ids.count()
    assert spark_rows(with_ids.drop("songplay_id")) == spark_rows(lake.lake_songplays(spark, _root()))


def _order(row):
    return tuple(str(v) for v in row)
