"""Datasets with a folder for nearly every row."""

import os
from glob import glob

from pyspark.sql import functions as F

from encore.plans import lake
from encore.schemas import LAKE_SONGS_SCHEMA

PARTS = ("year", "artist_id")


def _songs(spark, artists):
    return spark.createDataFrame([(f"S{i}", "t", a, 2000 + i % 2, 1.5) for i, a in enumerate(artists)], LAKE_SONGS_SCHEMA)


def test_all_tasks_share_the_folders_of_a_few_bytes(spark, tmp_path):
    songs = _songs(spark, [f"A{i}" for i in range(200)]).withColumns(
        {"artist_name": F.lit("n"), "artist_location": F.lit("l"), "artist_latitude": F.lit(1.0), "artist_longitude": F.lit(1.0)})
    lake.run_song_job(spark, songs, str(tmp_path))
    files = glob(f"{tmp_path}/songs/run=*/year=*/artist_id=*/*.parquet")
    assert len(files) == 200
    assert len({os.path.basename(f)[:10] for f in files}) > 1
