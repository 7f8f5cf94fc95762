"""What counts as one JSON object, and as a number, in a landed line; all lines are made up."""

import pytest
from pyspark.sql import functions as F
from encore.plans.warehouse import conform_staging_types
from encore.schemas import INPUT_SCHEMAS, STAGING_SONGS
from encore.sources.landing import check_lines, key_paths, scan_song_lines, typed_log_records

PATH = "song_data/A/B/C/x.json"


def lines(spark, *texts):
    return spark.createDataFrame([(PATH, i, text) for i, text in enumerate(texts)], "path string, line_no long, line string"
                                 ).withColumn("file_time", F.lit("2020-01-01").cast("timestamp"))


def test_only_one_whole_object_is_staged(spark):
    texts = ['{"title":"a"}', '\t{"title":"a"} ', '{"title":"a"} trailing', '{"title":"a"}{"title":"b"}', '{"title":"a"},{"x":1}',
             '[1]', '{"duration":"2e2"}', '{"duration":"2.5"}', '{"duration":2e2}', '{"duration":1e20}', '{"title":5}']
    got = check_lines(lines(spark, *texts), STAGING_SONGS, key_paths(STAGING_SONGS.names)).orderBy("line_no").collect()
    assert [r.reason for r in got[:8]] == [None, None, "malformed", "malformed", "malformed", "malformed", "bad_type", None]
    assert got[8].reason is None and got[10].reason is None


@pytest.mark.parametrize("text", ['{"title":5}', '{"title":"a"} trailing', '{"title":"a"}{"title":"b"}', '{"year":"x"}'])
def test_scans_can_stop_at_wrong_types_and_trailing_text(spark, text):
    assert scan_song_lines(lines(spark, '{"title":"a","year":1}'), fail_fast=True).count() == 1
    with pytest.raises(Exception, match="(?i)json"):
        scan_song_lines(lines(spark, '{"title":"a"}', text), fail_fast=True).count()


def test_scans_keep_the_good_values_of_a_bad_line(spark):
    texts = ['{"title":"a","year":"1999","duration":2}', '{"title":"a","year":1999.0,"duration":2e2}', '{"title":"a"', "  ",
             '{"title":null,"Year":5,"more":[1]}', '{"title":{"x":1},"year":9223372036854775807}', '{"year":9223372036854775808}']
    got = {r.bad_line: (r.title, r.year, r.duration) for r in scan_song_lines(lines(spark, *texts)).collect()}
    assert got == {texts[0]: ("a", None, 2.0), texts[1]: ("a", None, 200.0), texts[2]: (None, None, None),
                   texts[5]: (None, 9223372036854775807, None), texts[6]: (None, None, None), None: (None, None, None)}


def test_bad_value_fails_even_a_count(spark, tmp_path):
    schema = INPUT_SCHEMAS["listen_events"]
    row = {f.name: None for f in schema.fields} | {"userId": "abc"}
    spark.createDataFrame([tuple(row.values())], schema).write.parquet(f"{tmp_path}/listen_events.parquet")
    with pytest.raises(Exception, match="cannot load"):
        conform_staging_types(spark, str(tmp_path)).count()
