"""Test reading files by prefix and restoring archives."""

import gzip

from spinmart.sources import mapping
from tests.support import write_files


def collect_bodies(df):
    return sorted(row.body for row in df.collect())


def test_loads_jsonpaths_mapping_from_file(spark, tmp_path):
    write_files(tmp_path, {"paths.json": '{"jsonpaths": ["$.who", "$[\'how\']"]}'})
    assert mapping.from_file(spark, f"{tmp_path}/paths.json") == {
        "artist": "who",
        "auth": "how",
    }
