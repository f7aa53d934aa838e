import gzip
from pathlib import Path

import pyarrow.parquet as pq

from plantroom.feeds import EVENTS
from plantroom.sources.feed_files import read_csv_feed
from plantroom.sources.raw_tables import RawTables
from tests.rows import make_arrow_table, asset, make_event, make_reading, collect_values


def test_csv_export_is_gzipped_and_round_trips(spark, tmp_path):
    message = 'valve "B", stuck\nagain'
    feeds = {
        "raw_assets": [asset("A")],
        "raw_telemetry": [make_reading()],
        "raw_events": [make_event("e1", message=message)],
    }
    for name, rows in feeds.items():
        pq.write_table(make_arrow_table(name, rows), tmp_path / f"{name}.parquet")
    paths = RawTables(spark, str(tmp_path)).export_csv(f"{tmp_path}/export")
    for path in paths:
        (part_file,) = Path(path).glob("part-*")
        assert gzip.decompress(part_file.read_bytes()).startswith(b"ingest_seq,")
    assert collect_values(read_csv_feed(spark, EVENTS, paths[2]), "message") == [
        message
    ]
