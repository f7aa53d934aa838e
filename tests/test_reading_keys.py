import pytest

from plantroom.operators import bitmaps
from plantroom.operators.star import with_reading_keys
from plantroom.schemas import literal_frame

SEQUENCE = [-(2**63), -4097, -65, -1, *range(8200), 8255, 8256, 10**12, 2**63 - 1]


def make_keyed_readings(spark, ingest_seqs):
    return with_reading_keys(
        literal_frame(spark, "ingest_seq BIGINT", [(seq,) for seq in ingest_seqs])
    )


@pytest.mark.parametrize(
    ("max_pages", "is_shuffled"), [(bitmaps.MAX_PAGES, False), (2, True)]
)
def test_large_feed_keys_are_assigned_without_shuffle_unless_sequence_is_too_sparse(
    spark, monkeypatch, capsys, max_pages, is_shuffled
):
    monkeypatch.setattr(bitmaps, "FEW_ROWS", 0)
    monkeypatch.setattr(bitmaps, "MAX_PAGES", max_pages)
    readings = make_keyed_readings(spark, SEQUENCE[::-1])
    assert sorted(readings.collect()) == [
        (seq, key) for key, seq in enumerate(SEQUENCE, 1)
    ]
    readings.explain()
    assert ("Exchange hashpartitioning" in capsys.readouterr().out) == is_shuffled


def test_readings_with_duplicate_ingest_seq_get_unique_keys(spark, monkeypatch):
    monkeypatch.setattr(bitmaps, "FEW_ROWS", 0)
    assert sorted(make_keyed_readings(spark, [7, 5, 5]).collect()) == [
        (5, 1),
        (5, 2),
        (7, 3),
    ]
