from plantroom.operators import bitmaps, faults
from plantroom.operators.relational import lookup
from tests.rows import (
    timestamp_at,
    make_event,
    make_clean_events,
    datetime_at,
    make_reading,
    make_clean_readings,
    collect_rows,
)


def test_only_readings_near_faults_are_joined(spark, monkeypatch):
    readings = make_clean_readings(
        spark, [make_reading(ts=timestamp_at(hours=hours)) for hours in range(50)]
    )
    events = make_clean_events(
        spark,
        [
            make_event(f"e{hours}", ts=timestamp_at(hours=hours), event_type="Fault")
            for hours in (10, 80)
        ],
    )
    joined_counts = []

    def lookup_spy(df, *args):
        if "power_consumption" in df.columns:
            joined_counts.append(df.count())
        return lookup(df, *args)

    monkeypatch.setattr(bitmaps, "FEW_ROWS", 0)
    monkeypatch.setattr(faults, "lookup", lookup_spy)
    conditions = faults.compute_conditions_before_faults(events, readings)
    assert collect_rows(conditions, "reading_count", "last_reading_ts") == [
        (0, datetime_at(hours=49)),
        (1, datetime_at(hours=9)),
    ]
    assert joined_counts == [2]
