"""A small dataset of edge cases and boundary values. All malformed text is synthetic test data."""

import json
from random import Random

from plantroom.feeds import EVENTS, TELEMETRY
from tests.rows import asset, timestamp_at, make_event, datetime_at, make_reading

MISSING_VALUES = [None, "", "NA", "N/A", "NaN", "NULL", "null"]
EDGE_CASE_SITES = [
    "site_n",
    "SITE_N ",
    "007",
    "a/b=c%2F",
    "Zürich",
    "__HIVE_DEFAULT_PARTITION__",
    "x" * 300,
    " ",
]
EDGE_CASE_IDS = [
    " A",
    "A\t",
    "\xa0B\N{EM SPACE}",
    "a",
    "ghost",
    'gh"o,st\n',
    "[]",
    *MISSING_VALUES,
]
EDGE_CASE_NUMBERS = [
    *(
        "ERR",
        "1e999",
        "0x1p2",
        "4d",
        "\t4",
        "Infinity",
        "1_0",
        "-0",
        " +.4e1 ",
        "4.",
        "-51",
        "2000.01",
    ),
    *MISSING_VALUES,
]
EDGE_CASE_TIMESTAMPS = [
    *(
        "2025-02-30 00:00:00",
        "2025-03-03 24:00:00",
        "2025-03-03 23:59:60",
        "0000-01-01 00:00:00",
        "2025",
    ),
    *(
        "2025-03-03T00:00:00",
        "2025-03-03 00:00:00\n",
        "2025-3-3 0:0:0",
        "1969-12-31 23:59:59",
        "1582-10-10 12:00:00",
    ),
    *MISSING_VALUES,
]
EDGE_CASE_MESSAGES = [
    *(
        "plain",
        ' "quoted", \\ ',
        "two\nlines",
        "two\r\nlines",
        "lone\rreturn",
        "\t#tab",
        "冷却水",
        '"',
        "\\",
    ),
    *MISSING_VALUES,
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)

    def choose(typical_values, edge_cases, edge_case_rate=0.06):
        return rng.choice(
            edge_cases if rng.random() < edge_case_rate else typical_values
        )

    def generate_timestamp(day_offsets):
        boundary_offset = 450 * rng.randrange(-12, 12) + choose([0], [-1, 1], 0.3)
        return choose(
            [timestamp_at(days=rng.choice(day_offsets), seconds=boundary_offset)],
            EDGE_CASE_TIMESTAMPS,
        )

    def generate_asset_id():
        return choose(
            [
                "A",
                "A",
                "A",
                "B",
                "C",
                "loop1",
                "loop2",
                "below",
                "chain0",
                "chain9",
                "nowhere",
            ],
            EDGE_CASE_IDS,
        )

    def generate_reading():
        return make_reading(
            generate_timestamp([0, 1, 2, 4, 29]),
            choose(
                ["0", "0.02", "0.1", "4", "4.00", "10.1", "33.333", "2000"],
                EDGE_CASE_NUMBERS,
            ),
            asset_id=generate_asset_id(),
            site_id=choose(["SITE_N", "SITE_S"], [*EDGE_CASE_SITES, None, "NA"], 0.03),
            building_id=choose(["BLDG_1", "BLDG_2"], ["BLDG_9", *MISSING_VALUES]),
            sensor_id=choose(["s1", "s1", "s2"], MISSING_VALUES),
            temperature=choose(["-50", "20", "21.5", "100"], EDGE_CASE_NUMBERS),
            humidity=choose(["50", "51"], EDGE_CASE_NUMBERS, 0.5),
            pressure=choose(["100"], EDGE_CASE_NUMBERS, 0.3),
            vibration=choose(["0", "1", "1.1"], EDGE_CASE_NUMBERS, 0.3),
            operating_mode=choose(
                ["NORMAL", "NORMAL", "NORMAL", "STANDBY"],
                ["normal", "NORMAL ", *MISSING_VALUES],
            ),
        )

    def generate_event():
        return make_event(
            choose([f"e{rng.randrange(400)}"], MISSING_VALUES),
            generate_timestamp([-30, 0, 0, 1, 3, 30]),
            asset_id=generate_asset_id(),
            event_type=choose(
                ["Fault", "Fault", "Alarm", "Warning"], ["fault", *MISSING_VALUES]
            ),
            severity=choose(["Low", "High"], ["HIGH", None]),
            message=rng.choice(EDGE_CASE_MESSAGES),
        )

    def simulate_ingestion(rows):
        """Add duplicates, with one heavily repeated row, and assign independent random batches and sequence numbers."""
        rows = rows + rng.sample(rows, len(rows) // 8) + rows[:1] * (len(rows) // 3)
        seqs = rng.sample(range(-(2**18), 2**18), len(rows) - 2) + [-(2**63), 2**63 - 1]
        rng.shuffle(seqs)
        batch_times = [
            datetime_at(days=day, microseconds=lag)
            for day in range(1, 6)
            for lag in (0, 1)
        ]
        return [
            {**row, "ingest_seq": seq, "landed_at": rng.choice(batch_times)}
            for row, seq in zip(rows, seqs)
        ]

    def generate_message(message_id):
        feed, row = rng.choice(
            [(TELEMETRY, generate_reading()), (EVENTS, generate_event())]
        )
        non_string_fields = [
            {"temperature": 21.5},
            {"sensor_id": 7},
            {"humidity": True},
            {"message": {"a": [1]}},
        ]
        row.update(choose([{}], non_string_fields, 0.5))
        payload = json.dumps(row, separators=(",", ":"))
        malformed = [
            None,
            "",
            "null",
            "7",
            f"[{payload}]",
            payload[:-3],
            f"{payload} x",
            f"{payload},{payload}",
            "{}",
        ]
        return {
            "message_id": message_id,
            "received_at": datetime_at(hours=rng.randrange(48)),
            "topic": choose([feed.name], ["heartbeat", "Events"]),
            "payload": choose([payload], malformed, 0.15),
        }

    def generate_csv_file():
        fields = rng.sample(TELEMETRY.fields, len(TELEMETRY.fields))
        header = choose(
            [fields, [*fields, "battery"]],
            [fields[1:], [*fields, "ts"], ["TS", ""]],
            0.3,
        )
        lines = [
            ",".join(row.get(name) or "" for name in header)
            for row in rng.sample(readings[:80], 12)
        ]
        lines = [choose([line], ["", " ", f"{line},", line[:9]], 0.2) for line in lines]
        text = rng.choice(["\n", "\r\n"]).join([",".join(header), *lines])
        return {
            "csv_text": choose([""], ["\N{BYTE ORDER MARK}", "\n"], 0.3)
            + text
            + rng.choice(["", "\n", "\r"])
        }

    assets = [
        asset("A"),
        asset("B", "A", site_id="SITE_S", building_id="BLDG_2", manufacturer="Acme"),
        asset("C", "B", site_id="SITE_S", asset_type=None),
        asset("loop1", "loop2"),
        asset("loop2", "loop3", asset_type="Fan"),
        asset("loop3", "loop1", asset_name="NULL"),
        asset("below", "loop2", site_id="SITE_SITE_"),
        asset("self", "self"),
        asset("nowhere", "ghost", site_id="", building_id="BLDG_3"),
        asset("alone", "ghost", asset_name='Line\nbreak, "quoted"'),
        asset(" A", building_id=None),
        *(asset(f"chain{i}", f"chain{i - 1}") for i in range(10)),
        asset("C", None, asset_name="Listed again"),
        asset(None),
        asset("N/A"),
    ]
    readings = [generate_reading() for _ in range(1500)]
    messages = [generate_message(message_id) for message_id in range(200)]
    republished_messages = [
        {**row, "message_id": -row["message_id"]} for row in messages[20:40]
    ]
    files = [generate_csv_file() for _ in range(20)]
    return {
        "raw_assets": simulate_ingestion(assets),
        "raw_telemetry": simulate_ingestion(readings),
        "raw_events": simulate_ingestion([generate_event() for _ in range(500)]),
        "asset_updates": simulate_ingestion(
            [
                asset("A"),
                asset("B"),
                asset("B", "C"),
                asset("new"),
                asset(""),
                *assets[6:9],
            ]
        ),
        "broker_messages": messages + messages[:20] + republished_messages,
        "landed_files": [
            *files,
            files[0],
            {"csv_text": ""},
            {"csv_text": "\N{BYTE ORDER MARK}\r\n"},
        ],
        "site_directory": [
            {"site_id": "SITE_N", "timezone": "Australia/Adelaide"},
            {"site_id": "SITE_S", "timezone": "Europe/London"},
            {"site_id": "007", "timezone": "+02:00"},
            {"site_id": "Zürich", "timezone": "europe/zurich"},
            {"site_id": "site_n", "timezone": "CET"},
        ],
    }
