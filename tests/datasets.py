"""Generators for small test datasets. All data, including the malformed JSON, is synthetic."""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from spinmart.sources.dataset import DATASET_TABLES

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

LOG_KEYS = (
    "artist auth firstName gender itemInSession lastName length level location method page "
    "registration sessionId song status ts userAgent userId"
).split()

NEW_YEAR_MS = 1_609_459_200_000
MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000
FIRST_MS = -62_135_596_800_000
LAST_MS = 253_402_300_799_999
EDGE_CASE_TIMESTAMPS = [
    0,
    -1,
    -999,
    -1000,
    -1001,
    999,
    FIRST_MS,
    FIRST_MS - 1,
    LAST_MS,
    LAST_MS + 1,
]
EDGE_CASE_TIMESTAMPS += [2**63 - 1, 2**63 - 2, -(2**63)]
EDGE_CASE_LENGTHS = [0.0, -5.0, float("nan"), float("inf"), 86_400.0, 86_400.5, 0.001]

ARTISTS = [
    "Ann",
    "ann",
    " Ann ",
    "Bob",
    "Zoë",
    "Zoë",
    "",
    "\U0001f3b8",
    "～",
    "The  Who's",
]
TITLES = [
    "Alpha",
    "alpha",
    "Alpha ",
    "Alpah",
    "Al  pha",
    "Al pha",
    "Beta",
    "Bet",
    "B",
    "",
    "1999",
]
TITLES += ["é" * 129, "a" + "\U0001f3b5" * 70, 'say "hi"', "tab\there"]
PAGES = ["NextSong"] * 14 + [
    "Like",
    "Dislike",
    "AddToPlaylist",
    "Plans",
    "UpgradeDone",
    "nextsong",
]
USER_AGENTS = [
    "App/1 (Desk; x64)",
    '"App/2 ( Phone )"',
    "App/3 (",
    "App ()",
    "App (a(b) (c)",
    "App",
    "",
]
LOG_FILES = ["logs/2020/12/26/a.json", "logs/2020/12/26/retry/a.json"]
LOG_FILES += [
    "logs/2020/12/3/b c+%41.json",
    "logs/2021/_x/.y.gz",
    "logs/2021/../z",
    "logs/2021",
]
LOG_FILES += ["LOGS/2020/é[1]*~:=", "/a//b/", ""]


def write(folder, **tables):
    """Write the given lists of dicts as Parquet tables. Omitted tables are written empty."""
    for name, columns in DATASET_TABLES.items():
        schema = pa.schema(
            [(column, ARROW_TYPES[dtype]) for column, dtype in columns.items()]
        )
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed):
    """Generate tables with many nulls, duplicates, ties, extreme numbers and edge-case strings."""
    rng = random.Random(seed)
    events = _with_duplicates(rng, [_generate_event(rng) for _ in range(900)])
    songs = _with_duplicates(rng, [_generate_song(rng, 50) for _ in range(90)])
    json_paths = [
        f"$.{key}" if i % 2 else f"$['{key}']" for i, key in enumerate(LOG_KEYS)
    ]
    json_paths[LOG_KEYS.index("method")] = "method"
    return {
        "event_stg": events,
        "event_delta": [_generate_event(rng, 14) for _ in range(250)]
        + rng.sample(events, 40),
        "song_stg": songs,
        "song_delta": [_generate_song(rng, 70) for _ in range(40)]
        + rng.sample(songs, 10),
        "log_lines": _generate_log_lines(rng),
        "song_files": [
            {
                "file_path": f"songs/{file_no % 17}/{'_deep/' * (file_no % 2)}{file_no}.json",
                "body": _to_noisy_json(
                    rng, _generate_song(rng, 50), indent=rng.choice([None, 2])
                ),
            }
            for file_no in range(60)
        ]
        + [
            {"file_path": "blank/only.json", "body": ""},
            {"file_path": "top", "body": "{}"},
        ],
        "log_paths": [
            {"ordinal": ordinal, "json_path": path}
            for ordinal, path in enumerate([*json_paths, "$.extra"], 1)
            if path != "$.auth"
        ],
    }


def _with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _with_nulls(rng, row):
    return {name: None if rng.random() < 0.04 else value for name, value in row.items()}


def _generate_event(rng, num_users=11):
    ts = NEW_YEAR_MS + rng.choice([-70, -40, -33, -8, -7, -1, 0, 0, 0, 1, 2, 7]) * DAY
    ts += (
        rng.choice([-2, -1, 0, 1, 6]) * HOUR + rng.choice([0, 0, 1, 2, 30, 59]) * MINUTE
    )
    ts += rng.choice([0, 0, 1, 29_999, 30_000])
    userid = rng.choice(
        [1, 1, 1, -4, 2**40, rng.randrange(num_users), rng.randrange(num_users)]
    )
    event = {
        "artist": rng.choice(ARTISTS + ["Ann"] * 4 + ["Nobody"]),
        "auth": "signed_in",
        "firstname": rng.choice(["Kim", "Kim", "Kim", "kim"]),
        "gender": "F",
        "iteminsession": rng.randrange(3),
        "lastname": rng.choice(["Lee"] * 8 + [""]),
        "length": rng.choice(
            EDGE_CASE_LENGTHS if rng.random() < 0.1 else [30.0, 59.2, 200.0, 4000.0]
        ),
        "level": rng.choice(["free", "free", "paid", "paid", "Paid"]),
        "location": rng.choice(["Oslo", "oslo", "Bonn", ""]),
        "method": "PUT",
        "page": (
            "CloseAccount"
            if userid in (3, 12) and rng.random() < 0.3
            else rng.choice(PAGES)
        ),
        "registration": rng.choice(
            [NEW_YEAR_MS - userid % 5 * 9 * DAY] * 20 + [FIRST_MS - 1]
        ),
        "sessionid": rng.randrange(6),
        "song": rng.choice(TITLES + ["Alpha"] * 4),
        "status": rng.choice(
            [200, 200, 399, 400] if ts % DAY < 6 * HOUR else [200, 500, 500]
        ),
        "ts": rng.choice(EDGE_CASE_TIMESTAMPS) if rng.random() < 0.06 else ts,
        "useragent": rng.choice(USER_AGENTS),
        "userid": userid,
    }
    return _with_nulls(rng, event)


def _generate_song(rng, num_song_ids):
    record = {
        "song_id": f"S{rng.randrange(num_song_ids)}",
        "title": rng.choice(TITLES),
        "duration": rng.choice(
            [20.0, 40.0, 190.0, 210.0, 200.0, float("nan"), float("inf")]
        ),
        "year": rng.choice([0, 0, -3, 9, 1989, 1990, 2005]),
        "artist_id": f"A{rng.randrange(45)}",
        "artist_name": rng.choice(ARTISTS),
        "artist_latitude": rng.choice(
            [-90.0, -0.1, 0.0, 59.9, 90.0, 90.5, float("nan")]
        ),
        "artist_longitude": rng.choice([-180.0, -5.0, 10.7, 180.0, 999.0]),
        "artist_location": rng.choice(["Oslo", "Bonn", ""]),
        "num_songs": 1,
    }
    return _with_nulls(rng, record)


def _to_noisy_json(rng, record, indent=None):
    """Serialize a record, randomly injecting quoted numbers, missing keys or malformed JSON."""
    noisy_record = {}
    for key, value in record.items():
        if isinstance(value, float) and not abs(value) < float("inf"):
            value = None
        if isinstance(value, (int, float)) and rng.random() < 0.2:
            value = rng.choice(
                [str(value)] * 30 + ["", "", "n/a", 1.5, 10**30, True, " 1"]
            )
        if rng.random() > 0.02:
            noisy_record[key if rng.random() > 0.02 else key.upper()] = value
    if rng.random() < 0.1:
        noisy_record["extra"] = rng.choice([{"ts": 0.5}, [1], False, None])
    text = json.dumps(noisy_record, indent=indent, ensure_ascii=rng.random() < 0.5)
    return rng.choice(
        [text] * 90 + [text[:40], f"{text} x", f"[{text}]", "null", "", " \t", "{}"]
    )


def _generate_log_lines(rng):
    bodies = [
        _to_noisy_json(rng, dict(zip(LOG_KEYS, _generate_event(rng).values())))
        for _ in range(150)
    ]
    lines_by_path = {
        path: rng.choices(bodies, k=rng.choice([2, 45])) for path in LOG_FILES
    }
    lines_by_path["logs/2020/blank/only.json"] = ["", "  "]
    return [
        {
            "file_path": path,
            "line_no": line_no,
            "arrived_at": datetime(2021, 1, 1, 23) + timedelta(hours=file_no // 2),
            "body": body,
        }
        for file_no, (path, lines) in enumerate(lines_by_path.items())
        for line_no, body in enumerate(lines, 1)
    ]
