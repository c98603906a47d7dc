"""Test data builders. All rows, names and malformed lines are synthetic."""

import math
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from gridpulse.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf
HOUR = timedelta(hours=1)
SLOT = timedelta(minutes=10)
SPLIT_TIME = datetime(2013, 12, 16)
HOURLY_SCHEMA = "square_id bigint, hour_ts timestamp_ntz, mean_traffic double"
TOTALS_SCHEMA = "square_id bigint, total double"
TEXT_HEADER = "datetime,CellID,countrycode,internet"
EPOCH_HEADER = "SquareID,Timestamp,InternetTraffic"

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def make_arrow_table(schema: str, rows) -> pa.Table:
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(", ")]
    rows = list(rows)
    columns = {
        name: pa.array([row[i] for row in rows], ARROW_TYPES[dtype])
        for i, (name, dtype) in enumerate(fields)
    }
    return pa.table(columns)


def write_tables(folder: Path, tables: dict) -> str:
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def write_landing_folder(folder: Path, files: dict) -> str:
    """Write ``files``, a mapping of file name to ``[header, *lines]``. A None header produces a zero-byte file."""
    folder.mkdir(exist_ok=True)
    for name, (header, *lines) in files.items():
        (folder / name).write_text(
            "" if header is None else "".join(f"{line}\n" for line in [header, *lines]),
            "utf-8",
        )
    return str(folder)


def to_epoch_millis(ts: datetime) -> int:
    return (ts - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def make_series_rows(
    square_id: int, start: datetime, values, step: timedelta = HOUR
) -> list[tuple]:
    return [
        (square_id, start + i * step, None if value is None else float(value))
        for i, value in enumerate(values)
    ]


def make_train_test_rows(square_id: int, train, test) -> list[tuple]:
    return make_series_rows(square_id, SPLIT_TIME - len(train) * HOUR, [*train, *test])


def make_daily_cycle(
    n: int, seed: int, noise: float = 2.0, period: int = 24
) -> np.ndarray:
    return (
        100
        + 40 * np.sin(2 * np.pi * np.arange(n) / period)
        + np.random.default_rng(seed).normal(0, noise, n)
    )


def make_small_city_files() -> dict[str, list]:
    """Build one daily file with three squares: one forecastable, one with too little history and one with no values."""
    cycle = make_daily_cycle(96, seed=0)
    readings = [
        *make_train_test_rows(4159, cycle[:72], cycle[72:]),
        *make_train_test_rows(1, [1, 2], [3]),
        (2, SPLIT_TIME, ""),
    ]
    lines = [
        f"{square_id},{to_epoch_millis(ts)},{value}"
        for square_id, ts, value in readings
    ]
    return {"activity-2013-12-16.csv": [EPOCH_HEADER, *lines]}


def make_edge_case_readings() -> list[tuple]:
    rng = np.random.default_rng(7)
    peak_traffic = make_daily_cycle(144 * 15, seed=1, period=144)
    peak_traffic[144 * 8 + 90 : 144 * 8 + 96] += 900
    peak_traffic[300:306] = 0
    gap_series_rows = make_series_rows(
        4159, SPLIT_TIME - 230 * HOUR, make_daily_cycle(400, seed=2)
    )
    offsets_ms = np.unique(rng.integers(0, 6 * 86_400_000, 3000)).tolist()
    rows = [
        # Two identical series tied for the largest total, with a surge on 2013-12-16 at 15:00 and one zero-traffic hour.
        *make_series_rows(199, datetime(2013, 12, 8), peak_traffic, SLOT),
        *make_series_rows(200, datetime(2013, 12, 8), peak_traffic, SLOT),
        *[
            (
                5347,
                datetime(2013, 12, 13) + timedelta(milliseconds=ms),
                rng.exponential(0.01),
            )
            for ms in offsets_ms
        ],
        *gap_series_rows[:100],
        *[
            (4159, ts, value)
            for (_, ts, _), value in zip(gap_series_rows[101:], [None, NAN, INF])
        ],
        *gap_series_rows[172:],
        *make_train_test_rows(1, [3.3] * 200, [3.3] * 30),
        *make_train_test_rows(2, [0] * 60, [0] * 30),
        *make_train_test_rows(3, [None, NAN, INF, -INF] * 10, [None] * 5),
        *make_train_test_rows(4, range(70), range(70, 90)),
        *make_train_test_rows(5, make_daily_cycle(60, seed=3), []),
        *make_train_test_rows(6, [], make_daily_cycle(60, seed=4)),
        *make_train_test_rows(7, [5, 7, 6], [0, 0, 9, 1e12] * 5),
        *make_train_test_rows(8, make_daily_cycle(48, seed=5), [50]),
        *make_train_test_rows(9, make_daily_cycle(47, seed=6), [50, 60]),
        *make_train_test_rows(10, make_daily_cycle(25, seed=7), [50, 60]),
        *make_train_test_rows(11, [1, 2] * 30, [1, 2] * 3),
        *make_train_test_rows(12, [9] + [0] * 59, [0] * 20),
        *make_train_test_rows(
            -5, -make_daily_cycle(50, seed=8), -make_daily_cycle(20, seed=9)
        ),
        *make_series_rows(13, SPLIT_TIME + 15 * HOUR, [4, 4, 4, 4, 1, 1]),
        *make_series_rows(14, datetime(2013, 12, 21, 23), [1, 2, 3]),
        *make_series_rows(15, datetime(2013, 10, 19, 23, 30), range(12), SLOT),
        *make_series_rows(16, datetime(1969, 12, 31, 22, 59, 59, 999999), [1, 2, 3]),
        *[
            (square_id, datetime(2013, 12, 1), 150_000.0)
            for square_id in (299, 298, 397, 9999, 10099, -1)
        ],
        *[
            (square_id, datetime(2013, 12, 2), 1.0 + square_id % 7)
            for square_id in range(1000, 1040)
        ],
        (0, datetime(2013, 11, 1), 2.5),
        (5_000_004_458, datetime(2013, 11, 3, 1, 30), 8.0),
        (17, None, 11.0),
        (18, None, None),
        (4159, None, 5.0),
    ]
    return [rows[i] for i in rng.permutation(len(rows))]


def make_edge_case_files() -> dict[str, list]:
    first_ms = to_epoch_millis(datetime(2013, 11, 30, 23))
    return {
        "activity-2013-11-01_resend.csv": [
            TEXT_HEADER,
            "2013-11-01 00:00:00,1,0,77",
            "2013-11-01 05:00:00,1,0,5",
        ],
        "activity-2013-11-01.csv": [
            TEXT_HEADER,
            "   ",
            "2013-11-01 00:00:00,1,0,10.5",
            "2013-11-01 00:00:00,1,39,99.0",
            "2013-11-01 00:10:00,1,0,",
            "2013-11-01 00:10:00,1,0,7.0",
            "",
            " 2013-11-01 02:00:00 , +1 , 00 , 1.2500e+01 ",
            "2013-10-20 00:30:00,5000004458,0",
            ",2,0,1",
            ",2,0,2",
            "never,nobody,39,nothing",
            "2013-11-01 03:00:00,3,,4",
            "2013-11-01 03:00:00,3,0.0,4",
            "2013-11-01 03:00:00",
        ],
        "activity-2013-11-02.csv": [
            "internet, sms ,CellID , datetime",
            "-.5,1,4159,2013-11-30 23:00:00",
            "5.,遅延,-7,",
        ],
        "activity-2013-11-03.csv": [
            TEXT_HEADER,
            "2013-11-03 00:00:00,1,0,1",
            *[
                f"2013-11-03 00:00:00,{square_id},0,1"
                for square_id in ("", "1.0", "1e3", "sq-1", "9" * 20)
            ],
            *[
                f"{ts},1,0,1"
                for ts in (
                    "2013-11-31 00:00:00",
                    "2013-11-03 24:00:00",
                    "2013-11-03",
                    "2013-11-3 0:0:0",
                )
            ],
            *[
                f"{ts},1,0,1"
                for ts in (
                    "0000-01-01 00:00:00",
                    "2013-11-03T00:00:00",
                    "2013-11-03 00:00:60",
                )
            ],
            *[
                f"2013-11-03 00:00:00,1,0,{x}"
                for x in ("NaN", "inf", "Infinity", "1e999", "1.5f", "0x1p3", ".")
            ],
        ],
        "activity-2013-11-04.csv": [
            TEXT_HEADER,
            "2013-11-04 00:00:00,1,0,1",
            "2013-11-04 00:00:00,1,39,1,",
        ],
        "activity-2013-11-05.csv": [
            "datetime,cellid,countrycode,internet",
            "2013-11-05 00:00:00,1,0,1",
        ],
        "activity-2013-11-06.csv": [None],
        "activity-2013-11-07.csv": [TEXT_HEADER],
        "activity-2013-11-08.csv": [EPOCH_HEADER, f"1,{first_ms},1"],
        "activity-2013-11-09.csv": ["", "a,b"],
        "activity-2013-12-01.csv": [
            f"{EPOCH_HEADER},countrycode",
            f"4159,{first_ms},20.0,39",
            f"4159,{first_ms + 600_000},",
            f"4159,{first_ms + 1_200_123},30.0,{'x' * 5000}",
            "6,-1,2",
            "6",
        ],
        "activity-2013-12-02 (1) [à%41].csv": [EPOCH_HEADER, f"7,{first_ms},1"],
        "activity-2013-12-03.csv": [
            EPOCH_HEADER,
            "1,1.5,1",
            f"1,{'9' * 18},1",
            '"1",0,1',
            ",,",
            "1,0,ERR",
            "1,0,1,1",
        ],
        "activity-2013-12-04_parsed.csv": [EPOCH_HEADER, "8,0,1"],
        "ACTIVITY-2013-12-05.CSV": [EPOCH_HEADER, "8,0,1"],
        "activity-2013-12-06.csv.tmp": [None],
        "activity-2013-12-07xcsv": [EPOCH_HEADER, ",8"],
    }


def make_edge_case_feeds() -> tuple[list, list]:
    day = date(2013, 12, 1)
    ts = datetime(2013, 11, 30, 23)
    later_day = day + timedelta(days=9)
    ms = to_epoch_millis(ts)
    out_of_range_timestamps = ["2013-11-31 00:00:00", "2013-11-05 25:00:00"]
    invalid_timestamps = [
        None,
        "",
        "unknown",
        *out_of_range_timestamps,
        "12/11/2013",
        f" {ts}",
        f"{ts}\n",
    ]
    text_rows = [
        (later_day, str(ts), 1, 0, None),
        (day, str(ts), 1, 0, 2.5),
        (day, str(ts), 1, 39, 100.0),
        (day, str(ts), 2, None, INF),
        (later_day, str(ts), 3, 0, NAN),
        (day, str(ts), 4, 0, -4.0),
        (day, str(ts), 4, 44, 4.0),
        (day, str(ts), 23, 0, 1e14),
        (day, str(ts), 23, 0, 0.001),
        (day, str(ts), None, 0, 1.0),
        (day, "2013-10-20 00:30:00", 15, 0, 1.0),
        (day, "0001-01-01 00:00:00", 5, 0, 1.0),
        *[
            (day + timedelta(days=1), raw_ts, 6, 0, 1.0)
            for raw_ts in invalid_timestamps
        ],
    ]
    epoch_rows = [
        (day, 1, ms, 7.0),
        (day, 3, ms, 8.0),
        (day, 20, ms + 1, None),
        (later_day, 20, ms + 1, 3.0),
        (later_day, 20, ms + 1, NAN),
        (later_day, 21, ms, 1.0),
        (day, 21, ms, 2.0),
        (day, 199, to_epoch_millis(datetime(2013, 12, 8)), 1.0),
        (later_day, 199, to_epoch_millis(datetime(2013, 12, 8)), 2.0),
        (later_day, 199, to_epoch_millis(datetime(2013, 12, 8, 0, 5)), -3.0),
        (later_day, 199, to_epoch_millis(datetime(2013, 12, 8, 0, 10)), None),
        (later_day, 3, to_epoch_millis(SPLIT_TIME), 6.0),
        (later_day, 17, None, 1.0),
        (later_day, None, ms, 1.0),
        *[
            (later_day, 22, boundary_ms, 1.0)
            for boundary_ms in (
                253_402_300_799_999,
                253_402_300_800_000,
                -(2**63),
                2**63 - 1,
                -1,
            )
        ],
    ]
    return tuple(
        [(3 * i + 1, *row) for i, row in enumerate(feed)]
        for feed in (text_rows, epoch_rows)
    )


def make_edge_case_runs() -> list[tuple]:
    valid_forecast = make_daily_cycle(200, seed=11).tolist()
    runs = [
        (199, "plan", "multi_step", valid_forecast, 1.0, 0.1),
        (199, "plan", "multi_step", valid_forecast[:30], None, None),
        (199, "Plan", "multi_step", valid_forecast[:30], 2.346, 0.2),
        (
            199,
            ' Nowcast, "β"\\ ',
            "one_step",
            [None, NAN, -INF, -5.0, *valid_forecast],
            12345678.9,
            0.0,
        ),
        (199, "two\nlines", "one_step", valid_forecast[:3], 0.0, 0.0),
        (200, "plan", "multi_step", valid_forecast, 1.0, 0.1),
        (200, "plan", "multi_step", [NAN] * 20, 1.0, 0.1),
        (200, "", "MULTI_STEP", valid_forecast, 1.0, 0.1),
        (4159, "plan", "multi_step", valid_forecast, 3.0, 0.1),
        (4159, "none", "multi_step", None, 1.0, 0.1),
        (4159, "empty", "multi_step", [], 1.0, 0.1),
        *[
            (square_id, "plan", "multi_step", [1.0] * 18, None, 0.1)
            for square_id in (2, 3, 5, 13, -5, 777)
        ],
    ]
    return [(10 + i, *run) for i, run in enumerate(runs)]


def make_edge_case_tables() -> dict[str, list]:
    files, lines = [], []
    for file_id, (name, (header, *texts)) in enumerate(make_edge_case_files().items()):
        files.append(
            (file_id, name, header, datetime(2013, 11, 2) + timedelta(days=3 * file_id))
        )
        lines += [(file_id, text) for text in texts]
    lines.append((999, "a line of a file that is not listed"))
    weights = [0.5] + [0.01] * 22 + [0.25]
    text_feed, epoch_feed = make_edge_case_feeds()
    return {
        "readings": make_edge_case_readings(),
        "landing_files": files,
        "landing_lines": [(2 * i + 5, *line) for i, line in enumerate(lines)][::-1],
        "text_feed": text_feed,
        "epoch_feed": epoch_feed,
        "watch_squares": [
            *[(4159, name) for name in ("b", 'Città, "Alta" ', None)],
            *[(199, None), (18, "x"), (777, "y"), (777, "y")],
        ],
        "forecast_runs": make_edge_case_runs(),
        "lag_models": [
            *[
                (square_id, 0.02, weights)
                for square_id in (199, 4159, 1, 5, 6, 7, -5, 777)
            ],
            (200, None, weights),
            (2, NAN, weights),
            (4, 0.0, None),
            (8, 0.0, weights[1:]),
            (9, 0.0, [None, *weights[1:]]),
            (10, 0.0, [INF, *weights[1:]]),
            (11, 0.0, [*weights, 0.0]),
        ],
    }
