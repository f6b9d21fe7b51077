"""Small tables in which nearly every row is a key collision or another edge case.

All names and lines are synthetic test data, and many are intentionally malformed.
"""

from datetime import date, datetime, timedelta
from random import Random

FIRST_RIDER = 2**33
STORED_RIDERS = 30

CLASSES = ["club_a", "CLUB_A", "vet", "vet ", "élan_1", "e2", "ice", ""]
INPUT_CLASS_IDS = [
    *CLASSES,
    "Club_A/alt",
    "ÉLAN_1",
    "elan_1",
    "VET      x",
    " vet",
    "old",
    None,
]
BIKES = [
    "001H-A",
    "001h-a",
    "002Y-P ",
    "003s-p",
    "019S-P",
    "LOANER",
    "09S-P\n",
    "004H-AX",
]
INPUT_BIKE_IDS = [
    *BIKES,
    "001H-A",
    "002Y-P",
    "002y-p/x",
    "003S-P  ",
    "999S-A",
    " 01H-A",
    "",
    None,
]
NAMES = [
    "Abcde",
    "abcde ",
    " Abcde",
    "Abcd",
    "Abcd   ",
    "Ab  cde",
    "Abc🏁",
    "Abcd🏁",
    "",
    "Жанна",
]
TIMES = [
    datetime(2017, 9, 2),
    datetime(2018, 11, 3, 22, 30),
    datetime(2018, 11, 4, 0, 30),
    datetime(2018, 11, 4, 2, 30, 0, 1),
    datetime(2020, 2, 29, 12),
    datetime(2021, 3, 1),
    datetime(2021, 8, 31, 23, 59, 59, 999_999),
]
EDGE_CASE_TIMES = [
    datetime(987, 6, 5, 4),
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(2017, 9, 1),
    datetime(2017, 9, 1, 12),
    datetime(9999, 1, 1),
]
FUTURE_TIMES = [datetime(2021, 10, day, 10) for day in (1, 2, 3)]
DELAYS = [timedelta(minutes=m) for m in (-1, 0, 0, 5, 10, 16, 30, 360, 361)]

SESSION_LINES = """\
session_date,rider_id,bike_id,laps
2018-10-1,10,001H-A,12
2018-10-1,10,001H-A,12
2018-11-04 00:30:00.5,-7, x ,-0
0001-1-1 23:59:59.999999,9223372036854775807,,2147483647
9999-12-31,000000000000000000000012,"q",
,,,
1582-10-10,1,b,1
0000-01-01,1,b,1
2019-2-29,1,b,1
2019-13-1,1,b,1
2019-1-1 24:00:00,1,b,1
2019-1-1 10:00:60,1,b,1
2019-1-1 1:00:00,1,b,1
2019-1-1T10:00:00,1,b,1
2019-1-1 10:00:00.1234567,1,b,1
2019-1-1 10:00:00Z,1,b,1
2019-1,1,b,1
 2019-1-1,1,b,1
2019-1-1,+1,b,1
2019-1-1,９,b,1
2019-1-1,9223372036854775808,b,1
2019-1-1,1,b,2147483648
2019-1-1,1,b,1.0
2019-1-1,1,b
2019-1-1,1,b,1,""".split("\n") + ["2019-1-1,1,b,1\n", "", None]

RIDER_LINES = f"""\
rider_id,name,class_id
1,Abcd  ,vet
1,Abcde,CLUB_A
01,Second Try,vet
"2","Last, First ""Nick""\",""
3,No Class,
4,Lost Class,nosuch
5,Wide Class,club_ab
6,"",vet
,Without Id,vet
7,Stray "quote,vet
8,"Open quote,vet
9,"Text" after,vet
-9,Negative,vet
1234567890123456789,Too Many Digits,vet
123456789012345678,Most Digits,ÉLAN_1
{FIRST_RIDER},Stored Already,vet
11,Two Fields
12,Four,Fields,here
13,{"x" * 50}   ,vet
14,"{'x""' * 4000}",vet""".split("\n") + ['15,"Two\nLines", ', "", None]

BIKE_LINES = """\
bike_id,stable_date
100H-A
100h-a,2020-1-2
101h-p  ,2020-02-29
101H-P
102H-A,
102H-A,0001-1-1
,2020-1-1
103H-A,2021-2-29
103H-A,0000-1-1
103H-A,2020-1-1 10:00:00
104H-A,2020-1-1,x
105X-A
 06H-A
002y-p
２０５H-A""".split("\n") + ["107H-A\n", "  ", "", None]


def generate_edge_case_tables(seed, calls=120):
    """Generate all twelve input tables. Requests reuse seq values across tables and reference IDs not yet assigned."""
    rng = Random(seed)
    choice = rng.choice

    def sample_seqs(count):
        sampled = rng.sample(range(-calls, 2 * calls), count)
        return [seq if seq < calls else 2**63 - 1 - 2 * calls + seq for seq in sampled]

    def sample_rider_id():
        rider_id = FIRST_RIDER + rng.randrange(STORED_RIDERS + 8)
        return rng.choices([rider_id, FIRST_RIDER, -1, None], [20, 4, 1, 1])[0]

    def sample_laps():
        return choice([None, -7, 5, 9, 10, 10, 11, 12, 20, 20, 25, 30, 2**31 - 1])

    def sample_session_key():
        time = choice([*TIMES, *FUTURE_TIMES * 5, *EDGE_CASE_TIMES, None])
        return time, sample_rider_id(), choice([*INPUT_BIKE_IDS, *["001H-A"] * 8])

    def sample_sent_time(time):
        return None if time is None or rng.random() < 0.1 else time + choice(DELAYS)

    def add_duplicates_and_shuffle(rows):
        rows = rows + rng.sample(rows, len(rows) // 10)
        return rng.sample(rows, len(rows))

    riders = [
        (
            FIRST_RIDER + n,
            choice(NAMES),
            choice([*CLASSES, "club_a", "Vet", "old", None]),
        )
        for n in range(STORED_RIDERS)
    ]
    rider_ids = (
        [FIRST_RIDER] * 6
        + [FIRST_RIDER + n for n in (*range(9), STORED_RIDERS + 1)]
        + [7]
    )
    times = [*TIMES * 2, *EDGE_CASE_TIMES]
    bike_ids = [*BIKES, "002y-p", "999S-A"]
    stored_keys = sorted(
        {(choice(times), choice(rider_ids), choice(bike_ids)) for _ in range(90)}
    )
    stored_keys += [
        (FUTURE_TIMES[0], FIRST_RIDER + 1, bike_id) for bike_id in ("003S-P", "003s-p")
    ]

    retried_key = (FUTURE_TIMES[1], FIRST_RIDER, "019S-P")
    booking_keys = [
        retried_key if rng.random() < 0.1 else sample_session_key()
        for _ in range(calls)
    ]
    lap_request_keys = [
        choice(
            [
                choice(stored_keys),
                choice(booking_keys),
                retried_key,
                stored_keys[-1],
                sample_session_key(),
            ]
        )
        for _ in range(2 * calls)
    ]
    import_keys = [
        choice([choice(stored_keys), choice(booking_keys), sample_session_key()])
        for _ in range(calls)
    ]
    lines = [
        (f"{table}.csv", table, line)
        for table, texts in [
            ("sessions", SESSION_LINES),
            ("riders", RIDER_LINES),
            ("bikes", BIKE_LINES),
            ("Bikes", ["200H-A"]),
        ]
        for line in texts
    ]
    return {
        "classes": [(class_id, f"Class {class_id}") for class_id in CLASSES],
        "bikes": [(bike_id, date(2018, 11, 4)) for bike_id in BIKES],
        "riders": riders,
        "sessions": [(*key, sample_laps()) for key in stored_keys],
        "rider_requests": [
            (
                seq,
                choice([*NAMES, "Abcd" + " " * 46 + "e", "🏁" * 60, None]),
                choice(INPUT_CLASS_IDS),
            )
            for seq in sample_seqs(calls // 3)
        ],
        "session_requests": add_duplicates_and_shuffle(
            [
                (seq, rider_id, bike_id, time, sample_sent_time(time))
                for seq, (time, rider_id, bike_id) in zip(
                    sample_seqs(calls), booking_keys
                )
            ]
        ),
        "lap_requests": add_duplicates_and_shuffle(
            [
                (seq, rider_id, bike_id, time, sample_laps(), sample_sent_time(time))
                for seq, (time, rider_id, bike_id) in zip(
                    sample_seqs(2 * calls), lap_request_keys
                )
            ]
        ),
        "rider_removals": [
            (seq, sample_rider_id(), choice([True, False, False, None]))
            for seq in sample_seqs(calls // 3)
        ],
        "class_removals": [(seq, choice(INPUT_CLASS_IDS)) for seq in sample_seqs(5)],
        "report_requests": [
            (
                seq,
                choice(["info", "summary", "summary", "Info"]),
                choice([choice(INPUT_CLASS_IDS), "club_a", None]),
                choice([sample_rider_id(), None]),
            )
            for seq in sample_seqs(2 * calls)
        ],
        "session_imports": [
            (n, rng.randrange(calls), *key, sample_laps())
            for n, key in enumerate(import_keys)
        ],
        "import_lines": [(n, *line) for n, line in enumerate(lines)],
    }
