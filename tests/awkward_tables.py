"""Small edge-case tables. All content, including the corrupt records, is synthetic test data.

Logs are skewed: one hot address accounts for a third of the rows. Timestamps use a coarse grid so
that they tie across tables and fall exactly on timeout, TTL and cutoff boundaries.
"""

import random
from datetime import datetime, timedelta

from tests.support import encode_request_frame

HOT_ADDRESS = "Heißer Weg 1, 11111 Altdorf"

ADDRESSES = [
    "",
    " ",
    "null",
    "heißer  weg 1,\t11111 ALTDORF ",
    "Heißer\xa0Weg 1, 11111 Altdorf",
    "Heiser Weg 1, 11111 Altdorf",
    "Mühlgasse 2, 22222 Neudorf",
    "Mu\u0308hlgasse 2, 22222 Neudorf",
    "MÜHLGASSE 2,\x0b22222\nNEUDORF",
    "Mühlgasse 2, 22222 Neudorf,Germany",
    "📍 Treffpunkt 3",
    "📌 Treffpunkt 3",
    "Am Hang 4 " + "hinten links " * 30,
    *(
        f"{tree}weg {house}, 33333 Oberdorf"
        for tree in ("Ahorn", "Ahron", "Birken")
        for house in range(9)
    ),
]

POINTS = [
    (50.0, 10.0),
    (50.0, 10.0005),
    (50.5, 10.0),
    (0.0, 0.0),
    (-0.0, 7.0),
    (0.0, 7.0),
    (91.0, 5.0),
    (-90.0, 180.0),
]
INCOMPLETE_POINTS = [(None, 10.0), (50.0, None), (None, None)]
MALFORMED_NUMBERS = ["50,5", "50.", ".5", "1e999", "NaN", "5d", "7\n", "٥"]
NUMERIC_STRINGS = [
    None,
    "",
    " 50.5 ",
    "+5e1",
    "-0",
    "90",
    "90.0001",
    *MALFORMED_NUMBERS,
]

EDGE_CASE_LINES = [
    None,
    "",
    " \t\r\n",
    "\x0b",
    "null",
    "[1]",
    '"text"',
    '{"address":"a"',
    "{'address':'a','eventtype':'f'}",
    '{"address":"a","eventtype":"f",}',
    '{"address":"a","eventtype":"f"} x',
    '{"address":"a","eventtype":"f"}]',
    '{"address":"a","eventtype":"f"},1',
    '{"address":"a","eventtype":"f"}{"address":"a","eventtype":"f"}',
    '{"address":"a","eventtype":"f","level":NaN}',
    '{"address":"a\tb","eventtype":"f"}',
    '{"Address":"a","eventtype":"f"}',
    '{"address":null,"eventtype":5}',
    '{"inner":{"address":"a","eventtype":"f"}}',
    '{"address":5,"eventtype":"f"}',
    '{"address":"a","eventtype":["f"]}',
    '{"address":"","eventtype":""}',
    '\n{ "eventtype" : "f", "x": {"address": 1}, "\\u0061ddress" : "M\\u00fchlgasse 2, 22222 Neudorf" }\r\n',
]

EDGE_CASE_FRAMES = [
    None,
    b"",
    b"\0\0\0",
    b'{"address":"a"}',
    b"\0\0\0\0\10\2a",
    b"\0\0\0\0\7",
    b"\0\0\0\0\7\x80",
    b"\0\0\0\0\7\1",
    b"\0\0\0\0\7\4a",
    b"\0\0\0\0\7\x82\x80\x80\x80\0a",
    b"\0\0\0\0\7\x82\x80\x80\x80\x80\0a",
    b"\0\0\0\0\7\xfe\xff\xff\xff\x7fa",
    encode_request_frame(b"\xff"),
    encode_request_frame(b"\xed\xa0\x80"),
    encode_request_frame(HOT_ADDRESS) + b"\xff\xff",
]


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_address():
        return HOT_ADDRESS if rng.random() < 1 / 3 else choice(ADDRESSES)

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def random_point():
        draw = rng.random()
        if draw < 0.15:
            return choice(INCOMPLETE_POINTS)
        return choice(POINTS) if draw < 0.75 else (48 + rng.randrange(20) / 8, 9.0)

    def random_timestamp():
        day = datetime(2024, 4, choice([1, 1, 2, 4, 7, 8, 15, 21, 24, 26, 30]))
        minutes = choice([0, 0, 5, 10, 15, 20, 60, 70, 120])
        return day + timedelta(minutes=minutes, microseconds=choice([0, 0, 0, 1]))

    def make_log(num_rows, make_row):
        return [
            (offset, random_timestamp(), *make_row())
            for offset in rng.sample(range(2**33, 2**33 + 5000), num_rows)
        ]

    def make_request():
        address = random_address()
        return maybe_null(address), (
            choice(EDGE_CASE_FRAMES)
            if rng.random() < 0.2
            else encode_request_frame(address)
        )

    def make_cache_change():
        if rng.random() < 0.2:
            return random_address(), None, None, None, True
        return random_address(), maybe_null("old"), *random_point(), False

    def make_candidate():
        location = maybe_null(dict(zip(("lat", "lng"), random_point())))
        return maybe_null(
            {"accuracy": "street", "geometry": maybe_null({"location": location})}
        )

    def make_provider_call():
        error = choice([None, None, None, "timeout", "timeout", "denied", ""])
        query = random_address() + choice([",Germany", ",Germany", ""])
        return (
            query,
            error,
            maybe_null([make_candidate() for _ in range(choice([0, 1, 2]))]),
        )

    def make_event_line():
        if rng.random() < 0.6:
            return (choice(EDGE_CASE_LINES),)
        return (f'{{"address": "{random_address()}", "eventtype": "fire"}}',)

    write_times = [
        datetime(2024, 3, 2),
        datetime(2024, 3, 25),
        datetime(2024, 1, 1),
        datetime(2024, 4, 8),
    ]
    imports = [
        (
            row_id,
            maybe_null(random_address()),
            choice(NUMERIC_STRINGS),
            choice(NUMERIC_STRINGS),
        )
        for row_id in range(300)
    ]
    gazetteer = [(HOT_ADDRESS + ",Germany", 3, 52.0, 13.0)] + [
        (address + ",Germany", pos, *random_point())
        for address in rng.sample(ADDRESSES, 24)
        for pos in rng.sample(range(6), choice([1, 1, 3]))
    ]
    order_dates = [
        datetime(1995, 12, 31),
        datetime(1996, 1, 1),
        datetime(1999, 6, 1),
        None,
    ]
    line_items = [
        (
            choice([0, rng.randrange(70), rng.randrange(70)]),
            maybe_null(1),
            maybe_null(9.5),
        )
        for _ in range(150)
    ]
    return {
        "address_events": make_log(
            600,
            lambda: (
                maybe_null(random_address()),
                maybe_null(choice(["fire", "storm", ""])),
            ),
        ),
        "event_lines": make_log(200, make_event_line),
        "lookup_requests": make_log(450, make_request),
        "lookup_responses": make_log(130, lambda: (random_address(), *random_point())),
        "pending_log": make_log(
            200, lambda: (random_address(), choice(["fire", "storm"]))
        ),
        "cache_snapshot": [
            (address, choice(write_times), "old", *random_point())
            for address in rng.sample(ADDRESSES, 20)
        ],
        "cache_log": make_log(220, make_cache_change),
        "cache_imports": imports + imports[:40],
        "gazetteer": gazetteer + gazetteer[::3],
        "provider_calls": make_log(250, make_provider_call),
        "customer": [
            *(
                (key, maybe_null(f"Customer {key}"), 1, 0.5, choice(["A", None]))
                for key in range(10)
            ),
            (10, None, None, None, None),
        ],
        "orders": [
            (
                key,
                maybe_null(choice([0, rng.randrange(14)])),
                "O",
                maybe_null(1.5),
                choice(order_dates),
                "1",
            )
            for key in range(60)
        ],
        "lineitem": line_items,
    }
