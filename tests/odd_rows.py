"""Small edge-case tables with many nulls, ties, duplicates and boundary values.

All data is synthetic, including the deliberately corrupted records.
"""

import random
from datetime import timedelta

from tests.support import (
    HEADER,
    at,
    make_csv_file_rows,
    line,
    add_row_numbers,
    make_csv_record,
)

# U+FF5E sorts before U+1F600 by code point, but after it in UTF-16.
CUSTOMERS = ["7"] * 8 + [
    "07",
    " 7",
    "7.0",
    "7 ",
    "000",
    "0",
    "a",
    "A",
    " ",
    "",
    None,
    "～",
    "😀",
]
PRODUCTS = ["P1", "P1", "P2", "P3", "p1", "P1 ", "", None, "～", "😀"]
COUNTRIES = ["Veldoria", "Veldoria", "veldoria", "Côte, d'Ormel", '"\0"', "", None]
DESCRIPTIONS = [
    "MUG",
    "CUP",
    "",
    None,
    " ",
    '7" WIDE',
    r"[\"]",
    "a\nb",
    "a\r\nb",
    "\r",
    "NA",
    "#\\",
]
QUANTITIES = [1, 1, 1, 2, 3, 12, 0, -1, -3, None, 2**31 - 1, -(2**31)]
PRICES = [
    "1",
    "1",
    "1",
    "2.55",
    "10",
    "10.000001",
    "0.1",
    "0.099999",
    "0.000001",
    "0",
    "-5",
    None,
]
TIMES = [
    None,
    "2022-12-31 23:59:59.999999",
    "2023-02-01 00:00",
    "2024-02-29 12:00",
    # The next two fall in New York's daylight saving time gap and overlap, respectively.
    "2024-03-10 02:30",
    "2024-11-03 01:30",
    "2024-03-30 12:00",
    "2024-03-30 12:30",
    "2024-03-30 13:00:00.000001",
    "2024-11-01 00:00",
    "2024-11-30 23:45",
    "2024-12-01 00:00",
    "2024-12-31 00:00",
    "2025-01-01 00:00",
    "2025-03-01 08:00",
]
TEXTS = [
    None,
    "",
    "  ",
    "GOOD!",
    "not good, bad bad",
    "no_good",
    "goodbye good2 égood ｇｏｏｄ 𠀀good",
    "Superb camera work<br />GÉNIAL\ngood-natured",
    "plain and dull",
]
FIELD_TEXTS = {
    "invoiceno": [
        "",
        "NA",
        "I2",
        "0123456789",
        "0123456789  ",
        "0123456789x",
        '"I3"',
        r"[\"]",
    ],
    "stockcode": ["😀" * 20, "😀" * 21, '"n/a"', " NA"],
    "description": [
        '"a,""b"""',
        '"a\nb"',
        'a"b',
        '"a"b',
        '"a',
        '""',
        '"[\\""]"',
        "x" * 71,
        "a\\",
    ],
    "quantity": [
        " 6 ",
        "+6",
        "-0",
        "6.0",
        "6\n",
        "\t6",
        "２",
        "2147483648",
        "-2147483648",
        " ",
        "",
    ],
    "invoicedate": [
        "3/10/2024 2:30",
        " 12/31/2024 23:59:59 ",
        "2024-02-29T00:00:00",
        "2023-02-29 00:00:00",
        "2024-2-9 00:00:00",
        "2024-02-09 00:00",
        "13/1/2024 0:00",
        "1/1/2024 24:00",
        "1/1/2024 0:00:60",
        "1/1/24 0:00",
        "nan",
    ],
    "unitprice": [
        ".85",
        "5.",
        "1.5e1",
        "1E-2",
        "0.0000005",
        "-0.0000005",
        "1e12",
        "1d",
        ".",
        "NaN",
    ],
    "customerid": [
        "",
        "7",
        "07",
        " 7",
        "7.",
        "7.00",
        "7.5",
        "-7",
        "12345678901",
        str(2**63),
        "x",
    ],
    "country": ["", '"a,b"', "a,b", "null"],
}


def _generate_line(rng: random.Random) -> tuple:
    customer = rng.choice(CUSTOMERS + [f"c{number}" for number in range(12)])
    invoice = rng.choice(
        [None, "", "I1", "I2", *[f"{customer}-{number}" for number in range(4)] * 9]
    )
    typed_fields = (rng.choice(values) for values in (QUANTITIES, PRICES, TIMES))
    text_fields = (rng.choice(values) for values in (PRODUCTS, DESCRIPTIONS, COUNTRIES))
    return line(customer, *typed_fields, invoice, *text_fields)


def _files() -> list[tuple]:
    variants = [
        make_csv_record(**{name: text})
        for name, texts in FIELD_TEXTS.items()
        for text in texts
    ]
    malformed_records = [
        b"",
        b"\xff",
        b" ",
        b",,,,,,,",
        b"a,b",
        HEADER,
        make_csv_record(description="caf~").replace(b"~", b"\xe9"),
        make_csv_record(description='~"quoted"').replace(b"~", b"\xc0\xaf"),
        make_csv_record(description="�~").replace(b"~", b"\xed\xa0\x80\xf0\x9f\x98"),
    ]
    quoted_header = b'\xef\xbb\xbf"' + HEADER.replace(b",", b'","') + b'"'
    record_a = make_csv_record(customerid="7")
    record_b = make_csv_record(invoiceno="I2", quantity="3")
    return [
        *make_csv_file_rows("user_purchase.csv", HEADER, *variants, *malformed_records),
        *make_csv_file_rows(
            "file-to-watch-1/süd a.csv",
            quoted_header,
            record_a,
            b"",
            record_b,
            record_b,
        ),
        *make_csv_file_rows("file-to-watch-2.csv", HEADER, record_a, record_b),
        *make_csv_file_rows("file-to-watch-3", HEADER, record_b, record_a),
        *[
            ("～ gaps", record_no, raw)
            for record_no, raw in ((0, HEADER), (70_000, record_a), (2**40, record_b))
        ],
        *make_csv_file_rows("😀", HEADER + b"\xff", record_a),
        *make_csv_file_rows("file-to-watch-lower", HEADER.lower(), record_a, b""),
        *make_csv_file_rows("File-To-Watch-only-header", HEADER),
        *make_csv_file_rows("blank header", b"", record_a),
        ("file-to-watch-headless", 1, record_a),
        ("only a blank", 3, b""),
    ]


def tables(seed: int = 5) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    csv_rows = _files()
    timestamps = [at(time) for time in TIMES[1:]]

    changes = []
    for change_id in range(120):
        op = rng.choice("IUUD")
        values = (None,) * 8 if op == "D" else _generate_line(rng)
        changes.append(
            (change_id, op, rng.choice(timestamps), rng.randint(560, 620), *values)
        )
    deleted_line = line("gone")
    changes.append((999, "D", timestamps[0], 900, *(None,) * 8))

    reviews = [
        (
            review_id,
            rng.choice(CUSTOMERS),
            rng.choice(TEXTS),
            at(rng.choice(TIMES)),
            saved_at,
        )
        for review_id in range(60)
        for saved_at in rng.sample(timestamps, rng.randint(1, 3))
    ]
    midnight = at("2024-03-08 00:00")
    delays_seconds = (0, 0.000001, 2.5 * 3600, 18 * 3600, 18 * 3600 + 0.000001, 119)
    arrivals = [
        (f"file-to-watch-{name}{day}", midnight + timedelta(days=day, seconds=delay))
        for day, delay in enumerate(delays_seconds)
        for name in "～😀"
    ]
    arrivals += [(key, rng.choice(timestamps[3:6])) for key, _, _ in csv_rows[-22::2]]
    return {
        "user_purchases": add_row_numbers(_generate_line(rng) for _ in range(600))
        + add_row_numbers([deleted_line], 900)
        + add_row_numbers([line("7", price="999999999999.999999")] * 3, 2**40),
        "purchase_changes": rng.sample(changes + changes[:30], len(changes) + 30),
        "purchase_csv": rng.sample(csv_rows, len(csv_rows)),
        "object_arrivals": arrivals + arrivals[:3],
        "positive_reviews": [("c1", None), ("only reviews", 1)]
        + [
            (rng.choice(CUSTOMERS), rng.choice([0, 1, 1, None, 5, -1]))
            for _ in range(80)
        ],
        "reviews_raw": rng.sample(reviews + reviews[:20], len(reviews) + 20),
        "review_labels": [
            (n, rng.choice([True, False, None]), n % 4 == 0) for n in range(10, 70)
        ],
        "review_keywords": [
            ("good", 2),
            ("bad", -3),
            ("génial", 1),
            ("Superb", 3),
            ("camera work", 1),
            ("plain", 0),
            ("", 9),
        ],
    }
