"""Edge-case rows for every snapshot table. All rows, including the corrupt ones, are synthetic test data."""

import gzip
import json
from datetime import datetime, timedelta, timezone

import pyarrow as pa

from loadbay.functions.encoders import ENCODERS
from loadbay.functions.payloads import CODECS
from tests import rules

NOON = datetime(2024, 3, 26, 12, tzinfo=timezone.utc)


def line(keys, *values, extra=""):
    """Build a JSON record from raw JSON values, omitting keys whose value is None."""
    return (
        "{"
        + ",".join(
            f'"{key}":{value}' for key, value in zip(keys, values) if value is not None
        )
        + extra
        + "}"
    )


def file_line(
    order_id='"B-1"',
    amount="1275",
    profit="-12.9",
    quantity="7",
    category='"Home"',
    extra="",
):
    return line(
        rules.FILE_KEYS,
        order_id,
        amount,
        profit,
        quantity,
        category,
        '"Lamps"',
        extra=extra,
    )


def message_line(
    order_id='"B-1"',
    amount="1275",
    profit="-12",
    quantity="7",
    category='"Home"',
    extra="",
):
    return line(
        rules.MESSAGE_KEYS,
        order_id,
        amount,
        profit,
        quantity,
        category,
        '"Lamps"',
        extra=extra,
    )


def packed(text, codec):
    return ENCODERS[codec](pa.array([text])).payloads()[0].as_py()


JSON_VALUES = [
    *"0 -0 -0.0 3.0 3.5 -12.9 1.50 1e2 1.16E+02 25e-1 1e-400 1e400 1e23 2e23 0.00004 12345678.5".split(),
    *"01 1. .5 +1 NaN".split(),
    *"2147483647 2147483648 -2147483648.9 -2147483649 4294967297 2147483647.99999999999999999999".split(),
    "123456789012345678901234567890123456789012345.6",
    *"true false null [] {} [1,[2,{}]] tru".split(),
    *(
        json.dumps(text)
        for text in (
            "",
            "7",
            "+7",
            " 7",
            "007",
            "12.5",
            ".5",
            "1e2",
            "NaN",
            "1,250",
            "4294967297",
            "٧",
        )
    ),
    *(
        json.dumps(text, ensure_ascii=ensure_ascii)
        for text in ('12" Pans', "a\\", "é🪁\u2028", "}{,:[", "null")
        for ensure_ascii in (0, 1)
    ),
    *("'it\\'s \"so\"'", '"\\x"', '"tab\there"', '{"a":{"b":"}"},"a":1}'),
]
EXTRA_MEMBERS = [
    *(
        ',"Channel":"web"',
        ',"Channel":7',
        ',"channel":"web"',
        ',"Ch\\u0061nnel":"shop"',
        ',"a":1,"a":2',
        ',"a":"a"',
    ),
    *(
        ",a:1,'a':2",
        ",snake_1:true",
        ",a-b:1",
        ",$a:1",
        ",",
        ',"":0',
        ',"amount":2',
        ',"Amount":2',
        ',"orderID":null',
    ),
    ',"deep":' + "[" * 60 + "]" * 60,
    ',"note":"' + "long \\n" * 5000 + '"',
]


def make_order_lines(make_line):
    valid_line = make_line()
    return [
        *(
            make_line(**{field: value})
            for field in ("order_id", "amount", "quantity")
            for value in [None, *JSON_VALUES]
        ),
        *(make_line(extra=extra) for extra in EXTRA_MEMBERS),
        *(
            valid_line + suffix
            for suffix in (
                " \t",
                valid_line,
                "]",
                "}",
                ",",
                ' "x"',
                " a:",
                "\u00a0",
                "\x0b",
            )
        ),
        *(valid_line[:end] for end in (1, 12, 30, -1)),
        *(
            f" \t{valid_line}",
            f"[{valid_line}]",
            valid_line.replace('"', "'"),
            valid_line.replace(":", " : "),
            valid_line.upper(),
        ),
        *("", " ", "{}", "{ }", "null", "[]", "7", '"text"', "{}{}"),
    ]


ORDER_LINES = make_order_lines(file_line) + make_order_lines(message_line)

SALE_LINES = [
    *(
        "1,Cable,2,11.95,04/19/22",
        '2,Cable,3,11.95,04/20/22,"1 Main St, Town"',
        "3,Rack,1000,10000,d",
    ),
    *(
        "4,Cable,2,3.0,,x",
        "4,Cable,2,3.0,,,,x",
        "5,Cable,2,3.0,",
        "5,Cable,2,3.0,,,",
        "6,Cable, 2,3.0,d",
        "",
        ",,,,,",
    ),
    *(
        '7,"Cable, red",2,3.0,d',
        '7,"9"" Pan, red","2"," 3.5 ",""',
        '7,"a,b",2,3,"",x',
        '7,"a,b"x,2,3,d',
        '7,"a,b",2,3,"d',
    ),
    *(
        '"7,8",a"b,2,3,d',
        '7,"a,b",2,3,d,"',
        ",,1,1, ",
        "8,Cable,+2, .5 ,02/30/24 10:00",
        "8,Cable,-2,5.,02/29/24",
    ),
    *(
        f"9,Ünï🪁,{quantity},{price},12/31/99 1"
        for quantity in (0, -3, 2**31 - 1, 2**31)
        for price in ("0.005", "-1e14", "1e15")
    ),
    *(
        f"10,Odd,3,{price},01/01/00"
        for price in (
            "1e-7",
            "7e22",
            "NaN",
            "1e999",
            "12d",
            "0x10",
            "\t1",
            "999999999999999.999",
        )
    ),
    *(
        "11,Zero,1,5,06/01/30",
        "11,Zero,-1,5,06/02/30",
        "12,Cable,1,1,1/02/24",
        "12,Cable,1,1,01/02/2024",
    ),
    *(
        f"{sale_id},Part {part},1,1,10/02/23"
        for sale_id, first_part in (("big", 0), ("huge", 290))
        for part in range(first_part, first_part + 300)
    ),
    *("small,Part 1,1,1,d", "small,Part 2,1,1,d", "small,Part 400,1,1,d"),
]

NUMBER_TEXTS = [
    *(
        None,
        "",
        " 1",
        "1275",
        "1275.0",
        "+1275",
        "1.275E3",
        "0",
        "-0.0",
        "0e99",
        "1e-999999",
        ".005",
        "-2.675",
        "5.",
    ),
    *(
        "NaN",
        "Infinity",
        "1e999",
        "1e308",
        "n/a",
        "1,250",
        "1E15",
        "999999999999999.995",
        "1E29",
        "9" * 29,
    ),
    *("9223372036854775807", "9223372036854775808", "0.0000000005", "1\n"),
]
ORDER_ROWS = [
    *(("B-1", text, "-12.9", "7", "Home", "Lamps") for text in NUMBER_TEXTS),
    *(("B-2", "10", text, text, "Home", None) for text in NUMBER_TEXTS),
    *(
        (name, "1", "1", "1", name, name)
        for name in (None, "", "b-1", "B-1 ", "é", "e\u0301", "\uffff", "🪁") * 2
    ),
    (None,) * 6,
]


def _make_bodies():
    valid_line = message_line()
    return [
        *(
            None,
            "",
            "\n",
            "\r\n\n",
            "\r",
            " ",
            f"\n{valid_line}",
            f"{valid_line}\r\r\n\n{valid_line}\r",
            f"{valid_line}\r{valid_line}\n\n",
        ),
        *(
            "\n".join(ORDER_LINES[start : start + 40])
            for start in range(0, len(ORDER_LINES), 40)
        ),
        *("a", "aaaa", "a" * 12, message_line('""'), message_line('"b-1"')),
    ]


def _payloads():
    body = f"{message_line()}\n{file_line()}"
    gzipped = gzip.compress(body.encode())
    nested_payloads = [packed(body, "five_bit")]
    for depth in range(17):
        nested_payloads.append(
            b"\xbf"[: depth % 2] + gzip.compress(nested_payloads[-1])
        )
    return [
        *(
            packed(text, CODECS[index % 4])
            for index, text in enumerate(_make_bodies()[1:])
        ),
        *(packed(body, codec)[:end] for codec in CODECS for end in (1, 2, 20, 100, -1)),
        *(
            None,
            b"",
            b"\xa0",
            b"\xbf\x00",
            b"\xb0a",
            b"\xff\xfe\x00",
            gzipped,
            gzipped[:-3],
            b"\xbf" + gzipped[:-8] + bytes(8),
        ),
        *(
            b"\xbf" + gzipped + suffix
            for suffix in (gzipped, b"junk", b"\x1f", b"\x1f\x8b")
        ),
        *(
            nested_payloads[1],
            nested_payloads[2],
            nested_payloads[16],
            nested_payloads[17],
            b"\xbf" + gzip.compress(b"\xa0"),
        ),
    ]


def _make_deliveries(payloads):
    """Build deliveries on and around half-hour and hour boundaries. Every fifth message is delivered three times."""
    microsecond = timedelta(microseconds=1)
    attributes = [
        None,
        [],
        [None, {"key": "client_version", "value": None}],
        [{"key": None, "value": "1"}],
    ]
    rows = []
    for index, payload in enumerate(payloads):
        publish_time = (
            NOON + timedelta(minutes=30 * (index // 2)) + microsecond * (index % 7 == 0)
        )
        sent_times = (
            None,
            publish_time - timedelta(hours=1),
            publish_time - timedelta(hours=1) - microsecond,
            publish_time + timedelta(3),
        )
        row = (
            -index - 1,
            publish_time,
            sent_times[index % 4],
            (None, "", "edge", "edge")[index % 4],
            attributes[index % 4],
            payload,
        )
        rows += [row] * (1 if index % 5 else 3)
    return rows


def _files():
    valid_line = file_line().encode()
    contents = {
        "input_data/all.json": "\n".join(ORDER_LINES).encode(),
        "input_data/_under.json": valid_line,
        "input_data/.json": valid_line + b"\r\n" + valid_line + b"\r",
        "input_data/a b%20[c]{d}:e#?é.json": b"\xef\xbb\xbf" + valid_line + b"\n",
        "input_data/input_data.json": valid_line + b"\n\n",
        "input_data/only-mark.json": b"\xef\xbb\xbf",
        "input_data/empty.json": b"",
        "input_data/bytes.json": valid_line.replace(b"Home", b"\xed\xa0\x80\xf0\x9f"),
        "input_data/folder.json/inner.json": valid_line,
        "input_data/a/b/c/deep.txt": b"\n\r\r\nlast",
        "input_data/two.json.gz": gzip.compress(b"\xef\xbb\xbfa\r")
        + gzip.compress(b"\nb"),
        "input_data/cut.json.gz": gzip.compress(valid_line * 50)[:-5],
        "input_data/taken.json": valid_line,
        "archive/taken.json": file_line('"older"').encode(),
        "archive/marks.json": b"\xef\xbb\xbf\xef\xbb\xbf{}\n\n{}",
        "archive/twin-a.json": valid_line,
        "archive/twin-B.json": valid_line,
        "archive/nothing.json": b"",
        "elsewhere/input_data/x.json": valid_line,
        "top.json": valid_line,
    }
    return [
        (path, NOON + timedelta(days=100 + index), data)
        for index, (path, data) in enumerate(contents.items())
    ]


def _make_dead_letters():
    errors = (None, "", " É\x0bRror  12\t٣ ", "b", "a")
    return [
        (
            NOON + timedelta(hours=attempt // 2),
            "",
            payload,
            delivery[4],
            errors[(index + attempt) % 5],
            None,
        )
        for index, delivery in enumerate(_make_deliveries(_payloads()))
        if (payload := delivery[5]) is not None
        for attempt in range(1 + index % 7)
    ]


def _make_schema_files():
    names = ("Order_ID", "Amount", "Profit", "Quantity", "Category", "Sub_Category")
    base_fields = [{"name": name, "type": "STRING"} for name in names]
    extra_fields = [
        {"name": "amount", "type": "DATE"},
        {"name": "X", "type": "RECORD"},
        {
            "name": "X",
            "type": "STRUCT",
            "fields": [{"name": "Y", "type": "BYTES", "mode": "REQUIRED"}],
        },
        {"name": "X", "type": "RECORD", "fields": base_fields + base_fields},
        {"name": "X", "type": "BOOL", "mode": "OPTIONAL"},
        {"name": "X", "type": ["BOOL"]},
        {"type": "BOOL"},
        7,
    ]
    schemas = [
        *([*base_fields, extra] for extra in extra_fields),
        [{**base_fields[0], "mode": "REPEATED"}, *base_fields[1:]],
        [{**base_fields[0], "type": "BYTES"}, *base_fields[1:]],
        *([], {}, None, {"fields": {}}),
    ]
    return [
        (f"odd/{index}.json", json.dumps(schema))
        for index, schema in enumerate(schemas)
    ]


TEXTS = [
    None,
    "",
    " ",
    "a",
    "aaaa",
    "a" * 12,
    "ab",
    "aBc",
    "Hi",
    "ABc dE",
    "a é",
    "🪁🪁\x00\r\n",
    "it's e\u0301x2y The the",
]


def _add_negative_ids(values):
    return [(-index, value) for index, value in enumerate(values, 1)]


def make_rows_by_table():
    return {
        "sales_csv_lines": _add_negative_ids(SALE_LINES),
        "order_export_lines": _add_negative_ids(
            ORDER_LINES + [file_line('"hot"')] * 1001
        ),
        "bucket_files": _files(),
        "text_messages": _make_deliveries(_make_bodies()),
        "packed_messages": _make_deliveries(_payloads()),
        "order_details": ORDER_ROWS,
        "dead_letters": _make_dead_letters(),
        "schema_files": _make_schema_files(),
        "documents": _add_negative_ids(TEXTS),
    }
