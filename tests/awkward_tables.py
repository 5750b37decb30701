"""Edge-case test data for every input table. All names, prices and malformed payloads are synthetic."""

from __future__ import annotations

import datetime
import json
import math
import random
from pathlib import Path

from feeworth.schemas import FEATURES
from tests.helpers import day, utc_timestamp, write_input

WEEKDAYS = [
    date
    for date in (day("2020-01-06") + datetime.timedelta(n) for n in range(1_050))
    if date.weekday() < 5
]
INDEX_DAYS = [date for i, date in enumerate(WEEKDAYS[3:-2]) if i % 97 != 50] + [
    day("2021-02-06")
]


def write_edge_case_tables(folder: Path) -> None:
    tables = {
        "nav_feed": nav_feed(),
        "nav_payloads": nav_payloads(),
        "scheme_catalog": scheme_catalog(),
        "catalog_pages": catalog_pages(),
        "index_quotes": index_quotes(),
        "index_files": index_files(),
        "expense_ratios": expense_ratios(),
        "saved_trees": saved_trees(),
        "prediction_log": prediction_log(),
        "sip_mandates": sip_mandates(),
        "cash_flows": cash_flows(),
    }
    for name, rows in tables.items():
        write_input(folder, name, random.Random(name).sample(rows, len(rows)))


def with_row_numbers(rows: list[tuple]) -> list[tuple]:
    return [(row_number, *row) for row_number, row in enumerate(rows, start=1)]


def random_walk(
    seed: int, days: list[datetime.date] = WEEKDAYS, start: float = 50.0
) -> dict[datetime.date, float]:
    rng = random.Random(seed)
    price = start
    prices = {}
    for date in sorted(days):
        price *= 1 + rng.gauss(0.0004, 0.01)
        prices[date] = round(price, 4)
    return prices


def publish_timestamp(date: datetime.date, days_late: int = 0) -> datetime.datetime:
    return utc_timestamp(f"{date} 15:00") + datetime.timedelta(days_late)


def scheme_histories() -> dict[int, dict[datetime.date, float]]:
    return {
        1: random_walk(1),
        2: random_walk(2) | {WEEKDAYS[300]: 0.0, WEEKDAYS[700]: -3.0},
        3: random_walk(3) | {WEEKDAYS[20]: 1e-9},
        4: random_walk(4) | dict.fromkeys(WEEKDAYS[200:600], 41.5),
        5: {
            date: nav
            for date, nav in random_walk(5).items()
            if not day("2021-06-20") <= date <= day("2021-10-05")
        },
        6: random_walk(6, WEEKDAYS[-100:]),
        7: random_walk(
            7,
            [
                day("2020-03-07"),
                day("2020-03-14"),
                *WEEKDAYS[60:500],
                day("2021-12-19"),
            ],
        ),
        8: random_walk(1),
        9: {date: 2.0 ** (i - 200) for i, date in enumerate(WEEKDAYS[:400])},
        10: {day("2019-11-30"): 5.0, day("2023-01-01"): 6.0},
        11: {WEEKDAYS[10]: 7.0},
        12: random_walk(12),
        13: random_walk(13),
    }


def nav_feed() -> list[tuple]:
    last_day = WEEKDAYS[-1]
    messages = [
        (
            code,
            date,
            nav,
            publish_timestamp(min(date, last_day), days_late=3 * (code == 12)),
        )
        for code, history in scheme_histories().items()
        for date, nav in history.items()
    ]
    messages += [
        (1, date, nav, publish_timestamp(last_day))
        for date, nav in random_walk(1).items()
    ] * 2
    messages += [
        (13, day("2021-03-31"), 99.0, utc_timestamp("2021-03-31 23:59:59")),
        (13, day("2021-06-30"), 98.0, utc_timestamp("2021-07-01 00:00:00")),
        (7, WEEKDAYS[280], 0.0, publish_timestamp(last_day)),
        (2, WEEKDAYS[300], 51.0, publish_timestamp(last_day)),
        (12, day("2021-09-30"), 10.0, publish_timestamp(last_day)),
        (14, None, 10.0, publish_timestamp(last_day)),
        (1, None, None, utc_timestamp("2019-01-01 23:30")),
        *[
            (1, WEEKDAYS[400], nav, publish_timestamp(last_day))
            for nav in (None, math.nan, math.inf, -math.inf)
        ],
    ]
    records = with_row_numbers(messages)
    return records + records[::50] + records[-6:]


def index_quotes() -> list[tuple]:
    quotes = [
        (date, f"{close:,.2f}")
        for date, close in random_walk(0, INDEX_DAYS, 9_000).items()
    ]
    blank_quotes = [
        (INDEX_DAYS[0], None),
        (INDEX_DAYS[40], ""),
        (INDEX_DAYS[41], "  "),
        (INDEX_DAYS[500], None),
    ]
    return with_row_numbers(
        [
            (INDEX_DAYS[9], "withdrawn"),
            *quotes,
            *blank_quotes,
            (INDEX_DAYS[70], " 9,100.5 "),
            (None, "no date"),
        ]
    )


def scheme_catalog() -> list[tuple]:
    return with_row_numbers(
        [
            (1, "Acme Value Fund - IDCW", None),
            (1, "Acme Flexi Cap Fund (Regular) Growth Option", "ID1"),
            (2, "Acme Flexi Cap Fund - Direct Plan - Growth", "ID2"),
            (2, "Acme Flexi Cap Fund Renamed - Direct Plan - Growth", "ID2"),
            (3, "ACME\xa0 FLEXI CAP\tFUND - GROWTH", ""),
            (12, "acme flexi cap fund direct growth", ""),
            (4, ' Ünï "Q", a/b:c*?<>|\\ Contra Fund - Growth ', "ID4"),
            (5, ' Ünï "Q", a/b:c*?<>|\\ Contra Fund - Direct - Growth', "ID5"),
            (6, "Zed Focused Fund - Direct - Growth", "ID5"),
            (7, "Zed Focused\r\nFund - Direct - Growth", None),
            (8, f"Long {'very ' * 190}Equity Fund Growth", "ID8"),
            (13, f"Long {'very ' * 190}Equity Fund Direct Growth", "ID13"),
            (20, "Planet Contra Fund - Direct - Growth", "ID20"),
            (21, "Marigold Equity Fund - Growth", "ID20"),
            (22, "Acme Midcap Fund - Growth", None),
            (23, "Acme Value Fund - Growth Bonus", None),
            (24, "Oak 😀😀 Value Fund - Growth", None),
            (25, "OAK éé Value Fund - Direct - Growth", None),
            (26, "Oak ab Value Fund - Direct - Growth", None),
            (27, "Elm ab Value Fund - Growth", None),
            (28, "Oak abcde Value Fund - Growth", None),
            (29, "Oak ab Value Fund – Growth", None),
            (30, "Fir pdirectlan Equity Growth", None),
            (31, "Fir Equity Growth", None),
            (32, "", ""),
            (33, " \t", None),
            (34, None, "ID4"),
            (None, "Fir Equity Growth", "ID1"),
        ]
    )


def catalog_pages() -> list[tuple]:
    pages = [
        [
            {
                "schemeCode": 1,
                "schemeName": "Acme Flexi Cap Fund - Regular - Growth",
                "isin": "ID1",
            },
            {
                " SCHEMECODE ": "2",
                "SchemeName ": "Acme Flexi Cap Fund - Direct Plan - Growth",
                "ISIN": None,
            },
            {
                "schemeCode": 3,
                "schemeName": None,
                "Zeta": [1, {"a": 2}],
                " alpha": None,
            },
        ],
        [],
        [
            {"schemeCode": 1, "schemeName": "Overlap Equity Growth"},
            {
                "schemeCode": 6,
                "schemeName": "Zed Focused Fund - Direct - Growth",
                "isin": "NEW",
            },
            {"schemeCode": 34, "schemeName": 'Named\nat "last" ✓'},
            {"schemeCode": "0040", "schemeName": "New Value Growth"},
            {"schemeCode": 41, "schemeName": "New Value Direct Growth"},
            *[
                {"schemeCode": code}
                for code in (
                    -5,
                    "-5",
                    4.0,
                    "4x",
                    " 4",
                    "",
                    2**63,
                    2**63 - 1,
                    True,
                    None,
                )
            ],
            {},
        ],
    ]
    return with_row_numbers(
        [
            (utc_timestamp("2023-01-01"), json.dumps(page, indent=i))
            for i, page in enumerate(pages)
        ]
    )


def build_history_payload(
    history: dict[datetime.date, float], *extra_entries: object
) -> str:
    entries = [
        {"date": f"{date:%d-%m-%Y}", "nav": str(nav)}
        for date, nav in sorted(history.items(), reverse=True)
    ]
    return json.dumps({"meta": {"data": []}, "data": [*entries, *extra_entries]})


def nav_payloads() -> list[tuple]:
    histories = scheme_histories()
    edge_case_navs = [
        "N.A.",
        "NaN",
        "12d",
        "1,024.50",
        "",
        None,
        "Infinity",
        "1e999",
        "0x10",
    ]
    edge_case_navs += [" 7.5 ", "+1e1", ".5", "5.", 8.25]
    edge_case_dates = [
        "31-02-2020",
        "29-02-1500",
        "2020-01-02",
        "01/02/2020",
        "1-2-20",
        " 1-2-2020",
        "",
        None,
        "1-2-2020",
    ]
    edge_case_entries = [
        *[
            {"date": f"{i}-12-2019", "nav": nav}
            for i, nav in enumerate(edge_case_navs, start=1)
        ],
        *[{"date": date, "nav": "50"} for date in edge_case_dates],
        {"date": "30-06-2021", "nav": "61.5"},
        {},
    ]
    valid_payload = build_history_payload({day("2020-01-02"): 1.0})
    malformed_payloads = [
        None,
        "",
        "<html>down</html>",
        valid_payload[:-9],
        f"{valid_payload} trailing",
        f"[{valid_payload}]",
        "null",
        "{'data': [{}]}",
    ]
    responses = [
        (1, 200, valid_payload),
        (1, 200, build_history_payload(histories[1], *edge_case_entries)),
        (2, 200, build_history_payload(histories[2], 7, "text", None, [1])),
        *[
            (code, 200, build_history_payload(histories[code]))
            for code in (4, 5, 7, 8, 12)
        ],
        (3, 200, valid_payload),
        (3, 200, '{"data": [{"date": "never", "nav": "none"}]}'),
        (99, 200, valid_payload),
        (6, 502, valid_payload),
        (6, None, None),
        *[(1, 200, payload) for payload in malformed_payloads],
        *[
            (13, 200, payload)
            for payload in (
                '{"data": []}',
                '{"data": null}',
                '{"data": {}}',
                '{"data": "x"}',
                "{}",
            )
        ],
    ]
    return with_row_numbers(
        [
            (code, utc_timestamp("2023-01-01"), status, payload)
            for code, status, payload in responses
        ]
    )


def index_files() -> list[tuple]:
    def build_csv_rows(seed: int, row_format: str, days: list[datetime.date]) -> str:
        return "".join(
            row_format.format(date, close)
            for date, close in random_walk(seed, days, 3_000).items()
        )

    return with_row_numbers(
        [
            (
                "Broad",
                "Date,Open,Close\n" + build_csv_rows(1, "{},1,{}\n", WEEKDAYS[:400]),
            ),
            (
                "Broad",
                '\ufeff"A Date" ,"PRICE "\r\n\r\n'
                + build_csv_rows(21, '"{:%m/%d/%Y}","{:,.2f}"\r\n', WEEKDAYS[390:]),
            ),
            (
                "Broad",
                f"Date,Close\n{WEEKDAYS[5]},1\n{WEEKDAYS[5]},\n{WEEKDAYS[0]}\n{WEEKDAYS[9]},0",
            ),
            (
                "broad",
                "Closing Price,Note,Price Date\n"
                + build_csv_rows(5, '{1},"a, ""b""",{0:%d-%b-%Y}\n', WEEKDAYS).upper(),
            ),
            ("Flat", "Date,Close\n" + build_csv_rows(0, "{},100\n", WEEKDAYS)),
            ("Short", "Date,Close\n" + build_csv_rows(2, "{},{}\n", WEEKDAYS[:252])),
            ("Broad", "Date,Close\n"),
            ("Broad", ""),
            ("Broad", "Day,Close\n2020-01-06,1"),
            ("Broad", "Date,Close,Adj Close\n2020-01-06,1,1"),
            ("Broad", "Date,Updated,Level\n2020-01-06,1,1"),
            ("Broad", "Date,Close\n2021-02-30,holiday"),
            ("Broad", "Date,Close\n01-Foo-2021,1"),
            ("Broad", "Close,Date\n1"),
            ("Broad", "Date,Close\n2020-01-06,NaN"),
        ]
    )


def expense_ratios() -> list[tuple]:
    filings = [
        (1, "2020-01-01", 2.0),
        (2, "2021-04-01", 1.0),
        (2, "2021-04-01", 1.1),
        (1, "2021-06-30", 2.1),
        (2, "2021-06-30", 1.2),
        (1, "2021-09-30", 1.2),
        (1, "2022-03-31", 0.0),
        (1, "2022-03-31", math.nan),
        (1, "2022-06-01", 900.0),
        (3, "2022-01-01", 1.7),
        (3, "2022-02-01", None),
        (3, None, 5.0),
        (4, "2020-01-01", 2.0),
    ]
    return with_row_numbers(
        [
            (code, date and day(date), fee, utc_timestamp("2023-01-01"))
            for code, date, fee in filings
        ]
    )


def random_tree(
    rng: random.Random, depth: int, features: tuple[str, ...], threshold_stddev: float
) -> list[tuple]:
    """Generate an unbalanced decision tree in which a path may split on the same feature more than once."""
    nodes: list[tuple] = []

    def build_subtree(remaining_depth: int) -> int:
        node_index = len(nodes)
        nodes.append((None, None, None, None, rng.uniform(-1, 1), rng.randint(1, 50)))
        if remaining_depth and (node_index == 0 or rng.random() < 0.8):
            left = build_subtree(remaining_depth - 1)
            right = build_subtree(remaining_depth - 1)
            cover = nodes[left][-1] + nodes[right][-1]
            nodes[node_index] = (
                rng.choice(features),
                rng.gauss(0, threshold_stddev),
                left,
                right,
                None,
                cover,
            )
        return node_index

    build_subtree(depth)
    return nodes


def saved_trees() -> list[tuple]:
    rng = random.Random(7)
    return with_row_numbers(
        [(random_tree(rng, depth, FEATURES, 0.02),) for depth in (0, 1, 3, 4, 5, 5, 5)]
    )


def prediction_log() -> list[tuple]:
    rng = random.Random(3)
    scores = [0.0, 0.2, 0.5, 0.5, 0.7, 0.7, 0.7, 1.0, 1.5, -0.1, None, math.nan]
    rows = [
        (
            model,
            code,
            day(date),
            rng.choice(scores),
            rng.choice([0, 0, 1, 1, 1, None, 2]),
        )
        for model in ("Zeta", "alpha", "émile")
        for date in (
            "2020-12-31",
            "2021-03-31",
            "2021-02-15",
            "2021-06-30",
            "2021-12-31",
            "2023-09-30",
        )
        for code in range(1, 31)
    ]
    return with_row_numbers(
        [
            (*row, utc_timestamp("2024-01-01"))
            for row in [*rows, *[("lone", 1, day("2021-03-31"), 0.1, 0)] * 3]
        ]
    )


def sip_mandates() -> list[tuple]:
    date_ranges = [
        ("2020-01-31", None),
        ("2020-01-31", "2020-02-29"),
        ("2020-01-31", "2020-02-28"),
        ("2018-05-15", "2099-12-31"),
        ("2018-05-15", "2018-12-31"),
        ("2021-04-01", "2021-04-01"),
        ("2021-05-20", "2021-05-10"),
        ("2021-06-30", "2021-10-01"),
        ("2030-01-01", None),
    ]
    mandates = [
        (i % 4, code, day(start), end and day(end), 500.0 * (i + 1))
        for code in (1, 1, 2, 3, 4, 5, 6, 8, 11, 77)
        for i, (start, end) in enumerate(date_ranges)
    ]
    invalid_amount_mandates = [
        (9, 1, day("2020-06-01"), None, amount)
        for amount in (None, 0.0, -5.0, math.nan, math.inf)
    ]
    return with_row_numbers(mandates + invalid_amount_mandates)


def cash_flows() -> list[tuple]:
    ledgers = {
        1: [(str(date), -100.0) for date in WEEKDAYS[:60] * 3]
        + [("2022-01-01", 21_000.0)],
        2: [("2021-01-01", -1_000.0), ("2022-01-01", 1_100.0)],
        3: [("2021-01-01", -1_000.0), ("2022-01-01", -1_000.0)],
        4: [("2021-01-01", -1_000.0), ("2021-01-01", 1_000.0)],
        5: [("2021-01-01", -100.0), ("2022-01-01", 230.0), ("2023-01-01", -132.0)],
        6: [
            ("2021-01-01", -100.0),
            ("2022-01-01", 600.0),
            ("2023-01-01", -1_100.0),
            ("2024-01-01", 599.0),
        ],
        7: [("2021-01-01", -100.0), ("2021-01-11", 900.0)],
        8: [("2021-01-01", None), (None, 5.0), ("2021-01-01", math.nan)],
        9: [("1800-01-01", -100.0), ("2021-01-01", 900.0)],
        10: [("2021-01-01", 1_000.0), ("2021-07-01", -950.0), ("2021-08-01", math.inf)],
    }
    flows = with_row_numbers(
        [
            (key, date and day(date), amount)
            for key, ledger in ledgers.items()
            for date, amount in ledger
        ]
    )
    return flows + flows[::7]
