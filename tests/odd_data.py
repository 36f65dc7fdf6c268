"""Small synthetic tables covering the malformed data and edge cases that the jobs must handle.

Values are drawn from short lists to produce duplicate keys, tied counts and times exactly on
boundaries. The data is skewed: one carrier, airport, aircraft and flight ID each account for
about a third of the rows.
"""

from __future__ import annotations

import datetime
import random

from skyledger.sources.schemas import TIME_COLUMNS, FLIGHT_TEXT_COLUMNS, FLIGHTS
from tests.builders import (
    airline,
    clock,
    to_csv_line,
    make_file_lines,
    flight,
    make_message,
    make_aircraft,
)

# The last two sort differently by code point than by UTF-16 code unit.
AIRPORTS = ["HUB"] * 4 + ["AAA", "BBB", "CCC", "aaa", " HUB", "A:B", "Ａ", "\U0001f6eb"]
CARRIERS = ["AA"] * 4 + ["A2", "BB", "CC", "DD", "EE", "NN", " aa", "ZZ"]
TAILS = ["N1"] * 6 + [f"N{n}" for n in range(2, 11)] + ["n2 ", "UNKNOWN", " ", "né"]
DATES = [
    *(
        "2006-12-31",
        "2007-01-01",
        "2007-01-02",
        "2007-01-03",
        "2007-01-28",
        "2007-01-29",
    ),
    *(
        "2007-03-25",
        "2007-10-28",
        "2008-02-29",
        "2008-11-27",
        "2008-12-04",
        "2010-06-01",
    ),
]
EDGE_CASE_DATES = [
    *("2007/01/03", "03-01-2007", "2007-1-3", "2007-02-30", "2007", "-", " 2007-01-01"),
    *(
        "20071-01-01",
        "2007-01-01 10:00:00",
        "2007-01-01\n",
        "2007\n",
        "٢٠٠٧-01-01",
        "+007-01-01",
    ),
    *(
        "1969-12-31",
        "1582-10-10",
        "0007-01-01",
        "9999-12-30",
        "2007-01-04",
        "2007-01-05",
    ),
]
EDGE_CASE_TIMES = [
    *(
        "24:00:00",
        "25:61:00",
        "7:5:0",
        "9:75: 00",
        "10:00:00 PM",
        "\t1:\t2:\t3",
        "-1:-2:-3",
    ),
    *("99:99:99", "10:00:001", "1:1:1234567890", "10:00:00\x01"),
]
UNPARSEABLE_TIMES = [
    "10:00",
    "1000",
    "n/a",
    " ",
    "+1:00:00",
    "1 :00:00",
    "1234567890:0:0",
    "１:0:0",
]

AIRLINES = [
    airline("AA", "Alpha Air"),
    airline("AA", "Alpha Air"),
    airline("A2", "Alpha Air"),
    airline("BB", "beta\tair"),
    airline("BB", "Éclair"),
    airline("BB", "Beta Abroad", "Elsewhere"),
    airline("CC", None),
    airline("CC", ""),
    airline("DD", "Lower Air", "united states"),
    airline("EE", '"Comma, Inc."'),
    airline("NN", "Nowhere Air", None),
    airline("", "Blank Air"),
    airline(None, "Null Air"),
    airline("QQ", "Idle Air"),
    airline("QQ", "Idle Air", "United States "),
]
AIRCRAFT = [
    make_aircraft("N1", year_built="1999"),
    make_aircraft("N1", year_built="1999"),
    make_aircraft("N1", "ACME", "M2", year_built="2007"),
    make_aircraft("N2", "A B", "C", year_built="0999"),
    make_aircraft("N3", "A", "B C", year_built="97"),
    make_aircraft("N4", None, None, year_built="none"),
    make_aircraft("N4", "", "", year_built="2031"),
    make_aircraft("N5", "Öxa", "M1", year_built="2001\n"),
    make_aircraft("N6", "ACME, LTD", "M-1"),
    make_aircraft("N7", "ACME", "M7", year_built="2008"),
    make_aircraft("N8", "ACME", "M8"),
    make_aircraft("NÉ"),
    make_aircraft(" "),
    make_aircraft(""),
    make_aircraft(None),
    make_aircraft("N99"),
]


def _generate_flight(rng: random.Random) -> dict:
    departure_minute = rng.randrange(0, 1440, 15)
    arrival_minute = departure_minute + rng.choice([0, 45, 60, 60, 60, 75, 400])
    delay = rng.choice([-5, 0, 0, 14, 15, 15, 30, 45, 120, 720])
    row = flight(
        7 if rng.random() < 0.3 else rng.randrange(900),
        carrier_code=rng.choice(CARRIERS),
        flight_number=rng.choice(["7", "7", "007"]),
        flight_date=rng.choice(EDGE_CASE_DATES if rng.random() < 0.1 else DATES),
        origin=rng.choice(AIRPORTS),
        destination=rng.choice(AIRPORTS),
        tail_number=rng.choice(TAILS),
        scheduled_departure=clock(departure_minute),
        scheduled_arrival=clock(arrival_minute),
        actual_departure=clock(departure_minute + delay),
        actual_arrival=clock(arrival_minute + delay + rng.choice([-15, 0, 0, 1])),
        distance=rng.choice([None, 0, -1, 100, 250, 900, 5000]),
    )
    if rng.random() < 0.1:
        row.update(actual_departure="", actual_arrival="")
    if rng.random() < 0.15:
        row[rng.choice(TIME_COLUMNS)] = rng.choice(EDGE_CASE_TIMES + UNPARSEABLE_TIMES)
    while rng.random() < 0.2:
        row[rng.choice(FLIGHT_TEXT_COLUMNS)] = rng.choice([None, ""])
    return row


def _generate_flight_line(rng: random.Random) -> str:
    row = _generate_flight(rng)
    new_flight_id = rng.randrange(900, 1100)
    row["flight_id"] = rng.choice(
        [row["flight_id"], new_flight_id, "007", "x", "9" * 19]
    )
    row["distance"] = rng.choice([row["distance"], "12.5", " 1", "9" * 10])
    # Keep unparseable times out of the mean delay report's year, where they fail it by design.
    has_unparseable_time = any(row[name] in UNPARSEABLE_TIMES for name in TIME_COLUMNS)
    if has_unparseable_time or not (
        row["scheduled_departure"] and row["scheduled_arrival"]
    ):
        row["flight_date"] = "2006-12-31"
    line = to_csv_line("flights", row).replace("\n", "\r")
    truncated_line = ",".join(line.split(",")[: rng.randrange(12)])
    return rng.choice(
        [line] * 6 + [truncated_line, line + ",more", line + "\r", f'"{line}', "  "]
    )


def _generate_update_message(rng: random.Random, update_id: int) -> dict:
    kinds = ["departed", "arrived"] * 3
    kinds += ["filed", "cancelled", "corrected", "withdrawn", "Withdrawn"]
    flight_fields = _generate_flight(rng)
    flight_fields["flight_id"] = 7 if rng.random() < 0.3 else rng.randrange(850, 950)
    hour = rng.randrange(800) / 4
    lag = rng.choice([0, 0, 0, 0.25, 1, 6, 6, 6.25, 90, -0.25])
    row = make_message(
        update_id, kind=rng.choice(kinds), hour=hour, lag_hours=lag, **flight_fields
    )
    row["issued_at"] += datetime.timedelta(microseconds=rng.choice([0, 0, 0, 0, 1, -1]))
    if row["kind"] == "withdrawn":
        row.update(dict.fromkeys(FLIGHTS.names[1:]))
    return row


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all seven tables, keyed by table name."""
    rng = random.Random(seed)
    flights = [_generate_flight(rng) for _ in range(1500)]
    flights += rng.sample(flights, 100) + [flight(7)] * 300
    lines = [_generate_flight_line(rng) for _ in range(600)]
    updates = [_generate_update_message(rng, update_id) for update_id in range(700)]
    updates += rng.sample(updates, 100)
    rng.shuffle(flights)
    rng.shuffle(updates)

    header = ",".join(FLIGHTS.names)
    new_aircraft = [
        *AIRCRAFT[2:9],
        make_aircraft("N7", "ACME", "M9"),
        make_aircraft("N9"),
        make_aircraft("N9"),
        make_aircraft(""),
    ]
    airline_lines = [to_csv_line("airlines", row) for row in AIRLINES]
    aircraft_lines = [to_csv_line("aircraft", row) for row in new_aircraft]
    return {
        "flights": flights,
        "airlines": AIRLINES,
        "aircraft": AIRCRAFT,
        "flight_updates": updates,
        "flight_lines": [
            *make_file_lines(1, [header, *lines[:300], header, *lines[:20]]),
            *make_file_lines(2, lines[300:400]),
            *make_file_lines(3, ["", *lines[400:500], ""]),
            *make_file_lines(5, [header]),
            *make_file_lines(-8, lines[500:], first_line_no=3),
        ],
        "airline_lines": make_file_lines(1, ["", *airline_lines, "GG,Short"]),
        "aircraft_lines": [
            *make_file_lines(1, ["tail", *aircraft_lines, "N10,,ACME,"]),
            *make_file_lines(2, ["N8,,SKIPPED,,M1", "N10,,ACME,,"]),
        ],
    }
