"""Small raw tables covering every kind of data quality issue. All data, including the malformed files, is synthetic."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from math import inf, nan

FIRST, N_DAYS = dt.date(2015, 3, 1), 470
LAST_DAY_INDEX = N_DAYS - 1
WEEKLY_FACTORS = (0.9, 0.8, 0.85, 0.7, 1.0, 1.4, 1.35)

# WIDE sorts before ASTRAL by code point, but after it in UTF-16.
BREAD = "BREAD"
SPACED = "BREAD "
QUOTED = 'TINS, 5" É_'
WIDE = "Ａ"
ASTRAL = "\U0001f35e"
EDGE_CASE_SALES = (None, nan, inf, -inf, -1.0, -0.5, -7.0, 0.0, -0.0)

CSV_HEADER = "id,date,store_nbr,family,sales,onpromotion"


def date(day_index: int) -> dt.date:
    return FIRST + dt.timedelta(day_index)


def generate_messy_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    tables = {
        "daily_sales": _generate_daily_sales(rng),
        "stores": [
            (1, "Oakby", "North", "corner", 1),
            (2, "oakby ", "South", "market", 2),
            (3, None, "South", None, 2),
            (8, "Newby", "East", "drive-in", None),
        ],
        "oil_quotes": _generate_oil_quotes(rng),
        "holiday_events": _generate_holiday_events(),
        "planned_days": _generate_planned_days(rng),
        "sales_feed": _generate_sales_feed(rng),
        "sales_uploads": _generate_sales_uploads(),
        "planner_forecasts": _generate_planner_forecasts(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _add_ids_and_duplicates(rows: list[tuple], rng: random.Random) -> list[tuple]:
    rows_with_ids = [(i - 5, *row) for i, row in enumerate(rows)]
    return rows_with_ids + rng.sample(rows_with_ids, len(rows_with_ids) // 10)


def _generate_daily_sales(rng: random.Random) -> list[tuple]:
    # (store, family, base sales, first day, last day, fraction of days reported)
    series = [
        (1, BREAD, 400, 0, LAST_DAY_INDEX, 0.98),
        (1, QUOTED, 30, 0, LAST_DAY_INDEX, 0.9),
        (1, WIDE, 3, 20, 300, 0.4),
        (1, ASTRAL, 90, 5, LAST_DAY_INDEX, 0.95),
        (2, BREAD, 1500, 3, LAST_DAY_INDEX, 0.97),
        (2, SPACED, 8, 341, LAST_DAY_INDEX, 0.8),
        (2, QUOTED, 12, LAST_DAY_INDEX - 18, LAST_DAY_INDEX, 1),
        (3, BREAD, 60, 0, LAST_DAY_INDEX, 0.9),
        (3, WIDE, 5, LAST_DAY_INDEX - 4, LAST_DAY_INDEX, 1),
        (-4, BREAD, 20, 100, 339, 0.7),
    ]
    rows = []
    for store, family, base_sales, first_day, last_day, coverage in series:
        for day_index in range(first_day, last_day + 1):
            if (
                day_index != 299
                and not (store == 3 and 200 <= day_index < 225)
                and rng.random() < coverage
            ):
                onpromotion = rng.choice([0, 0, 0, 2, 9, None])
                sales = round(
                    base_sales
                    * WEEKLY_FACTORS[date(day_index).weekday()]
                    * rng.uniform(0.85, 1.15),
                    3,
                )
                rows.append((date(day_index), store, family, sales, onpromotion))
    rows += [
        (*row[:3], rng.choice(EDGE_CASE_SALES), row[4]) for row in rng.sample(rows, 60)
    ]
    rows += [
        (date(2), 1, WIDE, -3.0, 4),
        (date(4), 1, WIDE, 6.0, 0),
        (date(4), 1, WIDE, None, None),
        (date(10), 2, WIDE, inf, 1),
        (date(50), 2, WIDE, nan, 1),
        (date(30), 2, ASTRAL, -2.0, 5),
        (date(400), 2, ASTRAL, 0.0, 5),
        (None, 9, BREAD, 1.0, 0),
        (date(-90), None, BREAD, 1.0, 0),
        (date(900), 1, None, 1.0, 0),
    ]
    return _add_ids_and_duplicates(rows, rng)


def _generate_oil_quotes(rng: random.Random) -> list[tuple]:
    invalid_prices = {1: None, 2: nan, 100: inf, LAST_DAY_INDEX: None}
    weekdays = [
        day_index
        for day_index in range(-10, N_DAYS + 4)
        if date(day_index).weekday() < 5
    ]
    return [
        (date(day_index), invalid_prices.get(day_index, round(rng.uniform(30, 60), 2)))
        for day_index in weekdays
    ]


def _generate_holiday_events() -> list[tuple]:
    return [
        (5, date(400), "Holiday", "National", False),
        (2, date(400), None, "Local", False),
        (1, date(400), "Moved", "Regional", True),
        (7, date(410), None, None, False),
        (8, date(420), "Event", "national", False),
        (9, date(430), "Event", "National", None),
        (10, None, "Event", "National", False),
        (11, date(440), "Holiday", "National", False),
        (12, date(10), "Early", "National ", False),
        (13, date(LAST_DAY_INDEX + 2), "Bridge", "National", False),
    ]


def _generate_planned_days(rng: random.Random) -> list[tuple]:
    series = [
        (1, BREAD),
        (2, QUOTED),
        (3, WIDE),
        (2, ASTRAL),
        (8, BREAD),
        (77, BREAD),
        (1, "NEW"),
    ]
    rows = [
        (date(LAST_DAY_INDEX + offset), store, family, rng.choice([0, 3, None]))
        for (store, family), offset in itertools.product(series, range(-1, 19))
    ]
    rows += [(*row[:3], 50) for row in rng.sample(rows, 10)] + [
        (None, 1, BREAD, 1),
        (date(LAST_DAY_INDEX + 1), 1, None, 1),
    ]
    return _add_ids_and_duplicates(rows, rng)


def _generate_sales_feed(rng: random.Random) -> list[tuple]:
    def make_timestamp(hours: int) -> dt.datetime:
        return dt.datetime.combine(date(N_DAYS), dt.time(microsecond=5)) + dt.timedelta(
            hours=hours
        )

    series = [(1, BREAD), (2, BREAD), (2, SPACED), (8, BREAD), (1, "NEW")]
    rows = [
        (
            make_timestamp(24 * offset),
            date(LAST_DAY_INDEX + offset),
            store,
            family,
            round(rng.uniform(0, 2000), 1),
            rng.choice([0, 4, None]),
        )
        for (store, family), offset in itertools.product(series, range(1, 9))
    ]
    for row in rng.sample(rows, 15):
        rows.append(
            (
                row[0] + dt.timedelta(hours=rng.choice([-1, 0, 1])),
                *row[1:4],
                rng.choice(EDGE_CASE_SALES),
                7,
            )
        )
    rows += [
        (make_timestamp(3), date(-3), 1, QUOTED, 5.0, 0),
        (make_timestamp(4), date(60), 2, ASTRAL, 9.0, 0),
        (make_timestamp(5), date(LAST_DAY_INDEX - 18), 2, QUOTED, 0.0, 0),
        (make_timestamp(6), date(200), 1, BREAD, None, None),
        *[
            (make_timestamp(7), date(LAST_DAY_INDEX - days_ago), 3, WIDE, 0.0, 0)
            for days_ago in range(5)
        ],
        (make_timestamp(8), date(LAST_DAY_INDEX + 9), 1, BREAD, 10.0, 0),
        (make_timestamp(9), date(LAST_DAY_INDEX + 9), 1, BREAD, nan, 0),
        (make_timestamp(8), None, 1, BREAD, 1e6, 0),
        (make_timestamp(9), date(LAST_DAY_INDEX), None, None, 1.0, 0),
    ]
    return _add_ids_and_duplicates(rows, rng)


def _generate_sales_uploads() -> list[tuple]:
    lines = [
        "1,2016-02-29,1,BREAD,12.5,3",
        "1,2016-02-29,1,BREAD,12.50,03",
        '2,2016-03-01,-1,"TINS, 5"" É",,""',
        '"3","2016-03-01","1"," BREAD ","-0.5","-2"',
        "9223372036854775807,2016-03-01,-9223372036854775808,BREAD,7,",
        "",
        CSV_HEADER,
        "9223372036854775808,2016-03-01,1,BREAD,7,0",
        "4,2015-02-29,1,BREAD,1,0",
        "4,2016-3-01,1,BREAD,1,0",
        "4,0000-03-01,1,BREAD,1,0",
        *[
            f"5,2016-03-01,1,BREAD,{sales},0"
            for sales in ("1e3", "+1", ".5", "5.", " 1", "NaN", "٣", "1,5")
        ],
        "6,2016-03-01,1.0,BREAD,1,0",
        ",2016-03-01,1,BREAD,many,0",
        '7,2016-03-01,1,"",1,0',
        '8,2016-03-01,1,5" TINS,1,0',
        '8,2016-03-01,1,"TINS"x,1,0',
        " ",
        '8,2016-03-01,1,"cut off',
    ]
    bodies = [
        "\n".join([CSV_HEADER, *lines]),
        "\r\n".join([CSV_HEADER, *lines[:5], ""]),
        'note,"onpromotion",sales,family,store_nbr,date,id,,note\n"a,b",,2,BREAD,2,2016-03-05,10,,\n1,2,3\n',
        f"{CSV_HEADER},id\n11,2016-03-01,1,BREAD,1,0,11",
        f"{CSV_HEADER.upper()}\n{lines[0]}",
        f'"{CSV_HEADER}\n{lines[0]}',
        f"\n{CSV_HEADER}\n{lines[0]}",
        f"{CSV_HEADER}\n12,2016-04-01,1,BREAD,1,0\r",
        CSV_HEADER,
        "",
        None,
    ]
    return [
        (i, f"upload-{i % 4}.csv" if i % 5 else None, body)
        for i, body in enumerate(bodies)
    ]


def _generate_planner_forecasts(rng: random.Random) -> list[tuple]:
    series = [(1, BREAD), (2, BREAD), (3, WIDE), (77, BREAD)]
    rows = [
        (
            store,
            family,
            date(LAST_DAY_INDEX + offset),
            model,
            round(rng.uniform(0, 900), 2),
        )
        for (store, family), offset, model in itertools.product(
            series, range(-18, 10), ("buyer", "Buyer")
        )
        if offset == 9 or rng.random() < 0.8
    ]
    rows += [(*row[:4], rng.choice(EDGE_CASE_SALES)) for row in rng.sample(rows, 30)]
    rows += [
        (1, BREAD, date(0), "absent", 1.0),
        (1, BREAD, date(1), "also absent", 1.0),
    ]
    rows += [
        (1, BREAD, date(LAST_DAY_INDEX), None, 1.0),
        (None, BREAD, date(LAST_DAY_INDEX), "keyless", 1.0),
    ]
    return _add_ids_and_duplicates(rows, rng)
