"""Small tables of edge cases that are rare in the sample data: hot keys, ties, duplicates, infinities, malformed text.

All of the data, including the corrupted lines, is synthetic.
"""

import random
from datetime import datetime, timedelta
from math import inf, nan


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    businesses = _make_businesses()
    return {
        "corpus_lines": _make_corpus_lines(rng),
        "documents": [
            (1, "A b\nb a\r\nc", "en"),
            (2, None, "en"),
            (3, "a b a", None),
            (4, "a b a", None),
            (5, "", "fr"),
        ],
        "interview_survey": _make_interviews(rng),
        "phone_survey": _make_phone_rows(rng),
        "survey_lines": _make_survey_lines(),
        "participants": _make_participants(rng),
        "sensor_readings": _make_readings(rng),
        "books": _make_books(rng),
        "businesses": businesses,
        "ratings": _make_ratings(rng, range(-7, 60), range(0, 26)),
        "new_user_ratings": _make_ratings(rng, range(-2, 9), range(0, 28)),
        "matrix_lines": _make_matrix_lines(len(businesses)),
        "rating_changes": _make_rating_changes(rng),
    }


def _make_corpus_lines(rng):
    lines = [
        "",
        " ",
        "a  b ",
        "It's Café x9y",
        "tab\there nbsp",
        "İstanbul Kelvin",
        "back\\slash 'quote'",
    ]
    lines += [" ".join(["a"] * n) for n in (1, 99, 100, 101, 201)]
    lines += ["k l m n o p q r s t u v w", "loop back again loop"]
    lines += [
        " ".join(
            rng.choices(["the", "The", "cat", "sat", "on", "mat."], k=rng.randrange(9))
        )
        for _ in range(40)
    ]
    return [
        (i - 9, "hot.txt" if i % 3 else "other.txt", line)
        for i, line in enumerate(lines)
    ] + [(99, "bare", "12 !")]


def _make_interviews(rng):
    edge_values = [
        None,
        "",
        " ",
        "NA",
        ".",
        "1d",
        "1e0",
        "85+",
        "1\n",
        "-0.5",
        "99999999999999999999",
    ]
    field_values = [
        ["1", "2", " 01", "1.0", "1.5", "+2", "2."],
        ["1", "1", "1", "2", "3", "6", "12", "16", "17", "9", "1.9"],
        ["12", "12", "12", "12.7", "0", "-3"],
        ["17", "18", "24.9", "25", "79", "80", "99.5", "100"],
        ["1", "2", "1.0", " 1 ", "1.5", "9"],
    ]
    return [
        (
            i,
            i % 3 // 2,
            *(
                rng.choice(edge_values if rng.random() < 0.15 else values)
                for values in field_values
            ),
        )
        for i in range(150)
    ]


def _make_phone_rows(rng):
    sexes = [1.0, 1.0, 2.0, 1.5, None, nan]
    weights = [10.5, 3.0, 700.25, 0.0, -4.0, None, inf, nan]
    ages = [1.0, 1.0, 2.0, 12.0, 13.0, 14.0, inf]
    races = [1.0, 1.0, 3.0, 5.0, 6.0, None]
    return [
        (i, i % 4 // 2 + i // 140, *map(rng.choice, (sexes, weights, ages, races)))
        for i in range(150)
    ]


def _make_survey_lines():
    record = '"SEX":1,"_LLCPWT":2.5e1,"_AGEG5YR":1.0,"_IMPRACE":1'
    files = {
        ("a", "CSV"): [
            "SEX,MRACBPI2,HISPAN_I,AGE_P,DIBEV1",
            "1,1,12,20,1",
            "",
            "  ",
            "\t",
            "1,1",
            "1,1,12,20,2,x",
            ",,,,",
        ],
        ("b", "csv"): [
            'note,"Age_P",sex,SEX, dibev1',
            '"a, ""b""", 20 ,"",2,1',
            '"""",",","1","",',
            "junk",
        ],
        ("c", "Csv"): ["", "1,1,12,20,1", "one"],
        ("d", "json"): [
            f"{{{record}}}",
            f"  {{{record}}},  ",
            f"{{{record}",
            f"{{{record}}} x",
            f"{{{record}}},,",
            "{}",
        ],
        ("e", "JSON"): [
            '{"sex":1,"_LLCPWT":"2","_AGEG5YR":[1],"_IMPRACE":-0.5}',
            '{"x":{"SEX":2},"SEX":null}',
            "7",
            " ",
        ],
        ("f", "json"): [
            f"[{{{record}}}]",
            "{'SEX':1}",
            "{}{}",
            "{},{}",
            '{"SEX":{"a":1},"_LLCPWT":true,"_IMPRACE":2}',
        ],
        ("g", " csv"): ["SEX", "1"],
        ("h", None): ["SEX", "1"],
    }
    rows = [
        (name, line_no, fmt, line)
        for (name, fmt), lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return rows + rows[::4] + [("headless", 2, "csv", "1,1,12,20,1")]


def _make_participants(rng):
    def maybe_corrupt(hours):
        return (
            rng.choice([-1.0, -1.0, None, nan, inf, 0.0, -2.0, 19.5])
            if rng.random() < 0.3
            else hours
        )

    def make_participant(i):
        durations = maybe_corrupt(round(rng.lognormvariate(1, 0.4), 2)), maybe_corrupt(
            rng.randrange(12) / 2
        )
        return (
            i,
            f"s{i}",
            rng.choice([20, 20, 20, 31, 45, None]),
            rng.choice(["a", "a", "B", "é", None]),
            *durations,
        )

    zero_variance_rows = [
        (200 + i, f"c{i}", 60, f"flat{i // 3}", 0.1 + i // 3, 2.0) for i in range(6)
    ]
    return (
        [make_participant(i) for i in range(90)]
        + zero_variance_rows
        + [(300, "alone", 99, "rare", -1.0, 3.0)]
    )


def _make_readings(rng):
    # The time series span the spring daylight saving transition in New York.
    start, rows = datetime(2024, 3, 10, 0, 30), []
    for subject, n_readings, location_prob in [
        ("s1", 160, 0.5),
        ("s2", 40, 0.7),
        ("s3", 12, 0),
        ("stranger", 1, 1),
        ("s4", 25, 1),
    ]:
        ts, in_gap = start, True
        for _ in range(n_readings):
            ts += timedelta(
                seconds=rng.choice([0, 0, 60, 60, 61.5, 600, 600.000001, 4000])
            )
            in_gap = (
                rng.random() >= location_prob
                if rng.random() < 0.15 or location_prob in (0, 1)
                else in_gap
            )
            latitude = (
                rng.choice([None, nan, -inf])
                if in_gap
                else rng.choice([0.0, *[round(rng.gauss(40, 1), 1)] * 9])
            )
            battery = rng.choice(
                [0.05, 0.1, 0.19, 0.2, 0.7, 1.0, 1.3, -0.1, None, nan, -inf]
            )
            delay = timedelta(seconds=rng.choice([-0.5, 0, 30, 3600, 3600.25, 90000]))
            rows.append(
                (
                    subject,
                    ts,
                    battery,
                    latitude,
                    rng.choice([None, rng.uniform(-9, 9)]),
                    ts + delay,
                )
            )
    rng.shuffle(rows)
    rows = [(i, *row) for i, row in enumerate(rows)]
    return rows + rows[::9] + rows[:1] * 60


def _make_books(rng):
    edge_values = [
        None,
        "",
        "N/A",
        "NaN",
        "$12.50",
        "12d",
        "1e999",
        "0x1p3",
        " 1,2,0 ",
        "4e1",
        "-3",
        ".5",
    ]
    texts = [
        None,
        "",
        " padded ",
        'say "hi", twice',
        "line\nbreak",
        "carriage\rreturn",
        "both\r\nends",
        "back\\",
        "#é",
    ]

    def make_book(i):
        scale = rng.choice([1, 1, 1, 1, 4])
        numbers = (
            round(rng.gauss(4, 0.3), 1),
            int(rng.expovariate(0.02)),
            int(rng.gauss(300, 60) * scale),
            rng.gauss(40, 8) * scale,
        )
        numbers = (4.0, 10, 300, 40.0) if i % 3 == 0 else numbers
        rating, reviews, pages, price = (
            rng.choice(edge_values) if rng.random() < 0.03 else f"{n:,}"
            for n in numbers
        )
        book_type = rng.choice(
            ["Paperback", "Paperback", "Paperback", "paperback", "Hard ", None]
        )
        return (
            3 * i - 20,
            rng.choice(texts),
            rng.choice(texts),
            rating,
            reviews,
            pages,
            book_type,
            price,
        )

    return rng.sample([make_book(i) for i in range(180)], 180)


def _make_businesses():
    names = [
        "Same",
        "Same",
        "",
        " ",
        'The "Best", Inc.',
        "# hash",
        "Café: 1 ",
        "two\nlines",
        "back\\slash",
    ]
    return [(i, names[i % len(names)], i % 3 == 0) for i in [*range(24), 30]]


def _make_ratings(rng, users, items):
    values = [1.0] * 8 + [2.0, 0.5, -1.0, 0.0, None, nan, inf]
    ratings = [
        (u, i, rng.choice(values))
        for u in users
        for i in items
        if rng.random() < (0.9 if 1 in (u, i) else 0.25)
    ]
    only_zeros = (70, 1, 0.0)
    only_candidates = (71, 3, 1.0)
    sole_rater = (2**40, 29, 3.0)
    return [*ratings, only_zeros, only_candidates, sole_rater]


def _make_rating_changes(rng):
    def make_change(change_id):
        ts = datetime(2024, 5, 1) + timedelta(hours=rng.randrange(6))
        user, business = (
            (1, 3)
            if change_id % 3 == 0
            else (rng.randrange(-7, 80, 5), rng.choice([None, 0, 1, 2, 3, 29, 500]))
        )
        return (
            change_id,
            user,
            business,
            rng.choice([1.0, 1.0, 0.1, -1.0, 0.0, None, nan]),
            ts,
            ts + timedelta(days=rng.random()),
        )

    rows = [make_change(i) for i in range(150)] + [
        (150, 2**40, 29, None, datetime(2024, 6, 1), datetime(2024, 6, 1))
    ]
    return rows + rows[::7]


def _make_matrix_lines(n_columns):
    prefixes = [
        ["1"],
        ["0"],
        ["", " 2 ", "-1.5", "+.5", "1.", "0.0", "-0", "00", "10", " "],
        ["?"],
        ["1e0"],
        ["0", "1 1"],
    ]
    lines = [",".join(cells + ["0"] * (n_columns - len(cells))) for cells in prefixes]
    lines += [
        "",
        " ",
        "1,1",
        lines[0] + ",1",
        lines[0],
        lines[0][::-1],
        "," * (n_columns - 1),
    ]
    return [
        (name, 2 * i, line)
        for name in ("b", "é", "B", "a10", "a9")
        for i, line in enumerate(lines, 1)
    ]
