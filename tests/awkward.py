"""Small random extracts covering the edge cases that the schemas allow.

All names, numbers and corrupted strings are synthetic. Values are drawn from small pools to produce duplicate ids,
adjacent dates and tied arrival times. The data is skewed: one car, one client and one city each account for about a
third of the rows.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from apolaris.sources.extracts import EXTRACTS

TEXTS = [
    None,
    "",
    "  ",
    "na",
    "NULL",
    "São Paulo",
    " são paulo\t",
    "SAO PAULO",
    "SÃ£o Paulo",
    "Sao Paolo",
    "Recife",
    "\xa0recife\x85",
    "Recif",
    "Reciife",
    "Straße",
    'a;"b"',
    "two\r\nlines",
    "back\\slash\\",
    "#1",
    "Ã©",
    "Ã",
    "東京",
    "😀 x",
]
NAMES = [
    None,
    "",
    " ",
    "João D'Ávila",
    "JOAO DAVILA",
    "d´Arc",
    "Æsa Þór",
    "Mª\xa0Conceição",
    "' sem nome '",
    "Weiß",
    "ÿ",
]
CPFS = [
    None,
    "",
    "isento",
    "00000000000",
    "529.982.247-25",
    "52998224725",
    "52998224726",
    "52998224736",
    "1234567890",
    " 01234567890 ",
    "123456789012",
]
EDGE_CASE_DATES = [
    None,
    "",
    "31/02/2020",
    "01/02/20",
    " 1/2/2020",
    "1/2/2020\n",
    "2019-08-14",
    "01/01/0000",
    "29/02/1900",
    "31/12/1999",
    "1/1/2000",
    "29/02/2020",
    "31/12/2020",
    "30/06/2021",
    "1/7/2021",
    "31/12/2030",
    "01/01/2031",
    "31/12/9999",
]
ARRIVAL_TIMES = [
    datetime(2019, 5, 1),
    datetime(2020, 3, 1, 23, 59, 59),
    datetime(2020, 12, 31, 23, 59, 59),
    datetime(2021, 1, 1),
    datetime(2021, 3, 14, 2, 30),
    datetime(2021, 6, 1),
    datetime(2021, 6, 30, 11),
    datetime(2021, 7, 1),
]
EDGE_CASE_FIELDS = [
    "",
    "NA",
    '"NULL"',
    '""',
    "x",
    " 7",
    "+7",
    "-7",
    "007",
    "1.0",
    "9223372036854775808",
    '"a;""b"""',
    "São",
]
EDGE_CASE_LINES = [
    b"",
    b" \t",
    b";",
    b'"open;1',
    b'a"b;1',
    b'"a"b;1',
    b"1;2;3;4;5;6;7;8;9",
    b"1",
    "1;São".encode(),
    b"2;a\rb",
]


def generate_edge_case_extracts(seed: int) -> dict[str, list[tuple]]:
    """Generate input rows for ``write_extracts``."""
    rng = random.Random(seed)

    def make_key(pool_size: int) -> int | None:
        return rng.choices(
            [1, None, 2**40, -3, rng.randrange(pool_size)], [30, 5, 2, 2, 61]
        )[0]

    def make_date() -> date:
        return date(2019, 1, 1) + timedelta(
            days=15 * rng.randrange(64) + rng.choice([0, 0, 0, 1, 7, 8])
        )

    def make_raw_date(value: date) -> str | None:
        return (
            rng.choice(EDGE_CASE_DATES)
            if rng.random() < 0.15
            else f"{value.day}/{value.month:02d}/{value.year}"
        )

    def make_arrival_time() -> datetime:
        return (
            rng.choice(ARRIVAL_TIMES)
            if rng.random() < 0.6
            else datetime.combine(make_date(), datetime.min.time())
        )

    def make_text() -> str | None:
        return rng.choice(TEXTS) if rng.random() < 0.67 else "São Paulo"

    def make_policy() -> tuple:
        start = make_date()
        end = start + timedelta(days=rng.choice([-15, 0, 1, 15, 30, 90, 180, 360, 720]))
        return (
            make_key(150),
            make_raw_date(start),
            make_raw_date(end),
            make_key(40),
            make_key(60),
            make_arrival_time(),
        )

    def make_car() -> tuple:
        serials = rng.randrange(90), rng.randrange(90)
        chassis = rng.choice(
            [
                None,
                "N/D",
                f"9bw-zzz377vt{serials[0]:06d}",
                f"9BWZZZ377VT{serials[1]:06d}",
            ]
        )
        plate = rng.choice([make_text(), f"abc-{rng.randrange(200):04d}", "SEM PLACA"])
        use_defaults = rng.random() < 0.4
        details = (
            ("Fiat", "Uno", chassis, None, "azul")
            if use_defaults
            else (make_text(), make_text(), chassis, plate, make_text())
        )
        return make_key(50), *details, make_arrival_time()

    def make_claim() -> tuple:
        claim_date = (
            rng.choice(["1/1/0001", "10/10/1582"])
            if rng.random() < 0.01
            else make_raw_date(make_date())
        )
        return make_key(400), claim_date, make_text(), make_key(70), make_arrival_time()

    def generate_with_duplicates(make_row, count: int) -> list[tuple]:
        rows = [make_row() for _ in range(count)]
        return rows + rng.choices(rows, k=count // 8)

    def add_line_numbers(rows: list[tuple]) -> list[tuple]:
        return [
            (line_no, *row)
            for line_no, row in zip(
                rng.sample(range(1, 3 * len(rows)), len(rows)), rows
            )
        ]

    return {
        "cars": add_line_numbers(generate_with_duplicates(make_car, 120)),
        "clients": generate_with_duplicates(
            lambda: (
                make_key(45),
                rng.choice(NAMES),
                rng.choice(CPFS),
                make_arrival_time(),
            ),
            70,
        ),
        "policies": generate_with_duplicates(make_policy, 220),
        "claims": add_line_numbers(generate_with_duplicates(make_claim, 500)),
        "lines": _generate_csv_lines(rng),
    }


def _generate_csv_lines(rng: random.Random) -> list[tuple]:
    def make_value(header: str) -> str:
        if rng.random() < 0.15:
            return rng.choice(EDGE_CASE_FIELDS)
        if header.startswith("Data"):
            return f"{rng.randint(1, 30)}/2/2020"
        if header == "ID" or "Cod" in header:
            return str(rng.randrange(8))
        return rng.choice(["Fiat", " fiat", "Pará", " ", "na"])

    lines = [
        ("filial 1/notes.csv", b"ID"),
        ("filial 1/notes.csv", b"1"),
        ("vazia/CargasCarro.csv", b" "),
    ]
    lines += [
        ("torta/CargasCliente.csv", line) for line in (b'CodCliente;"Nome', b"1;a", b"")
    ]
    lines += [
        ("filial 1/.marcada/CargasCliente.csv", line)
        for line in (b"\xef\xbb\xbfCodCliente;Nome", b"1;a")
    ]
    for folder in ("", "filial 1/", "_norte/são+50%/"):
        for extract in EXTRACTS:
            headers = [field.header for field in extract.fields]
            if folder:
                headers = rng.sample(
                    [*headers, "Observação", headers[0]], len(headers) + 1
                )
            header = ";".join(
                f'"{name}"' if rng.random() < 0.3 else name for name in headers
            ).encode("latin-1")
            body = [
                ";".join(map(make_value, headers)).encode("latin-1") for _ in range(20)
            ] + [header, *EDGE_CASE_LINES]
            lines += [
                (f"{folder}{extract.kind}.csv", line)
                for line in (b"", header, *rng.sample(body, len(body)))
            ]
    numbered_lines = [(2 * index, *line) for index, line in enumerate(lines)]
    return rng.sample(numbered_lines, len(numbered_lines))
