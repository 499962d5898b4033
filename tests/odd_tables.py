"""Small synthetic versions of every input table, deliberately filled with edge-case values."""

import datetime
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from scrubwell.schema import (
    CORRECTION_SCHEMA,
    DELIVERY_SCHEMA,
    RAW_REPORT_SCHEMA,
    REPORT_COLUMNS,
)
from tests.support import Report

LONG_NAME = "Long " + "note and more " * 50

EDGE_CASE_VALUES = Report(
    company=[
        None,
        "",
        " ",
        "  ",
        "Acme",
        "ACME",
        "Ácme",
        "Ácme",
        " Acme",
        "Acme ",
        "\tAcme",
    ]
    + [
        "Acne",
        "Acnes",
        "a",
        "b",
        "ab",
        "N",
        "X",
        "aXb",
        "Ostrévane Foods",
        "ostrevane  foods",
    ]
    + [
        "Crýpto One",
        " Crypto",
        "Дом",
        "дом",
        'Say "hi", Ltd.',
        "🙂 Inc",
        "🙃 Inc",
        "#1 (a note)",
    ]
    + ["back\\slash", "NULL", "Lone", "Heir", "Ring A", LONG_NAME, LONG_NAME + "s"],
    location=[
        None,
        "",
        "Oslo",
        "OSLO",
        "Oslo ",
        "remote (all)",
        "100% remote",
        "Rome, Lima",
    ],
    industry=[
        None,
        None,
        "",
        "",
        " ",
        "Retail",
        "retail",
        "Cafés",
        "Cafes",
        "n/a",
        "Web-Shops",
    ]
    + [
        "Crypto Currency",
        "CRYPTOCURRENCY",
        "Crypto Currency ",
        "Cryptography",
        "web shops",
    ],
    total_laid_off=[None, None, 0, -1, 7, 100, 2147483647, -2147483648],
    percentage_laid_off=[
        None,
        None,
        "",
        " ",
        "0",
        "0.1",
        "0.10",
        ".1",
        "10%",
        "1",
        "1.",
        "100%",
    ]
    + ["101%", "10", "0,1", "-0.1", ".", "%", "1e-1", " 0.1 ", "0.1\t", "٠.١"],
    date=[
        None,
        "",
        "NULL",
        "3/7/2022",
        "03/07/2022",
        " 3/7/2022 ",
        "3/9/2022",
        "3/12/2022",
    ]
    + [
        "3/16/2022",
        "2/29/2020",
        "2/29/2021",
        "13/1/2022",
        "2022-03-07",
        "2022-3-7",
        "7/3/22",
    ]
    + ["1/1/70", "29/2/00", "3/7/2022 (est.)", "\t3/7/2022"]
    + ["1/1/0000", "10/10/1582", "12/31/9999"],
    stage=[None, "", "Seed", "seed", "Round-A", "Round A", "Not Stated"],
    country=[
        None,
        "",
        "...",
        "Peru",
        "Perú.",
        "Peru. ",
        "U.K.",
        "United Veldmark..",
        "Zed-Land",
    ],
    funds_raised_millions=[None, 0, 50, 2147483647],
)

EDGE_CASE_CSV_LINES = [
    "",
    "   ",
    "\t",
    "42 rows",
    ",".join(REPORT_COLUMNS),
    ",,,,,,,,",
    '"","","",NULL,"NULL",null,"""", x ,"7"',
    'a,b,c,"",e,f,g,h,1',
    'a,b,c,"1,200",e,f,g,h,1',
    "a,b,c,+007,e,f,g,h,-2147483648",
    "a,b,c,1,e,f,g,h,4300000000",
    "a,b,c, 1,e,f,g,h,12.5",
    "a,b,c,1,e,f,g,h,1,",
    'a,b,c,1,e,f,g,h,"1',
    "#a, b ,c\\,1,e\rf,\\N,g,h,1",
]


def generate_edge_case_reports(count, seed=0):
    """Generate random reports, many of them duplicates or near-duplicates of earlier ones."""
    rng = random.Random(seed)
    rows = [Report(*[None] * 9), Report(company="Orphan", industry=None)]
    while len(rows) < count:
        random_report = Report(*[rng.choice(values) for values in EDGE_CASE_VALUES])
        changed_columns = rng.sample(REPORT_COLUMNS, rng.choice([0, 1, 1, 2, 9, 9]))
        row = rng.choice(rows[-40:])._replace(
            **{n: getattr(random_report, n) for n in changed_columns}
        )
        if row.company in ("Orphan", "Lone", "Heir", " Acme"):
            row = row._replace(industry=None)
        if rng.random() < 0.1:
            row = Report(
                *[value.upper() if isinstance(value, str) else value for value in row]
            )
        rows.append(row)
    return rows


def csv_line(report):
    def format_field(value):
        if isinstance(value, str) and (value == "" or set(value) & set(',"')):
            return '"' + value.replace('"', '""') + '"'
        return "" if value is None else str(value)

    return ",".join(map(format_field, report))


def write_edge_case_tables(output_dir, empty=False):
    rng = random.Random(1)
    existing, incoming = generate_edge_case_reports(600), generate_edge_case_reports(
        250, seed=2
    )

    def random_timestamp():
        start = datetime.datetime(2024, 1, 1, tzinfo=datetime.UTC)
        return start + datetime.timedelta(hours=rng.choice([-1, 0, 11, 23, 24, 500]))

    def random_date():
        return rng.choice([None, datetime.date(2021, 1, 1), datetime.date(2022, 1, 1)])

    incoming += (
        rng.sample(existing, 50) + [Report(industry="Brand New", stage="Série Z")] * 2
    )
    incoming += [
        Report(company=name) for name in ("Ostrevane Food", " ÁCNESS", LONG_NAME + "x")
    ]
    names = [
        name
        for name in EDGE_CASE_VALUES.company
        if name not in ("Lone", "Heir", "Ring A")
    ]
    aliases = [(rng.choice(names), rng.choice(names)) for _ in range(20)]
    aliases += [
        ("Ring A", "Ring B"),
        ("ring b", "Ring A"),
        ("Tail", "Ring A"),
        ("Self", "SELF"),
    ]
    aliases += [
        ("Heir", "n0"),
        *[(f"n{i}", f"n{i + 1}") for i in range(9)],
        ("n9", "Acme"),
    ]
    lines = EDGE_CASE_CSV_LINES + [csv_line(row) for row in existing[:200]]
    report_type = pa.struct(to_arrow_schema(RAW_REPORT_SCHEMA))
    tables = {
        "layoffs": (to_arrow_schema(RAW_REPORT_SCHEMA), existing),
        "layoff_retractions": (
            to_arrow_schema(RAW_REPORT_SCHEMA),
            existing[::3] + incoming[:20] * 2,
        ),
        "layoff_deliveries": (
            to_arrow_schema(DELIVERY_SCHEMA),
            [
                (rng.randrange(-3, 120), rng.choice([None, random_timestamp()]), *r)
                for r in incoming
            ],
        ),
        "layoff_corrections": (
            to_arrow_schema(CORRECTION_SCHEMA),
            [
                (
                    i,
                    random_timestamp(),
                    r.company,
                    r.location,
                    r.date,
                    rng.choice([None, 5]),
                    "0.5",
                )
                for i, r in enumerate(rng.choices(existing + incoming, k=200))
            ]
            * 2,
        ),
        "layoff_file_lines": (
            {"file_id": pa.int64(), "line_no": pa.int64(), "line_text": pa.string()},
            [
                (file_id, 1, text)
                for file_id, text in enumerate(["", csv_line(Report()), "a,b", "only"])
            ]
            + [(i % 3, i + 2, text) for i, text in enumerate(lines)]
            + [(9, 5, csv_line(Report()))],
        ),
        "company_aliases": (
            {
                "former_name": pa.string(),
                "new_name": pa.string(),
                "noted_on": pa.date32(),
            },
            [(*alias, random_date()) for alias in aliases + aliases[:5]],
        ),
        "suspect_reviews": (
            {
                "review_id": pa.int64(),
                "first_report": report_type,
                "second_report": report_type,
                "is_duplicate": pa.bool_(),
            },
            [
                (n, existing[n], existing[n + 1], rng.choice([None, True, False]))
                for n in range(60)
            ]
            + [(60, None, None, True), (61, existing[5], None, None)],
        ),
        "label_rules": (
            {"rule_id": pa.int64()}
            | dict.fromkeys(
                ["column_name", "match_kind", "spelling", "new_label"], pa.string()
            ),
            [
                (7, "industry", "prefix", "crypto", "Crypto"),
                (2, "industry", "equals", "CRYPTOGRAPHY", "Protection"),
                (3, "industry", "equals", "n/a", None),
                (4, "industry", "equals", "web-shops", "Web Shops"),
                (5, "industry", "equals", "Web Shops", "Shops"),
                (6, "location", "prefix", "100%", "Remote"),
                (8, "country", "prefix", "", "Anywhere"),
                (1, "country", "equals", "peru.", "Peru"),
                (9, "company", "equals", "ácme", "Acme Corp"),
                (10, "company", "prefix", "A_", "Wildcard"),
                (11, "stage", "EQUALS", "Seed", "Wrong kind"),
                (12, "stage", "equals", None, "No spelling"),
                (13, "date", "equals", "NULL", None),
                (14, None, None, "Seed", "No column"),
            ],
        ),
    }
    for name, (columns, rows) in tables.items():
        schema = pa.schema(columns)
        records = [] if empty else [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
