"""Petition board test datasets. All titles and malformed CSV records are synthetic."""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from textlens.sources.tables import SCHEMAS

HEADER = "article_id,start_date,category,answered,votes,title"

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

TOKENS = [
    *"학교 급식 도로 안전 개선 강화 회의 의사 법 합니다 합니다. 합니다..".split(),
    *["가" * 10, "가" * 11],
    *"The the. (the) and no no. cat cats Cat's dogs glass s's it's".split(),
    *"2019 １２ 1's 3.14 e-mail a_b ÉCOLE école 50% a.b a+b ?! ② Ⅲ null NaN".split(),
    *[
        '"quoted"',
        "a,b",
        "back\\slash",
        "𠮟𠮟",
        "🙏" * 10,
        "ｚｚ",
        "넓은\u3000칸",
        "no break",
    ],
]
CUSTOM_STOP_WORDS = ["", "합니다", "합니다", "합니다.", "no", "ÉCOLE", "학교 급식"]
SEPARATORS = [" "] * 12 + ["  ", "\t", "\n", "\r\n", "\x0b", "\f", "\r"]
BLANK_TITLES = [None, "", " ", " \t\n", "\u3000"]
CATEGORIES = [None, "", "교육", "교육 ", "교통", "안전, 환경"]
EDGE_VOTES = [None, -1, 0, 100, 101, 200_000, 200_001, 3_000_000]

MALFORMED_RECORDS = {
    '1,2023-01-01,c,0,5,"never closed': "quoting",
    '1,2023-01-01,c,0,5,"closed" early': "quoting",
    '1,2023-01-01,c,0,5,a 5" nail': "quoting",
    "1,2023-01-01,c,0,5,bare\rbreak": "quoting",
    'x,"y': "quoting",
    "": "field_count",
    "1,2023-01-01,c,0,5": "field_count",
    "1,2023-01-01,c,0,5,t,": "field_count",
    HEADER: "article_id",
    ",2023-01-01,c,0,5,t": "article_id",
    "+1,2023-01-01,c,0,5,t": "article_id",
    " 1,2023-01-01,c,0,5,t": "article_id",
    "１,2023-01-01,c,0,5,t": "article_id",
    '"1\n",2023-01-01,c,0,5,t': "article_id",
    "9223372036854775808,bad,c,bad,bad,t": "article_id",
    "1,2023-02-29,c,0,5,t": "start_date",
    "1,2023-1-01,c,0,5,t": "start_date",
    "1,0000-01-01,c,0,5,t": "start_date",
    "1,2023-01-01T10,c,2,5,t": "start_date",
    "1,2023-01-01,c,2,5,t": "answered",
    "1,2023-01-01,c,01,x,t": "answered",
    "1,2023-01-01,c,0,100.9,t": "votes",
    '1,2023-01-01,c,0,"1,204",t': "votes",
    "1,2023-01-01,c,0,-9223372036854775809,t": "votes",
}


def utc_timestamp(day: int, hour: float = 0) -> datetime:
    """Return a UTC timestamp in 2023, where day 1 is Sunday, January 1."""
    return datetime(2023, 1, 1, tzinfo=timezone.utc) + timedelta(
        days=day - 1, hours=hour
    )


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows as a Parquet file with the schema of ``table_name``."""
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_board(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to ``data_dir``. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def csv_record(fields: tuple, quoting: int = csv.QUOTE_MINIMAL) -> str:
    """Format ``fields`` as an RFC 4180 record without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def generate_skewed_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all tables, skewed so one title and one petition each cover a third of the rows."""
    rng = random.Random(seed)
    ids = [-(2**63), -5, 0, *range(3, 1500, 3), *range(2**63 - 200, 2**63)]
    petitions = [(article_id, *_random_state(rng)) for article_id in ids]
    rng.shuffle(petitions)
    return {
        "petitions": petitions,
        "petition_csv": _generate_records(rng, petitions),
        "petition_snapshots": _generate_snapshots(rng, petitions),
        "forecasts": _generate_forecasts(rng, ids),
        "stop_words": [
            *((word, "english") for word in ["the", "The", "and", "no", "it's"]),
            *((word, "custom") for word in CUSTOM_STOP_WORDS),
        ],
        "blocked_fragments": [
            (fragment,) for fragment in ["", "의", "의", "회", "%", ".b", "CAT", "\\"]
        ],
        "documents": [(doc_id, _random_title(rng, 300)) for doc_id in range(40)],
    }


def _random_title(rng: random.Random, max_tokens: int = 8) -> str | None:
    draw = rng.random()
    if draw < 0.33:
        return "학교 급식 개선 개선"
    if draw < 0.4:
        return rng.choice(BLANK_TITLES)
    tokens = rng.choices(["", *TOKENS], k=rng.randint(1, max_tokens))
    return "".join(token + rng.choice(SEPARATORS) for token in tokens[:-1]) + tokens[-1]


def _random_state(rng: random.Random) -> tuple:
    start_date = rng.choice(
        [None, date(2023, 3, 1), *(utc_timestamp(rng.randint(1, 300)).date(),) * 8]
    )
    votes = (
        rng.choice(EDGE_VOTES)
        if rng.random() < 0.3
        else int(10 ** rng.uniform(1.8, 5.3))
    )
    return (
        start_date,
        rng.choice(CATEGORIES),
        rng.choice([None, 0, 0, 1]),
        votes,
        _random_title(rng),
    )


def _generate_records(rng: random.Random, petitions: list[tuple]) -> list[tuple]:
    exported_rows = petitions + [
        (row[0], *_random_state(rng)) for row in petitions[:50]
    ]
    texts = [
        csv_record(row, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
        for row in exported_rows
    ]
    texts += 2 * list(MALFORMED_RECORDS)
    rng.shuffle(texts)
    files = {"a.csv": texts[:300], "b.csv": [], "c.csv": texts[300:]}
    records = [
        (file_name, record_number, text)
        for file_name, lines in files.items()
        for record_number, text in enumerate([HEADER, *lines])
    ]
    return [(record_id, *record) for record_id, record in enumerate(records)]


def _generate_snapshots(rng: random.Random, petitions: list[tuple]) -> list[tuple]:
    tracked_petitions = petitions[:120] + [
        (article_id, *_random_state(rng)) for article_id in range(2000, 2040)
    ]
    snapshots = []
    for snapshot_id in rng.sample(range(10_000), 600):
        article_id, *state = (
            tracked_petitions[0]
            if rng.random() < 0.33
            else rng.choice(tracked_petitions)
        )
        seen_at = utc_timestamp(
            rng.choice([1, 2, 9, 90, 91, 200]), rng.choice([0, 3.0001, 23.9999])
        )
        received_at = seen_at + timedelta(days=rng.choice([0, 0, 0, 100]))
        observed_state = state if rng.random() < 0.4 else _random_state(rng)
        snapshots.append(
            (snapshot_id, article_id, seen_at, received_at, *observed_state)
        )
    return snapshots + rng.choices(snapshots, k=60)


def _generate_forecasts(rng: random.Random, ids: list[int]) -> list[tuple]:
    scores = [
        None,
        float("nan"),
        -0.1,
        -0.0,
        0.0,
        1e-300,
        0.07,
        0.29,
        0.5,
        0.57,
        1.0,
        1.2,
    ]
    forecasts = [
        (
            forecast_id,
            rng.choice([*ids, 99_999]),
            rng.choice(["ash", "Ash", "elm"]),
            utc_timestamp(rng.randint(1, 3), rng.choice([0, 23.9])),
            rng.choice([None, -1, 0, 0, 1, 1]),
            rng.choice(scores) if rng.random() < 0.6 else rng.random(),
        )
        for forecast_id in range(2500)
    ]
    return [*forecasts, (9_999, 99_999, "idle", utc_timestamp(1), 1, 0.5)]
