"""Small test datasets and helpers. All rows are synthetic, and malformed data is intentional."""

import os
import random
import uuid
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from aislewise.functions.times import DAY_MS, YEAR_10000_MS
from aislewise.plans.shop import TABLE_SCHEMAS
from aislewise.recommender.model import AlsParams, FactorModel

MONDAY_MS = 1_704_067_200_000
EVENT_HEADER = "timestamp,visitorid,event,itemid,transactionid"
PROPERTY_HEADER = "timestamp,itemid,property,value"
CATEGORY_HEADER = "categoryid,parentid"
RATINGS_SCHEMA = "visitorid long, itemid long, rating double"


def day_ms(day_offset: float) -> int:
    """Return the epoch milliseconds for ``day_offset`` days after Monday 2024-01-01."""
    return MONDAY_MS + int(day_offset * DAY_MS)


def make_arrow_table(table_name: str, rows) -> pa.Table:
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, table_name: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_shop_tables(folder: Path, **tables) -> str:
    """Write every shop table to ``folder`` as Parquet; omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def backdate_file(path: Path | str, days: int) -> None:
    """Move a file's modification time back by ``days`` to simulate a timestamp-preserving copy."""
    mtime = os.stat(path).st_mtime - days * DAY_MS / 1000
    os.utime(path, (mtime, mtime))


def add_stream_file(folder: Path, table_name: str, rows, days_old: int = 0) -> str:
    """Write a new Parquet file to a streaming source directory."""
    folder.mkdir(exist_ok=True)
    path = folder / f"{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(table_name, rows), path)
    backdate_file(path, days_old)
    return str(folder)


def write_lines(path: Path, *lines: str) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def make_model(
    spark: SparkSession, visitor_factors: dict, item_factors: dict
) -> FactorModel:
    def to_df(table_name: str, vectors: dict) -> DataFrame:
        return make_df(
            spark, table_name, [(key, list(vector)) for key, vector in vectors.items()]
        )

    params = AlsParams(rank=len(next(iter(item_factors.values()))))
    return FactorModel(
        to_df("visitor_factors", visitor_factors),
        to_df("item_factors", item_factors),
        params,
    )


def random_vectors(
    count: int, rank: int, seed: int, num_clusters: int = 8
) -> dict[int, np.ndarray]:
    """Return clustered vectors of varying norm by sparse ID, including zeros and duplicates."""
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(0).normal(size=(num_clusters, rank))
    vectors = centroids[rng.integers(num_clusters, size=count)] + 0.3 * rng.normal(
        size=(count, rank)
    )
    vectors *= rng.lognormal(0, 0.3, size=(count, 1))
    vectors[1::7] = vectors[1]
    vectors[::23] = 0
    ids = (rng.permutation(count) - count // 2) * 3_000_000_019
    return dict(zip(ids.tolist(), vectors.astype(np.float32).astype(np.float64)))


def make_clustered_events(
    num_visitors: int = 120, num_items: int = 40, items_per_visitor: int = 14
) -> list[tuple]:
    """Generate transactions whose visitor and item IDs share parity; visitor IDs need 64 bits."""
    rng = random.Random(5)
    return [
        (day_ms(rng.randrange(20)), 6_000_000_000 + visitor, "transaction", item, None)
        for visitor in range(num_visitors)
        for item in rng.sample(range(visitor % 2, num_items, 2), items_per_visitor)
    ]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Build small shop tables with nulls, duplicates, ties, boundary values and malformed text."""
    rng = random.Random(seed)
    boundary_timestamps = [
        None,
        -1,
        0,
        YEAR_10000_MS - 1,
        YEAR_10000_MS,
        -(2**63),
        2**63 - 1,
    ]
    timestamps = [
        day_ms(n) + offset for n in (0, 3, 7, 97, 98, 120) for offset in (0, 1, 999)
    ]
    visitor_ids = [None, -5, 2**31, 2**63 - 1, *range(1, 20), *[7] * 12]
    item_ids = [None, -(2**31) - 1, 6_000_000_000, *range(1, 16), *[3] * 9]
    event_types = (
        ["view"] * 4 + ["addtocart"] + ["transaction"] * 3 + ["View", "view ", "", None]
    )
    texts = [
        None,
        "",
        "red",
        "Red",
        "ré",
        "re\N{COMBINING ACUTE ACCENT}",
        "\N{GRINNING FACE}",
    ]
    texts += ["\N{FULLWIDTH DIGIT ONE}", 'a,"b"', " x\\"]
    category_ids = [
        "1",
        "2",
        "3",
        "003",
        "4",
        "5",
        "6",
        "8",
        "9",
        "40",
        "99",
        " 3",
        "3\n",
        "-1",
    ]
    property_values = {
        "categoryid": [*category_ids, "x", None, "9" * 19],
        "available": ["0", "1", "1", "1 ", "yes", None],
        **dict.fromkeys(["400", "", "CategoryID", None], texts),
    }

    def make_timestamp():
        return rng.choice(boundary_timestamps if rng.random() < 0.12 else timestamps)

    def make_event():
        transaction_id = rng.choice([None, 900])
        return (
            make_timestamp(),
            rng.choice(visitor_ids),
            rng.choice(event_types),
            rng.choice([*item_ids, 77]),
            transaction_id,
        )

    def make_snapshot():
        name = rng.choice([*property_values, "categoryid", "available"])
        return (
            make_timestamp(),
            rng.choice([*item_ids, 88]),
            name,
            rng.choice(property_values[name]),
        )

    def make_edge():
        return rng.choice([None, *range(1, 14)]), rng.choice(
            [None, None, 99, *range(1, 14)]
        )

    tree = [
        (1, None),
        (2, 1),
        (2, 1),
        (3, 2),
        (3, 4),
        (4, None),
        (5, 4),
        (5, None),
        (None, 1),
    ]
    tree += [(None, None), (6, 7), (7, 6), (8, 99), (9, 9), (10, 6), (11, 8), (20, 4)]
    tree += [(n + 1, n) for n in range(20, 40)]

    def make_csv_export(header, make_record, count):
        files = [
            [
                header,
                *(_make_csv_line(rng, make_record(), header) for _ in range(count)),
            ]
            for _ in range(2)
        ]
        return [
            (file_no, line_no, line)
            for file_no, lines in enumerate(files)
            for line_no, line in enumerate(lines, 1)
        ]

    record_factories = {
        "events": make_event,
        "items": make_snapshot,
        "categories": make_edge,
        "Events": make_event,
    }
    messages = [
        (
            topic,
            n % 2,
            n // 2 * 5 - 9,
            rng.choice([-1, *timestamps]),
            _make_csv_line(rng, make_record(), None),
        )
        for topic, make_record in record_factories.items()
        for n in range(20 if topic == "categories" else 70)
    ]

    def make_factors(ids):
        vectors = [[rng.randrange(-2, 3) / 4 for _ in range(20)] for _ in ids]
        vectors[1], vectors[4] = [0.0] * 20, vectors[3]
        invalid_suffixes = ([], [1.0, 1.0], [None], [float("nan")], [float("-inf")])
        vectors[-5:] = [[1.0] * 19 + suffix for suffix in invalid_suffixes]
        return list(zip(ids, vectors))

    events = [make_event() for _ in range(500)]
    snapshots = [make_snapshot() for _ in range(400)]
    return {
        "shop_events": [*events, *events[:40], (day_ms(1), 55, "transaction", 1, None)],
        "item_properties": snapshots + snapshots[:40],
        "category_tree": tree,
        "event_csv_lines": make_csv_export(EVENT_HEADER, make_event, 90),
        "property_csv_lines": make_csv_export(PROPERTY_HEADER, make_snapshot, 70),
        "category_csv_lines": make_csv_export(CATEGORY_HEADER, make_edge, 12),
        "topic_messages": messages + rng.choices(messages, k=40),
        "visitor_factors": make_factors([-5, 2**31, 500, *range(1, 17)]),
        "item_factors": make_factors(
            [6_000_000_000, 600, 601, *range(17, 23), *range(1, 14)]
        ),
    }


def _make_csv_line(
    rng: random.Random, record: tuple, replacement_line: str | None
) -> str | None:
    """Format a record as a CSV line, randomly corrupting it or returning ``replacement_line``."""

    def format_field(value) -> str:
        text = rng.choice(["", "NA"]) if value is None else str(value)
        needs_quotes = any(char in text for char in ',"\n') or rng.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    line = ",".join(map(format_field, record))
    corrupt_lines = [
        "",
        " ",
        replacement_line,
        f"{line},x",
        f'"{line}',
        f'{line}"',
        f" {line}",
        f"+{line}",
    ]
    corrupt_lines += [
        line[:4],
        line.replace(",", ";"),
        line.replace("1", "\N{FULLWIDTH DIGIT ONE}"),
    ]
    return rng.choice(corrupt_lines) if rng.random() < 0.25 else line
