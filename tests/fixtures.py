"""Write small hand-made tables as Parquet files laid out like the real ones."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import types as T

from utility_ledger.sources import schemas

ARROW = {
    T.LongType(): pa.int64(),
    T.IntegerType(): pa.int32(),
    T.StringType(): pa.string(),
    T.DateType(): pa.date32(),
    T.TimestampType(): pa.timestamp("us", tz="UTC"),
    T.BooleanType(): pa.bool_(),
    T.DecimalType(10, 2): pa.decimal128(10, 2),
}


def arrow_schema(name: str) -> pa.Schema:
    return pa.schema([pa.field(f.name, ARROW[f.dataType]) for f in schemas.SCHEMAS[name].fields])


def write_tables(folder: str, **tables: list[tuple]) -> str:
    """Write each table (a list of row tuples in declared column order) to ``<folder>/<name>.parquet``."""
    os.makedirs(folder, exist_ok=True)
    for name in schemas.SCHEMAS:
        rows = tables.get(name, [])
        schema = arrow_schema(name)
        columns = list(zip(*rows)) if rows else [[] for _ in schema]
        table = pa.table({f.name: pa.array(list(col), type=f.type) for f, col in zip(schema, columns)})
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def body(queue: str | None, apartment: str | None, **fields) -> str:
    request = {} if queue is None else {"queue_name": queue}
    request.update(fields)
    doc = {"request_body": request}
    if apartment is not None:
        doc["path_params"] = {"apartment_id": apartment}
    return json.dumps(doc)


# The three-apartment seed: users 1-3 each own the apartment with the same id,
# three open-ended tariffs, and fifteen bills of apartment 1 (units, pay day).
SEED_PRICES = {1: Decimal("4.20"), 2: Decimal("0.85"), 3: Decimal("2.15")}
SEED_BILLS = {
    1: (1, "2023-01-01", 18, "2023-01-22"), 2: (2, "2023-01-01", 112, "2023-01-23"),
    3: (3, "2023-01-01", 9, "2023-01-23"), 4: (1, "2023-02-01", 21, "2023-02-18"),
    5: (2, "2023-02-01", 97, "2023-01-23"), 6: (3, "2023-02-01", 14, "2023-03-18"),
    7: (1, "2023-03-01", 26, "2023-01-22"), 8: (2, "2023-03-01", 130, "2023-04-01"),
    9: (3, "2023-03-01", 11, "2023-03-18"), 10: (1, "2023-04-01", 33, None),
    11: (2, "2023-04-01", 84, None), 12: (3, "2023-04-01", 17, None),
    13: (1, "2023-05-01", 29, None), 14: (2, "2023-05-01", 141, None), 15: (3, "2023-05-01", 8, None),
}


def seed_tables(**overrides: list[tuple]) -> dict[str, list[tuple]]:
    tables = {
        "users": [(i, f"First_{i}", f"Last_{i}", f"+10000000000{i}") for i in (1, 2, 3)],
        "apartments": [(i, "Country", "City", f"Street {i}", str(i), str(i)) for i in (1, 2, 3)],
        "ownerships": [(99 + i, i, i) for i in (1, 2, 3)],
        "utilities": [(i, f"Util_{i}", f"Company_{i}", d("2023-01-01"), None, SEED_PRICES[i]) for i in (1, 2, 3)],
        "bills": [
            (bid, util, 1, d(period), Decimal(units), d(paid) if paid else None)
            for bid, (util, period, units, paid) in SEED_BILLS.items()
        ],
    }
    tables.update(overrides)
    return tables
