"""Reading tables with their declared schemas."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.fixtures import write_tables
from utility_ledger.plans import quality
from utility_ledger.sources.tables import SchemaMismatch, read_table


def test_missing_column_fails(spark, tmp_path):
    folder = write_tables(str(tmp_path))
    pq.write_table(pa.table({"id": pa.array([1], pa.int64()), "first_name": ["A"], "last_name": ["B"]}),
                   str(tmp_path / "users.parquet"))
    with pytest.raises(SchemaMismatch, match="missing column phone_num"):
        read_table(spark, folder, "users")


def test_other_type_fails(spark, tmp_path):
    folder = write_tables(str(tmp_path))
    pq.write_table(pa.table({"id": pa.array(["1"]), "user_id": pa.array([1], pa.int64()),
                             "apart_id": pa.array([1], pa.int64())}), str(tmp_path / "ownerships.parquet"))
    with pytest.raises(SchemaMismatch, match="column id is string"):
        quality.scan_ledger(spark, folder)
