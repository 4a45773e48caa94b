"""Read ledger tables that a database exported as text, keeping every line that cannot be read.

CSV files have a header. Fields are quoted with ``"`` where needed, a quote
inside is doubled, an empty field is null and ``""`` is empty text, as PostgreSQL's
COPY writes them. Quoted line breaks are allowed, so each CSV file is parsed by one
task: large tables should be exported in many files. JSON files hold one object a
line and are split like any other text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from utility_ledger.sources import schemas

BAD_LINE = "bad_line"
#: What the CSV parser returns for ``""``; no database text holds this character.
EMPTY = "\x00"
CSV = {
    "header": "true", "multiLine": "true", "escape": '"', "nullValue": "", "emptyValue": EMPTY,
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def read_text_table(spark: SparkSession, path: str, name: str, text_format: str) -> DataFrame:
    """The declared columns of table ``name`` and ``bad_line``: the text of a line that does not fit them, else null.

    ``text_format`` is ``csv`` or ``json``. A bad line has no other values.
    """
    declared = schemas.SCHEMAS[name]
    reader = spark.read.schema(T.StructType([*declared.fields, T.StructField(BAD_LINE, T.StringType())])).options(
        mode="PERMISSIVE", columnNameOfCorruptRecord=BAD_LINE, dateFormat="yyyy-MM-dd")
    rows = reader.options(**CSV).csv(path) if text_format == "csv" else reader.json(path)

    def value(field: T.StructField) -> F.Column:
        read = F.col(field.name)
        if text_format == "csv" and field.dataType == T.StringType():
            read = F.when(read == EMPTY, "").otherwise(read)
        return F.when(F.col(BAD_LINE).isNull(), read).alias(field.name)

    return rows.select(*map(value, declared.fields), BAD_LINE)
