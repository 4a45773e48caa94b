"""Declared schemas of the billing ledger, the request queue and its logs."""

from pyspark.sql import types as T

LONG = T.LongType()
STR = T.StringType()
DATE = T.DateType()
TS = T.TimestampType()
MONEY = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


USERS = _schema(("id", LONG), ("first_name", STR), ("last_name", STR), ("phone_num", STR))

APARTMENTS = _schema(
    ("id", LONG), ("country", STR), ("city", STR), ("street", STR), ("building", STR), ("apartment", STR)
)

OWNERSHIPS = _schema(("id", LONG), ("user_id", LONG), ("apart_id", LONG))

UTILITIES = _schema(
    ("id", LONG), ("util_name", STR), ("company_name", STR), ("start_date", DATE), ("end_date", DATE),
    ("price_per_unit", MONEY),
)

BILLS = _schema(
    ("id", LONG), ("util_id", LONG), ("apart_id", LONG), ("pay_period", DATE), ("value", MONEY), ("pay_date", DATE)
)

QUEUE_MESSAGES = _schema(("message_id", STR), ("kind", STR), ("ts", TS), ("body", STR))

DELIVERIES = _schema(("message_id", STR), ("attempt", T.IntegerType()), ("ok", T.BooleanType()), ("received_at", TS))

LOGINS = _schema(("message_id", STR), ("user_id", LONG), ("outcome", STR), ("decided_at", TS))

BILL_UPLOADS = _schema(
    ("batch_file", STR), ("line_no", T.IntegerType()), ("util_id", STR), ("apart_id", STR), ("pay_period", STR),
    ("value", STR), ("pay_date", STR),
)

LEDGER_TABLES = ("users", "apartments", "ownerships", "utilities", "bills")

SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "apartments": APARTMENTS,
    "ownerships": OWNERSHIPS,
    "utilities": UTILITIES,
    "bills": BILLS,
    "queue_messages": QUEUE_MESSAGES,
    "deliveries": DELIVERIES,
    "logins": LOGINS,
    "bill_uploads": BILL_UPLOADS,
}

# One debt-document group: a utility and provider with aligned lists.
DEBT_GROUP = T.StructType([
    T.StructField("util_name", STR),
    T.StructField("company_name", STR),
    T.StructField("bills_id", T.ArrayType(LONG)),
    T.StructField("pay_periods", T.ArrayType(DATE)),
    T.StructField("payments", T.ArrayType(T.DecimalType(21, 4))),
])

DEBT_DOCUMENT = T.ArrayType(DEBT_GROUP)

HISTORY_ROW = T.StructType([
    T.StructField("pay_date", DATE),
    T.StructField("util_name", STR),
    T.StructField("company_name", STR),
    T.StructField("pay_periods", STR),
    T.StructField("payments", STR),
])
