"""Decode raw queue messages into typed requests and give each a status.

A message body is parsed once into a VARIANT (``try_parse_json``), which keeps
JSON types: a key that is absent is SQL NULL, a JSON ``null`` is a variant null,
and every list element keeps its own type. That is enough to tell a missing
cursor from a null one and a bill id sent as text from one sent as a number,
without any Python in the path.

Messages are decoded first and deduplicated after, so the shuffle that collapses
redelivered copies carries the narrow decoded columns instead of raw bodies.
Copies are whole-row copies (equal message_id means equal kind, ts and body),
so deduplication groups on all columns with a hash aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from utility_ledger.functions.columns import DIGITS, digits_to_bigint, parse_cursor, utc_day

REQUEST_KINDS = ["utils", "histories", "payments"]
# Types of parsed integers; those too large for a bigint are decimals of 19 digits or more.
INTEGER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\((19|[23]\d),0\))\z"


def _get(v: Column, path: str, dtype: str | None = None) -> Column:
    if dtype is None:
        return F.variant_get(v, path, "variant")
    return F.try_variant_get(v, path, dtype)


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _is_type(v: Column, name: str) -> Column:
    return F.coalesce(F.schema_of_variant(v) == F.lit(name), F.lit(False))


def decode(messages: DataFrame) -> DataFrame:
    """One row per distinct message_id with every request field decoded, as :func:`decode_each` does.

    Copies of a message are whole-row copies, so their decoded rows are equal too:
    a plain distinct collapses them with a hash aggregate (dropDuplicates on one
    key would keep first() of string and array columns, which plans a sort).
    """
    return decode_each(messages).distinct()


def decode_each(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per message, copies included, with every request field decoded and the ``keep`` columns unchanged.

    Columns: message_id, kind, ts, answerable, reason (why it cannot be answered),
    queue_name, apartment_id, apart_id, has_date_up, date_up, has_date_down,
    date_down, has_credentials (both login keys are there; their values are never
    read), bills_id (elements as text), bill_ids (elements as bigint),
    bills_is_list, bills_valid.

    The body is parsed once; later steps read fields of the parsed value. The
    steps are separate projections so each parsed value is computed once per row.

    A repeated key counts with its last value, which the session has to allow. The
    parser stops after the first value, so the body is parsed inside a list that
    ends with the body's own hash: anything behind the object moves or hides this
    mark, and no body can hold it.

    The parsed value comes out of a one-element list, as Spark keeps later filters
    above an explode. Moved below, each filter would parse the body again, in code
    too large to compile.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    mark = F.xxhash64("body")
    listed = messages.select(
        "message_id", "kind", "ts", *keep, "body", mark.alias("_mark"),
        F.try_parse_json(F.concat(F.lit("["), "body", F.lit(","), mark.cast("string"), F.lit("]"))).alias("_list"))
    alone = F.try_variant_get("_list", "$[1]", "long").eqNullSafe(F.col("_mark")) & F.variant_get("_list", "$[2]", "variant").isNull()
    parsed = listed.select(
        "message_id", "kind", "ts", *keep,
        F.explode(F.array(F.when(alone, _get(F.col("_list"), "$[0]")))).alias("v"),
        F.col("body").rlike(r"^\s*\{").alias("_brace"),
    )
    fields = parsed.select(
        "message_id", "kind", "ts", *keep,
        (F.col("v").isNotNull() & F.col("_brace")).alias("_object"),
        _get(F.col("v"), "$.request_body").alias("_rb"),
        _get(F.col("v"), "$.request_body.queue_name").alias("_qn"),
        _get(F.col("v"), "$.request_body.bills_id").alias("_ids"),
        _get(F.col("v"), "$.request_body.date_up").alias("_up"),
        _get(F.col("v"), "$.request_body.date_down").alias("_down"),
        _get(F.col("v"), "$.path_params.apartment_id", "string").alias("_apartment"),
        (_get(F.col("v"), "$.request_body.username").isNotNull()
         & _get(F.col("v"), "$.request_body.password").isNotNull()).alias("_credentials"),
    )
    typed = fields.select(
        "*",
        (F.col("_object") & _is_object(F.col("_rb"))).alias("_readable"),
        _is_type(F.col("_qn"), "STRING").alias("_has_queue"),
        F.coalesce(F.schema_of_variant(F.col("_ids")).startswith("ARRAY"), F.lit(False)).alias("_is_list"),
    ).select(
        "*",
        F.when(F.col("_readable") & F.col("_is_list"), F.transform(
            F.try_variant_get(F.col("_ids"), "$", "array<variant>"),
            lambda x: F.struct(
                F.schema_of_variant(x).alias("t"),
                F.try_variant_get(x, "$", "string").alias("s"),
                F.is_variant_null(x).alias("n"),
                F.try_variant_get(x, "$", "bigint").alias("i"),
            ),
        )).alias("_elements"),
    )
    readable, has_queue = F.col("_readable"), F.col("_has_queue")

    def when_readable(c: Column) -> Column:
        return F.when(readable, c)

    def element_id(e: Column) -> Column:
        return F.when(e["t"] == "STRING", digits_to_bigint(e["s"])).otherwise(e["i"])

    def element_valid(e: Column) -> Column:
        return e["n"] | e["t"].rlike(INTEGER_TYPES) | ((e["t"] == "STRING") & e["s"].rlike(DIGITS))

    bills_is_list = F.col("_elements").isNotNull()
    return typed.select(
        "message_id", "kind", "ts", *keep,
        (readable & has_queue).alias("answerable"),
        F.when(~F.col("_object"), "not_json").when(~readable, "no_request_body").when(~has_queue, "no_queue_name")
        .alias("reason"),
        when_readable(F.when(has_queue, F.try_variant_get(F.col("_qn"), "$", "string"))).alias("queue_name"),
        when_readable(F.col("_apartment")).alias("apartment_id"),
        (readable & F.col("_up").isNotNull()).alias("has_date_up"),
        when_readable(F.try_variant_get(F.col("_up"), "$", "string")).alias("date_up"),
        (readable & F.col("_down").isNotNull()).alias("has_date_down"),
        when_readable(F.try_variant_get(F.col("_down"), "$", "string")).alias("date_down"),
        (readable & F.col("_credentials")).alias("has_credentials"),
        F.transform("_elements", lambda e: e["s"]).alias("bills_id"),
        F.transform("_elements", element_id).alias("bill_ids"),
        bills_is_list.alias("bills_is_list"),
        (bills_is_list & F.coalesce(F.forall("_elements", element_valid), F.lit(False))).alias("bills_valid"),
    ).withColumn("apart_id", digits_to_bigint(F.col("apartment_id"), trim=True))


DECODED_COLUMNS = [
    "message_id", "kind", "ts", "answerable", "queue_name", "apartment_id", "apart_id",
    "has_date_up", "date_up", "has_date_down", "date_down", "bills_id",
]


def decode_requests(messages: DataFrame) -> DataFrame:
    return decode(messages).select(*DECODED_COLUMNS)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """One row per message_id with its fields and how many copies arrived."""
    return messages.groupBy("message_id", "kind", "ts", "body").agg(F.count("*").cast("int").alias("copies"))


def failed_messages(decoded: DataFrame, kinds: Sequence[str] = REQUEST_KINDS) -> DataFrame:
    """Request messages that cannot be answered (no reply queue to answer on), with the reason."""
    return (
        decoded.filter(F.col("kind").isin(list(kinds)) & ~F.col("answerable"))
        .select("message_id", "kind", "ts", "reason")
    )


EARLIEST = "0001-01-01 00:00:00"


def with_cursors(decoded: DataFrame, blank_cursor_is_min: bool = False) -> DataFrame:
    """Adds present/parsed cursor columns: empty text and JSON null count as absent.

    With ``blank_cursor_is_min=True`` empty text is a present cursor at the
    earliest time instead, as when the text is handed unchanged to a date parser
    that reads it as the minimum date.
    """
    up, down = F.col("date_up"), F.col("date_down")
    if blank_cursor_is_min:
        up = F.when(up == "", F.lit(EARLIEST)).otherwise(up)
        down = F.when(down == "", F.lit(EARLIEST)).otherwise(down)
    up_present = up.isNotNull() & (up != "")
    down_present = down.isNotNull() & (down != "")
    return (
        decoded
        .withColumn("up_present", up_present)
        .withColumn("down_present", down_present)
        .withColumn("up_ts", F.when(up_present, parse_cursor(up)))
        .withColumn("down_ts", F.when(down_present, parse_cursor(down)))
    )


def history_status(has_bounds: Column) -> tuple[Column, Column]:
    missing = ~F.col("has_date_up") | ~F.col("has_date_down")
    bad = (F.col("up_present") & F.col("up_ts").isNull()) | (F.col("down_present") & F.col("down_ts").isNull())
    reason = (
        F.when(F.col("apart_id").isNull(), "bad_apartment_id")
        .when(missing, "missing_cursor")
        .when(bad, "bad_cursor")
        .when(~has_bounds, "no_bounds")
    )
    return F.when(reason.isNull(), F.lit(200)).otherwise(F.lit(400)), reason


def payment_status() -> tuple[Column, Column]:
    reason = (
        F.when(F.col("apart_id").isNull(), "bad_apartment_id")
        .when(~F.col("bills_valid"), "bad_bills_id")
    )
    return F.when(reason.isNull(), F.lit(204)).otherwise(F.lit(400)), reason


def debt_status(has_snapshot: Column) -> tuple[Column, Column]:
    reason = F.when(F.col("apart_id").isNull(), "bad_apartment_id").when(~has_snapshot, "no_snapshot")
    status = (
        F.when(F.col("apart_id").isNull(), F.lit(400)).when(~has_snapshot, F.lit(500)).otherwise(F.lit(200))
    )
    return status, reason


def classify(decoded: DataFrame, owned: DataFrame) -> DataFrame:
    """Reply status and reason per request message, before any effect is applied."""
    requests = with_cursors(decoded.filter(F.col("kind").isin(REQUEST_KINDS)))
    marked = requests.join(owned.select("apart_id", F.lit(True).alias("owned")), "apart_id", "left")
    owned_flag = F.coalesce(F.col("owned"), F.lit(False))
    h_status, h_reason = history_status(owned_flag)
    p_status, p_reason = payment_status()
    u_status, u_reason = debt_status(owned_flag)
    kind = F.col("kind")
    status = (
        F.when(~F.col("answerable"), F.lit(None).cast("int"))
        .when(kind == "histories", h_status).when(kind == "payments", p_status).otherwise(u_status)
    )
    reason = (
        F.when(~F.col("answerable"), F.lit("unreadable"))
        .when(kind == "histories", h_reason).when(kind == "payments", p_reason).otherwise(u_reason)
    )
    return marked.select("message_id", "kind", status.cast("int").alias("status_code"), reason.alias("reason"))


def outcome_counts(classified: DataFrame) -> DataFrame:
    return classified.groupBy("kind", "status_code", "reason").agg(F.count("*").alias("requests"))


def _counted_requesters(decoded: DataFrame) -> DataFrame:
    return decoded.filter(
        F.col("kind").isin(REQUEST_KINDS) & F.col("answerable") & F.col("apart_id").isNotNull()
    )


def hot_apartments(decoded: DataFrame, top: int = 10) -> DataFrame:
    """The apartments sending the most requests and their share of all counted requests.

    ``decoded`` may hold copies of a message; they count once.
    """
    counted = _counted_requesters(decoded).select("message_id", "apart_id").distinct()
    per = counted.groupBy("apart_id").agg(F.count("*").alias("messages"))
    total = per.agg(F.sum("messages")).scalar()
    best = per.orderBy(F.col("messages").desc(), F.col("apart_id").asc()).limit(top)
    order = Window.orderBy(F.col("messages").desc(), F.col("apart_id").asc())
    return best.select(
        F.row_number().over(order).alias("rank"), "apart_id", "messages",
        (F.col("messages").cast("double") / total.cast("double")).alias("share"),
    )


def approx_distinct_requesters_daily(decoded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct requesting apartments per UTC day, by HyperLogLog++ (relative error about ``rsd``).

    ``decoded`` may hold copies of a message; they change nothing.
    """
    return (
        _counted_requesters(decoded)
        .groupBy(utc_day(F.col("ts")).alias("day"))
        .agg(F.approx_count_distinct("apart_id", rsd).alias("apartments"))
    )
