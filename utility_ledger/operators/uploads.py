"""Parse, number and validate raw meter-export lines before they join the bills table.

Every field is text in the export. Parsing never throws: a field that does not
parse becomes null and its name goes into ``errors``, so one bad line never
stops a load. Ids for accepted lines continue after the highest bill id, in
(batch_file, line_no) order, numbered without gathering the lines in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from utility_ledger.functions.columns import digits_to_bigint
from utility_ledger.operators.ordering import numbered

FIRST_ID_FLOOR = 99
FIELD_ERRORS = ["bad_util_id", "bad_apart_id", "bad_period", "bad_value", "bad_pay_date"]
REJECT_ORDER = FIELD_ERRORS + ["unknown_utility", "unknown_apartment", "duplicate_key"]
LINE_KEY = ["batch_file", "line_no"]
BILL_KEY = ["util_id", "apart_id", "pay_period"]

PERIOD_PATTERN = r"^(\d{4}-\d{2}-\d{2})( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?\z"
DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
VALUE_PATTERN = r"^-?[0-9]+(\.[0-9]{0,2})?\z"


def _clean(c: str) -> Column:
    """Trim spaces and tabs at both ends."""
    return F.regexp_replace(F.col(c), r"^[ \t]+|[ \t]+$", "")


def _day(text: Column) -> Column:
    return F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))


def distinct_lines(uploads: DataFrame) -> DataFrame:
    """One row per (batch_file, line_no); repeated lines are whole-row copies."""
    return uploads.distinct()


def coerce(uploads: DataFrame) -> DataFrame:
    """Typed bill fields per line, null where a field fails, and the failed field names in order."""
    util_t, apart_t, period_t = _clean("util_id"), _clean("apart_id"), _clean("pay_period")
    value_t, pay_t = _clean("value"), _clean("pay_date")
    util_id = digits_to_bigint(util_t)
    apart_id = digits_to_bigint(apart_t)
    pay_period = F.when(period_t.rlike(PERIOD_PATTERN), _day(F.regexp_extract(period_t, PERIOD_PATTERN, 1)))
    value = F.when(value_t.rlike(VALUE_PATTERN), value_t.try_cast("decimal(10,2)"))
    blank_pay = pay_t.isNull() | (pay_t == "")
    pay_date = F.when(~blank_pay & pay_t.rlike(DAY_PATTERN), _day(pay_t))
    typed = distinct_lines(uploads).select(
        *LINE_KEY,
        util_id.alias("util_id"), apart_id.alias("apart_id"), pay_period.alias("pay_period"),
        value.alias("value"), pay_date.alias("pay_date"), blank_pay.alias("_blank_pay"),
    )
    errors = F.array_compact(F.array(
        F.when(F.col("util_id").isNull(), F.lit("bad_util_id")),
        F.when(F.col("apart_id").isNull(), F.lit("bad_apart_id")),
        F.when(F.col("pay_period").isNull(), F.lit("bad_period")),
        F.when(F.col("value").isNull(), F.lit("bad_value")),
        F.when(F.col("pay_date").isNull() & ~F.col("_blank_pay"), F.lit("bad_pay_date")),
    ))
    return typed.select(*LINE_KEY, *BILL_KEY[:2], "pay_period", "value", "pay_date", errors.alias("errors"))


def next_id(bills: DataFrame) -> Column:
    """One above the larger of 99 and the highest bill id, as a scalar subquery."""
    top = bills.agg(F.max("id")).scalar()
    return F.greatest(F.lit(FIRST_ID_FLOOR).cast("bigint"), F.coalesce(top, F.lit(FIRST_ID_FLOOR))) + 1


def assign_ids(lines: DataFrame, bills: DataFrame) -> DataFrame:
    """Consecutive ids for lines in (batch_file, line_no) order, after the highest bill id."""
    keys = lines.select(*LINE_KEY).dropDuplicates(LINE_KEY)
    return numbered(keys, LINE_KEY, "_n").select(
        *LINE_KEY, (next_id(bills) + F.col("_n") - 1).cast("bigint").alias("id"),
    )


def validate(coerced: DataFrame, bills: DataFrame, utilities: DataFrame, apartments: DataFrame,
             given: DataFrame | None = None, used: DataFrame | None = None) -> DataFrame:
    """Status per line: accepted with a new id, or rejected with its first failing reason.

    Existing natural keys are found with a semi join of the bills table against
    the (small) set of keys the upload names, so the bills table is filtered in
    its scan instead of being shuffled. Among lines that name the same new key,
    the first by (batch_file, line_no) is accepted. ``given`` (batch_file, line_no,
    id) lists ids that lines got in an earlier load; those lines keep them while they
    are accepted. ``used`` (id) lists all ids that loads ever gave, so that none is
    given twice.
    """
    known_util = utilities.select(F.col("id").alias("util_id"), F.lit(True).alias("_util_ok"))
    known_apart = apartments.select(F.col("id").alias("apart_id"), F.lit(True).alias("_apart_ok"))
    checked = (
        coerced.join(known_util, "util_id", "left").join(known_apart, "apart_id", "left")
        .withColumn("_early", F.coalesce(
            F.try_element_at(F.col("errors"), F.lit(1)),
            F.when(F.col("_util_ok").isNull(), F.lit("unknown_utility")),
            F.when(F.col("_apart_ok").isNull(), F.lit("unknown_apartment")),
        ))
    )
    candidates = checked.filter(F.col("_early").isNull())
    wanted = candidates.select(*BILL_KEY).distinct()
    taken = bills.select(*BILL_KEY).join(wanted, BILL_KEY, "left_semi").distinct().withColumn("_taken", F.lit(True))
    fresh = candidates.join(taken, BILL_KEY, "left_anti")
    firsts = (
        fresh.groupBy(*BILL_KEY).agg(F.min(F.struct(*LINE_KEY)).alias("_first"))
        .select(F.col("_first.batch_file").alias("batch_file"), F.col("_first.line_no").alias("line_no"),
                F.lit(True).alias("_accepted"))
    )
    taken_ids = bills.select("id") if used is None else bills.select("id").unionByName(used.select("id"))
    if given is None:
        accepted_ids = assign_ids(firsts, taken_ids)
    else:
        accepted_ids = assign_ids(firsts.join(given, LINE_KEY, "left_anti"), taken_ids).unionByName(given.select(*LINE_KEY, "id"))
    judged = (
        checked.join(firsts, LINE_KEY, "left")
        .join(accepted_ids, LINE_KEY, "left")
        .withColumn("reason", F.when(F.col("_accepted").isNull(), F.coalesce("_early", F.lit("duplicate_key"))))
    )
    return judged.select(
        *LINE_KEY,
        F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("status"),
        "reason",
        F.when(F.col("reason").isNull(), F.col("id")).alias("new_id"),
        "util_id", "apart_id", "pay_period", "value", "pay_date",
    )
