"""Send-time repair as one built-in Spark expression.

The chat service writes send times as ISO text, often malformed: a one-digit
hour or minute, a stray third digit after the seconds (``8:04:337Z``),
fractions or offsets. The repair rule:

* the text splits at ``T`` into exactly a date and a time;
* trailing ``Z`` characters are dropped and the time splits at ``:`` into
  exactly hour, minute and seconds;
* a one-character hour or minute gets a leading zero; the seconds are cut to
  their first two characters, whatever follows (``047`` gives 04, ``47.987``
  and ``47+0100`` give 47: offsets are dropped, never applied);
* the date is ``yyyy-MM-dd`` or ``yyyyMMdd`` and real; hour 00-23, minute and
  second 00-59; ``24:00:00`` is midnight of the next day;
* the wall-clock time is read as UTC. Anything else gives NULL.

The whole rule is a single anchored regular expression plus
date and integer arithmetic, so it runs inside whole-stage code generation with no
Python on the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Date (either form), 'T', one- or two-digit hour and minute, two-digit
# seconds, then any tail that holds neither ':' nor 'T'.
REPAIRABLE_PATTERN = r"^(\d{4}-\d{2}-\d{2}|\d{8})T(\d{1,2}):(\d{1,2}):(\d{2})[^:T]*\z"

# The canonical form the emitter is meant to write.
WELL_FORMED_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def send_time_parts(raw: Column | str) -> Column:
    """``[date, hour, minute, seconds]`` texts of a repairable send time, else NULL.

    The date keeps its dashes, hour and minute may have one digit, and the seconds keep whatever follows them.
    """
    text = _as_column(raw)
    # A repairable text has no other 'T' or ':' than those between its parts.
    return F.when(text.rlike(REPAIRABLE_PATTERN), F.split(F.replace(text, F.lit("T"), F.lit(":")), ":"))


def instant_from_parts(parts: Column | str) -> Column:
    """The UTC instant of ``send_time_parts`` output, or NULL if no such time exists."""
    p = _as_column(parts)
    date = p.getItem(0)
    dashed = F.concat_ws("-", F.substring(date, 1, 4), F.substring(date, 5, 2), F.substring(date, 7, 2))
    day = F.when(F.length(date) == 8, dashed).otherwise(date).try_cast("date")
    minute = p.getItem(2).cast("int")
    second = F.substring(p.getItem(3), 1, 2).cast("int")
    of_day = p.getItem(1).cast("int") * 3600 + minute * 60 + second
    # 24:00:00 is the last second that counts: the next midnight.
    in_range = (minute <= 59) & (second <= 59) & (of_day <= 86_400) & (day >= F.lit("0001-01-01").cast("date"))
    return F.when(in_range, F.timestamp_seconds(F.unix_date(day).cast("long") * 86_400 + of_day))


def repair_timestamp(raw: Column | str) -> Column:
    """The repaired UTC instant (``TimestampType``) of send-time text, or NULL."""
    return instant_from_parts(send_time_parts(raw))


def with_repaired_time(df: DataFrame, source: str, target: str) -> DataFrame:
    """``df`` plus ``target``, the repaired instant of text column ``source``.

    The text is split once per row inside a generator (``inline`` of a
    one-element array), and so is the instant worked out. The optimizer never pushes a filter on the repaired
    time below a generator, so both are done once per row even
    when a query filters on the time, instead of once per reference in the
    pushed-down filter.
    """
    parts, instant = f"__{target}_parts", f"__{target}_instant"
    split = df.select("*", F.inline(F.array(F.struct(send_time_parts(source).alias(parts)))).alias(parts))
    timed = split.select("*", F.inline(F.array(F.struct(instant_from_parts(parts).alias(instant)))).alias(instant))
    return timed.withColumn(target, F.col(instant)).drop(parts, instant)


def is_well_formed(raw: Column | str) -> Column:
    """True when the text is exactly ``yyyy-MM-ddTHH:mm:ssZ`` (NULL for NULL)."""
    return _as_column(raw).rlike(WELL_FORMED_PATTERN)


def timestamp_form(raw: Column | str) -> Column:
    """Form of a raw send time: missing, rejected, well_formed or repaired."""
    text = _as_column(raw)
    repaired = repair_timestamp(text)
    return (
        F.when(text.isNull(), "missing")
        .when(repaired.isNull(), "rejected")
        .when(is_well_formed(text), "well_formed")
        .otherwise("repaired")
    )


def to_wall_clock(instant: Column | str) -> Column:
    """A UTC instant as zone-less wall-clock time (``TimestampNTZType``).

    Relies on the UTC session time zone that every job pins.
    """
    return _as_column(instant).cast("timestamp_ntz")


# Reference SQL (DuckDB) of the repair rule over a text column ``{col}``: the
# same pattern, with the date checked by strptime. Used to test the Spark
# expression against an independent engine.
REPAIRED_TIME_SQL = r"""(CASE
    WHEN NOT coalesce(regexp_full_match({col}, '(\d{{4}}-\d{{2}}-\d{{2}}|\d{{8}})T(\d{{1,2}}):(\d{{1,2}}):(\d{{2}})[^:T]*'), false) THEN NULL
    WHEN TRY_CAST(substr(replace(regexp_extract({col}, '^(\d{{4}}-\d{{2}}-\d{{2}}|\d{{8}})T', 1), '-', ''), 1, 4) AS INT) < 1 THEN NULL
    WHEN TRY_CAST(regexp_extract({col}, 'T(\d{{1,2}}):(\d{{1,2}}):(\d{{2}})', 1) AS INT) = 24
     AND TRY_CAST(regexp_extract({col}, 'T(\d{{1,2}}):(\d{{1,2}}):(\d{{2}})', 2) AS INT) = 0
     AND TRY_CAST(regexp_extract({col}, 'T(\d{{1,2}}):(\d{{1,2}}):(\d{{2}})', 3) AS INT) = 0
      THEN try_strptime(replace(regexp_extract({col}, '^(\d{{4}}-\d{{2}}-\d{{2}}|\d{{8}})T', 1), '-', ''), '%Y%m%d') + INTERVAL 1 DAY
    WHEN TRY_CAST(regexp_extract({col}, 'T(\d{{1,2}}):(\d{{1,2}}):(\d{{2}})', 1) AS INT) <= 23
     AND TRY_CAST(regexp_extract({col}, 'T(\d{{1,2}}):(\d{{1,2}}):(\d{{2}})', 2) AS INT) <= 59
     AND TRY_CAST(regexp_extract({col}, 'T(\d{{1,2}}):(\d{{1,2}}):(\d{{2}})', 3) AS INT) <= 59
      THEN try_strptime(
        replace(regexp_extract({col}, '^(\d{{4}}-\d{{2}}-\d{{2}}|\d{{8}})T', 1), '-', '')
        || lpad(regexp_extract({col}, 'T(\d{{1,2}}):(\d{{1,2}}):(\d{{2}})', 1), 2, '0')
        || lpad(regexp_extract({col}, 'T(\d{{1,2}}):(\d{{1,2}}):(\d{{2}})', 2), 2, '0')
        || regexp_extract({col}, 'T(\d{{1,2}}):(\d{{1,2}}):(\d{{2}})', 3),
        '%Y%m%d%H%M%S')
END)"""

# Reference SQL (DuckDB): a ``cleaned`` view of chat_messages with repaired
# send times and defaulted priority, as the first CTE of other queries.
CLEANED_MESSAGES_SQL = (
    "WITH cleaned AS (SELECT senderDeviceType, customerId, fromId, toId, chatStartedByMessage, orderId, "
    "coalesce(priority, false) AS priority, resolution, agentId, "
    + REPAIRED_TIME_SQL.format(col="messageSentTime")
    + " AS messageSentTime FROM chat_messages)"
)

# Reference SQL (DuckDB) of the send-time form of ``{col}``.
TIMESTAMP_FORM_SQL = (
    "(CASE WHEN {col} IS NULL THEN 'missing' WHEN "
    + REPAIRED_TIME_SQL
    + r" IS NULL THEN 'rejected' WHEN regexp_full_match({col}, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}Z') "
    "THEN 'well_formed' ELSE 'repaired' END)"
)
