"""Shape rules and well-formedness of feed lines.

Every feed line is judged by the rules of its feed, in a fixed order; the
first rule broken names the line's fault.  Well-formed lines are those that
parse completely and are the only ones a merge or replay applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyroster.functions.fields import field, too_long
from skyroster.schema import MAX_LEN
from skyroster.sources.feeds import parse_booking_log, parse_flight_log, split_lines

FLIGHT_ACTIONS = ("CREATE", "UPDATE", "DELETE")
BOOKING_ACTIONS = ("CREATE", "DELETE")


def first_rule(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first failing rule, or null when all pass."""
    out = F.lit(None).cast("string")
    for name, failed in reversed(rules):
        out = F.when(failed, F.lit(name)).otherwise(out)
    return out


def flight_shape_ok(action: Column, n_fields: Column) -> Column:
    return (action.isin("CREATE", "UPDATE") & (n_fields == 8)) | ((action == "DELETE") & (n_fields == 2))


def shape_fault(feed: str) -> Column:
    """Shape rule broken by a split line of ``feed`` (columns fields, n_fields)."""
    n = F.col("n_fields")
    first = F.upper(field(F.col("fields"), 1))
    if feed == "airport_feed":
        flag = F.lower(field(F.col("fields"), 4))
        return first_rule([("field_count", n != 4), ("bad_boolean", ~flag.isin("true", "false"))])
    if feed == "aircraft_feed":
        return first_rule([("field_count", n != 4)])
    if feed == "flight_log":
        return first_rule([("bad_action", ~first.isin(*FLIGHT_ACTIONS)),
                           ("field_count", ~flight_shape_ok(first, n))])
    if feed == "booking_log":
        return first_rule([("field_count", n != 4), ("bad_action", ~first.isin(*BOOKING_ACTIONS))])
    raise ValueError(f"unknown feed {feed!r}")


def malformed_lines(feed_df: DataFrame, feed: str) -> DataFrame:
    """Lines of one feed breaking a shape rule: feed, batch_id, line_no, rule."""
    return (split_lines(feed_df).select("batch_id", "line_no", shape_fault(feed).alias("rule"))
            .filter(F.col("rule").isNotNull())
            .select(F.lit(feed).alias("feed"), "batch_id", "line_no", "rule"))


def malformed_feed_lines(feeds: dict[str, DataFrame]) -> DataFrame:
    """Shape faults across all given feeds, keyed by feed name."""
    parts = [malformed_lines(df, name) for name, df in feeds.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def flight_log_type_errors(flight_log: DataFrame) -> DataFrame:
    """Fields of well-shaped flight lines that cannot take their declared type."""
    split = split_lines(flight_log)
    f = F.col("fields")
    action = F.upper(field(f, 1))
    shaped = split.filter(flight_shape_ok(action, F.col("n_fields"))).select(
        "batch_id", "line_no", "fields", action.alias("action"))
    from skyroster.functions.fields import parse_long, parse_time
    full = F.col("action") != "DELETE"
    checks = [
        ("flight_id", "bad_type", parse_long(field(f, 2)).isNull()),
        ("departure_time", "bad_type", full & parse_time(field(f, 6)).isNull()),
        ("arrival_time", "bad_type", full & parse_time(field(f, 7)).isNull()),
        ("airline", "too_long", full & too_long(field(f, 3), MAX_LEN["airline"])),
        ("source_airport", "too_long", full & too_long(field(f, 4), MAX_LEN["source_airport"])),
        ("destination_airport", "too_long", full & too_long(field(f, 5), MAX_LEN["destination_airport"])),
        ("aircraft_id", "too_long", full & too_long(field(f, 8), MAX_LEN["aircraft_id"])),
    ]
    errors = F.array_compact(F.array(*[
        F.when(cond, F.struct(F.lit(name).alias("field"), F.lit(rule).alias("rule"))) for name, rule, cond in checks]))
    return shaped.select("batch_id", "line_no", F.explode(errors).alias("e")).select(
        "batch_id", "line_no", "e.field", "e.rule")


def well_formed_flight_changes(flight_log: DataFrame, distinct: bool = True) -> DataFrame:
    """Flight lines that parse completely: CREATE/UPDATE with 8 fields, an
    integer id and two valid times, or DELETE with 2 fields and an integer id."""
    parsed = parse_flight_log(flight_log, distinct)
    full = parsed["action"].isin("CREATE", "UPDATE") & (parsed["n_fields"] == 8) \
        & parsed["departure_time"].isNotNull() & parsed["arrival_time"].isNotNull()
    delete = (parsed["action"] == "DELETE") & (parsed["n_fields"] == 2)
    return parsed.filter(parsed["flight_id"].isNotNull() & (full | delete))


def well_formed_booking_changes(booking_log: DataFrame, distinct: bool = True) -> DataFrame:
    """Booking lines with 4 fields, action CREATE/DELETE and integer ids."""
    parsed = parse_booking_log(booking_log, distinct)
    return parsed.filter((F.col("n_fields") == 4) & F.col("action").isin(*BOOKING_ACTIONS)
                         & F.col("flight_id").isNotNull() & F.col("passenger_id").isNotNull())
