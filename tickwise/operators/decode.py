"""Decoding of message-log values into typed quotes and indicators.

Every message gives exactly one output row: accepted with typed columns, or
rejected with a reason and NULL typed columns.  Nothing read from the log is
dropped silently; rejected rows feed the quarantine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise import config as C
from tickwise.functions import json as J

QUOTE_COLUMNS = ["symbol", "timestamp", "open", "high", "low", "close", "volume", "data_type"]
POSITION = ["src_partition", "src_offset", "arrival_ts"]


def _first_reason(*checks) -> Column:
    """The reason of the first failing (condition, reason) pair, else NULL."""
    expr = None
    for failed, reason in reversed(checks):
        reason_col = reason if isinstance(reason, Column) else F.lit(reason)
        expr = F.when(failed, reason_col) if expr is None else F.when(failed, reason_col).otherwise(expr)
    return expr


def decode_quotes(log: DataFrame) -> DataFrame:
    """Decode quote-topic messages, keeping ``topic`` and ``value`` for the
    quarantine.  Accepted: one strict JSON object whose fields are all known;
    symbol, timestamp and dataType absent, null or strings; each number
    absent, null, a JSON number or a plain-decimal string with a finite value
    of its type.  Absent or null numbers read 0; volume keeps its integer part.
    """
    msgs = J.strict_json(log.filter(F.col("topic") == C.QUOTE_TOPIC), "value", "_v")
    allowed = F.array(*[F.lit(x) for x in C.QUOTE_MESSAGE_FIELDS + C.QUOTE_TOLERATED_FIELDS])
    # NULL for a value that is not an object; its full type name would cost more than the parse.
    msgs = msgs.withColumn("_unknown", F.array_except(J.object_keys(F.col("_v")), allowed))
    staged = J.stage_fields(msgs, "_v", C.QUOTE_MESSAGE_FIELDS)

    def number(name, as_long=False):
        prefix = "_f_" + name
        value = J.staged_long_truncated(prefix) if as_long else J.staged_double(prefix)
        zero = F.lit(0).cast("bigint" if as_long else "double")
        return F.when(J.staged_null_or_absent(prefix), zero).otherwise(value)

    staged = staged.select(
        "*", *[number(n).alias("_" + n) for n in C.QUOTE_PRICE_FIELDS],
        number("volume", as_long=True).alias("_volume"))

    def text_ok(name):
        k = F.col(f"_f_{name}_k")
        return k.isNull() | k.isin("VOID", "STRING")

    reason = _first_reason(
        (F.col("_v").isNull(), "invalid JSON"),
        (F.col("_unknown").isNull(), "not a JSON object"),
        (F.size("_unknown") > 0, F.concat(F.lit("unknown field: "), F.array_join(F.col("_unknown"), ","))),
        (~text_ok("symbol"), "symbol is not a string"),
        (~text_ok("timestamp"), "timestamp is not a string"),
        (~text_ok("dataType"), "dataType is not a string"),
        *[(~J.finite(F.col("_" + n)), f"bad number: {n}") for n in C.QUOTE_PRICE_FIELDS],
        (F.col("_volume").isNull(), "bad number: volume"),
    )
    staged = staged.withColumn("reason", reason)
    ok = F.col("reason").isNull()

    def keep(c: Column, name: str) -> Column:
        return F.when(ok, c).alias(name)

    return J.settle(staged.select(
        "topic", *POSITION, "value",
        keep(F.col("_f_symbol_s"), "symbol"),
        keep(F.col("_f_timestamp_s"), "timestamp"),
        *[keep(F.col("_" + n), n) for n in C.QUOTE_PRICE_FIELDS],
        keep(F.col("_volume"), "volume"),
        keep(F.col("_f_dataType_s"), "data_type"),
        ok.alias("accepted"), "reason",
    ))


def quote_decode(log: DataFrame) -> DataFrame:
    """One row per quote-topic message: typed quote or rejection reason."""
    return decode_quotes(log).select(*POSITION[:2], "arrival_ts", *QUOTE_COLUMNS, "accepted", "reason")


def violations(symbol: Column, timestamp: Column, data_type: Column) -> Column:
    """Names of the raw table's not-null and length rules a row breaks, in
    column order.  Lengths count Unicode code points; nothing is trimmed."""
    return F.array_compact(F.array(
        F.when(symbol.isNull() | ~F.char_length(symbol).between(1, C.SYMBOL_MAX_CHARS), F.lit("symbol")),
        F.when(timestamp.isNull(), F.lit("timestamp")),
        F.when(data_type.isNull() | (F.char_length(data_type) > C.DATA_TYPE_MAX_CHARS), F.lit("data_type")),
    ))


def satisfies_rules(symbol: Column, timestamp: Column, data_type: Column) -> Column:
    """True when a row breaks none of the rules ``violations`` lists; plain
    predicates, so the hot path stays inside generated code."""
    return (symbol.isNotNull() & F.char_length(symbol).between(1, C.SYMBOL_MAX_CHARS) & timestamp.isNotNull()
            & data_type.isNotNull() & (F.char_length(data_type) <= C.DATA_TYPE_MAX_CHARS))


def with_constraints(decoded: DataFrame) -> DataFrame:
    """Add ``violations`` and ``valid`` to accepted decoded quotes."""
    return (decoded.withColumn("violations", violations(F.col("symbol"), F.col("timestamp"), F.col("data_type")))
                   .withColumn("valid", F.size("violations") == 0))


def constraint_check(decoded: DataFrame) -> DataFrame:
    """Per accepted decoded quote: the list of broken rules and validity."""
    return with_constraints(decoded.filter("accepted")).select("src_partition", "src_offset", "violations", "valid")


def valid_quotes(log: DataFrame, keep_value: bool = False) -> DataFrame:
    """Quotes that decode and pass the raw table's rules: the input of every
    window, upsert and report.  Every delivery is kept, repeats included."""
    decoded = decode_quotes(log)
    ok = F.col("accepted") & satisfies_rules(F.col("symbol"), F.col("timestamp"), F.col("data_type"))
    cols = [*POSITION, *QUOTE_COLUMNS] + (["value"] if keep_value else [])
    return decoded.filter(ok).select(*cols)


def raw_quote_project(decoded: DataFrame) -> DataFrame:
    """Rename decoded quote fields to the raw table's column names."""
    return decoded.filter("accepted").select(
        "src_partition", "src_offset", "symbol", "timestamp",
        F.col("open").alias("open_price"), F.col("high").alias("high_price"),
        F.col("low").alias("low_price"), F.col("close").alias("close_price"),
        "volume", "data_type")


def decode_indicators(log: DataFrame) -> DataFrame:
    """Decode indicator-topic messages, keeping ``topic`` and ``value``.
    Accepted: one strict JSON object with symbol (1-10 chars), timestamp and
    indicator (at most 20 chars) as non-null strings, and value a number or
    plain-decimal string that rounds (half away from zero, 4 places) below
    10^6 in magnitude.  Other fields are ignored."""
    msgs = J.strict_json(log.filter(F.col("topic") == C.INDICATOR_TOPIC), "value", "_v")
    staged = J.stage_fields(msgs.withColumn("_kind", J.kind(F.col("_v"))), "_v",
                            ("symbol", "timestamp", "indicator", "value"))
    staged = staged.withColumn("_value", J.staged_rounded("_f_value"))
    sym, ts, ind = F.col("_f_symbol_s"), F.col("_f_timestamp_s"), F.col("_f_indicator_s")
    reason = _first_reason(
        (F.col("_v").isNull(), "invalid JSON"),
        (~J.is_object_kind(F.col("_kind")), "not a JSON object"),
        (sym.isNull() | ~F.char_length(sym).between(1, C.SYMBOL_MAX_CHARS), "bad symbol"),
        (ts.isNull(), "bad timestamp"),
        (ind.isNull() | (F.char_length(ind) > C.INDICATOR_TYPE_MAX_CHARS), "bad indicator"),
        (F.col("_value").isNull(), "bad value"),
        (F.abs(F.col("_value")) >= C.INDICATOR_VALUE_LIMIT, "value out of range"),
    )
    staged = staged.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return J.settle(staged.select(
        "topic", *POSITION, "value",
        F.when(ok, sym).alias("symbol"),
        F.when(ok, ts).alias("timestamp"),
        F.when(ok, ind).alias("indicator_type"),
        F.when(ok, F.col("_value").cast("decimal(10,4)")).alias("value_dec"),
        ok.alias("accepted"), "reason",
    ))


def indicator_decode(log: DataFrame) -> DataFrame:
    """One row per indicator-topic message: typed indicator or rejection."""
    return decode_indicators(log).select(
        *POSITION, "symbol", "timestamp", "indicator_type", F.col("value_dec").alias("value"), "accepted", "reason")


def message_quarantine(log: DataFrame) -> DataFrame:
    """Every rejected message with its original text and a reason: quote
    messages that fail decoding or the table rules, and indicator messages
    that fail decoding."""
    quotes = with_constraints(decode_quotes(log))
    quotes = quotes.withColumn("reason", F.coalesce(
        F.col("reason"),
        F.when(~F.col("valid"), F.concat(F.lit("constraint: "), F.array_join("violations", ",")))))
    quote_rejects = quotes.filter(F.col("reason").isNotNull())
    indicator_rejects = decode_indicators(log).filter(~F.col("accepted"))
    cols = ["topic", "src_partition", "src_offset", "arrival_ts", "value", "reason"]
    return quote_rejects.select(*cols).unionByName(indicator_rejects.select(*cols))
