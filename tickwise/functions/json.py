"""Strict JSON parsing and typed field access, all as built-in Spark expressions.

Messages and responses are parsed once into Spark's VARIANT type with
``try_parse_json``, which already refuses bare NaN/Infinity, single quotes,
leading zeros and repeated keys.  It does tolerate text after the first
complete value, so ``strict_json`` parses the text as the first element of
an array whose second element is the text's own 64-bit hash: the result is
an array of exactly that value and that hash only when nothing follows the
value (trailing text would have to spell out the hash of the whole text).
One parse, however deeply the document nests.

Field access is staged: ``stage_fields`` adds, per field, its VARIANT, its
type name and its text as plain columns, and the typed readers below refer
to those columns.  Each derived value is computed once per row, and the
expressions stay small enough for whole-stage code generation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A number written as text: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.  No spaces, underscores or suffixes.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# An integer written as text: optional sign and digits.
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"

NUMERIC_KINDS = ("BIGINT", "DOUBLE")  # integers of any width are BIGINT; decimals carry their size


def strict_json(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the VARIANT of ``text_col`` when it is exactly one
    strict JSON value, else NULL.  The wrapped parse is its own column, so
    it runs once per row."""
    text = F.col(text_col)
    tag = F.xxhash64(text).cast("string")
    raw = "_raw_" + out_col
    wrapped = F.col(raw)
    whole = ((F.try_variant_get(wrapped, "$[1]", "string") == tag)
             & F.try_variant_get(wrapped, "$[2]", "variant").isNull())
    return (df.withColumn(raw, F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), tag, F.lit('"]'))))
              .withColumn(out_col, F.when(whole, F.try_variant_get(wrapped, "$[0]", "variant")))
              .drop(raw))


def kind(v: Column) -> Column:
    """Type name of a VARIANT value (OBJECT<..>, ARRAY<..>, STRING, BIGINT,
    DECIMAL(p,s), DOUBLE, BOOLEAN, VOID); NULL when ``v`` is SQL NULL."""
    return F.schema_of_variant(v)


def is_object_kind(k: Column) -> Column:
    return F.coalesce(k.startswith("OBJECT"), F.lit(False))


def is_number_kind(k: Column) -> Column:
    return k.isin(*NUMERIC_KINDS) | k.startswith("DECIMAL")


def field(v: Column, name: str) -> Column:
    """The VARIANT under top-level key ``name``; SQL NULL when absent."""
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return F.try_variant_get(v, f"$['{escaped}']", "variant")


def object_keys(v: Column) -> Column:
    """Top-level keys of a VARIANT object, or NULL when it is not an object."""
    return F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))


def as_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def stage_fields(df: DataFrame, v_col: str, names, prefix: str = "_f_") -> DataFrame:
    """Add ``{prefix}{name}`` (VARIANT or NULL when absent), ``..._k`` (its
    type name, 'VOID' for JSON null, NULL when absent) and ``..._s`` (its text
    when it is a JSON string) for each top-level field."""
    v = F.col(v_col)
    df = df.select("*", *[field(v, n).alias(prefix + n) for n in names])
    df = df.select("*", *[kind(F.col(prefix + n)).alias(prefix + n + "_k") for n in names])
    return df.select("*", *[F.when(F.col(prefix + n + "_k") == "STRING", as_string(F.col(prefix + n)))
                            .alias(prefix + n + "_s") for n in names])


def staged_null_or_absent(prefix: str) -> Column:
    k = F.col(prefix + "_k")
    return k.isNull() | (k == "VOID")


def finite(x: Column) -> Column:
    return x.isNotNull() & (F.abs(x) < F.lit(float("inf")))  # Spark orders NaN above infinity


def staged_double(prefix: str) -> Column:
    """Double value of a staged field holding a JSON number or a
    plain-decimal string; NULL otherwise (non-finite values included, once
    ``finite`` is applied by the caller)."""
    k, s = F.col(prefix + "_k"), F.col(prefix + "_s")
    return (F.when(is_number_kind(k), F.try_variant_get(F.col(prefix), "$", "double"))
             .when(s.rlike(PLAIN_DECIMAL), s.try_cast("double")))


def staged_long_truncated(prefix: str) -> Column:
    """64-bit integer part of a staged JSON number or plain-decimal string
    (7.9 gives 7); NULL when not a number or outside the 64-bit range.  Text
    without an exponent is cut at the point, so no digit is lost."""
    k, s = F.col(prefix + "_k"), F.col(prefix + "_s")
    digits = F.substring_index(s, ".", 1)
    return (F.when(is_number_kind(k), F.try_variant_get(F.col(prefix), "$", "bigint"))
             .when(s.rlike(PLAIN_INTEGER), s.try_cast("bigint"))
             .when(s.rlike(PLAIN_DECIMAL) & ~s.rlike("[eE]"), F.when(digits.isin("", "+", "-"), 0).otherwise(digits.try_cast("bigint")))
             .when(s.rlike(PLAIN_DECIMAL), s.try_cast("decimal(38,18)").try_cast("bigint")))


def rounded(text: Column, places: int) -> Column:
    """A number's text rounded half away from zero; NULL when it has more than
    30 digits before the point.  Only the digit after the last kept one
    decides, so the text is cut there first: rounding a long fraction twice
    could carry.  Numbers with an exponent are read to 30 places."""
    cut = F.regexp_extract(text, rf"^[+-]?[0-9]*(\.[0-9]{{0,{places + 1}}})?", 0)
    half_up = lambda number, scale: F.round(number.try_cast(f"decimal(38,{scale})"), places)
    return F.when(text.rlike("[eE]"), F.coalesce(half_up(text, 30), half_up(text, places + 1))).otherwise(half_up(cut, places + 1))


def staged_rounded(prefix: str, places: int = 4) -> Column:
    """A staged JSON number or plain-decimal string rounded from its digits as
    written."""
    k, s = F.col(prefix + "_k"), F.col(prefix + "_s")
    return rounded(F.when(is_number_kind(k), as_string(F.col(prefix))).when(s.rlike(PLAIN_DECIMAL), s), places)


def settle(df: DataFrame) -> DataFrame:
    """Pass the rows through a one-element generator.  Filters on the columns
    computed above it (decode outcomes) then stay above it instead of being
    rewritten into the parse expressions that define them, so each message
    is parsed once however many filters and projections follow."""
    return df.select(F.inline(F.array(F.struct(*df.columns))))
