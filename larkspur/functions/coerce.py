"""Coercion of untyped JSON values to the typed order fields.

The rules follow a lax validator's reading of JSON:

* integers: a JSON number or a numeric string whose value is whole and fits signed
  64 bits (``12``, ``"12"`` and ``12.0`` pass, ``12.5`` and booleans fail);
* strings: any JSON string, kept exactly, the empty string included;
* amounts: a finite number or numeric string, judged ``>= 0`` on the exact value
  before it is rounded half up to two decimals, and rejected when it overflows
  ``decimal(18,2)``;
* timestamps: text starting with a real ``yyyy-MM-dd``, alone or with a time, an
  optional fraction and an optional ``Z`` or ``+hh:mm`` offset (none means UTC), or a
  number of epoch seconds, read as milliseconds above 2e10.

A missing key or JSON null gives the reason ``missing``; anything else that breaks a
rule gives ``invalid`` (or ``negative`` for an amount below zero).

Everything is built-in Spark expressions in narrow projections: raw facts of each
variant field, then numeric readings, the parts of times, and values and reasons.  Keeping the
stages apart stops the optimizer from inlining one large expression many times, which keeps
each stage inside whole-stage code generation.  Only numbers are read as numbers: trying it on a
text that isn't one raises an error inside for every record, which takes longer than all the rest.
Amounts in plain digits, as nearly all are, are cast at once; exact arithmetic is for the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .json_values import INTEGRAL_TYPES
from .timecols import MICROS_PER_DAY, MICROS_PER_SECOND

# A numeric string: optional sign, digits with an optional fraction, optional exponent.
NUMERIC_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# An amount that fits decimal(18,2) as it stands.
PLAIN_AMOUNT = r"^[0-9]{1,15}([.][0-9]{1,2})?\z"

# yyyy-MM-dd, optionally followed by T/space and hh:mm[:ss[.fraction]] and a zone.
TIMESTAMP_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[Tt ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:[.][0-9]+)?)?"
    r"(?:Z|z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)

LONG_MIN = -9223372036854775808
LONG_MAX = 9223372036854775807
# Epoch numbers above this are read as milliseconds.
MILLIS_THRESHOLD = 2e10
# The timestamp range Spark can hold: 0001-01-01 to 9999-12-31, in microseconds.
MIN_MICROS = -62135596800 * MICROS_PER_SECOND
MAX_MICROS = 253402300799999999

INTEGER_FIELDS = ("order_id", "customer_id")


def _is_number_type(t: Column) -> Column:
    return t.isin(*INTEGRAL_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")


def _raw_facts(v: Column, name: str) -> list[Column]:
    """Stage 1: type name of one variant field, and its text if it is one."""
    t = F.schema_of_variant(v)
    return [t.alias(f"{name}__t"), F.when(t == "STRING", F.try_variant_get(v, "$", "string")).alias(f"{name}__s")]


def _plain_amount(v: Column, name: str) -> Column:
    """The amount if it is sent in plain digits, as a text or a number."""
    t = F.col(f"{name}__t")
    sent = F.coalesce(f"{name}__s", F.when(t.startswith("DECIMAL") | t.isin(*INTEGRAL_TYPES), F.try_variant_get(v, "$", "string")))
    return F.when(sent.rlike(PLAIN_AMOUNT), sent.try_cast("decimal(18,2)"))


def _numeric_facts(v: Column, name: str) -> list[Column]:
    """Stage 2: the exact value, a double reading and flags, for numbers and numeric text."""
    t, s = F.col(f"{name}__t"), F.col(f"{name}__s")
    is_num = _is_number_type(t)
    is_str = t == "STRING"
    trimmed = F.trim(s)
    plain = F.col(f"{name}__plain").isNotNull() if name == "amount" else F.lit(False)
    numeric_text = ~plain & is_str & trimmed.rlike(NUMERIC_TEXT)
    sent = F.when(is_str, trimmed).otherwise(F.try_variant_get(v, "$", "string"))
    # Digits beyond the 16th decimal leave a trace in the 17th, so they never round to a whole number or cent.
    sticky = F.regexp_replace(sent, r"^([^.]*[.][0-9]{16})[0-9]*[1-9][0-9]*\z", "$11")
    exact = F.when(plain, None).when(numeric_text | t.startswith("DECIMAL"), sticky.try_cast("decimal(38,18)"))
    if name == "amount":  # whole numbers are read apart
        exact = exact.when(is_num, F.try_variant_get(v, "$", "decimal(38,18)"))
    else:
        exact = exact.when(t.isin("DOUBLE", "FLOAT"), F.try_variant_get(v, "$", "decimal(38,18)"))
    dbl = F.when(plain, None).when(is_num, F.try_variant_get(v, "$", "double")).when(numeric_text, trimmed.try_cast("double"))
    cols = [
        (t.isNull() | (t == "VOID")).alias(f"{name}__missing"),
        is_str.alias(f"{name}__is_str"),
        (plain | is_num | numeric_text).alias(f"{name}__numeric"),
        exact.alias(f"{name}__exact"),
        dbl.alias(f"{name}__dbl"),
    ]
    if name == "amount":  # a number too small for a double still has its sign in the text
        cols.append(F.when(plain, False).when(numeric_text, trimmed.rlike(r"^-[0-9.]*[1-9]")).otherwise(dbl < 0).alias(f"{name}__below_zero"))
    if name == "ordered_at":
        cols += [
            F.when(is_str & s.rlike(TIMESTAMP_TEXT), s).alias(f"{name}__text"),
            F.when(is_num, F.try_variant_get(v, "$", "decimal(38,6)")).alias(f"{name}__epoch"),
        ]
    return cols


def _bigint(name: str) -> tuple[Column, Column]:
    value = F.col(f"{name}__long")
    return value, F.when(value.isNull(), F.lit("invalid"))


def _whole_number(v: Column, name: str) -> Column:
    """The whole number of 64 bits that a field holds; what is sent as one needs no decimal arithmetic."""
    d = F.col(f"{name}__exact")
    ok = (d == F.floor(d)) & (d >= F.lit(LONG_MIN)) & (d <= F.lit(LONG_MAX))
    sent = F.when(F.col(f"{name}__t").isin(*INTEGRAL_TYPES), F.try_variant_get(v, "$", "long"))
    return sent.when(ok, d.cast("decimal(20,0)").cast("long"))


def _string(name: str) -> tuple[Column, Column]:
    is_str = F.col(f"{name}__is_str")
    return F.when(is_str, F.col(f"{name}__s")), F.when(~is_str, F.lit("invalid"))


def _finite(name: str) -> Column:
    dbl = F.col(f"{name}__dbl")
    return F.col(f"{name}__plain").isNotNull() | (
        F.col(f"{name}__numeric")
        & dbl.isNotNull()
        & ~F.isnan(dbl)
        & (F.abs(dbl) != F.lit(float("inf")))
    )


def _amount(name: str) -> tuple[Column, Column]:
    finite = _finite(name)
    rounded = F.coalesce(f"{name}__plain", F.round(F.col(f"{name}__exact"), 2).try_cast("decimal(18,2)"))
    negative = finite & F.col(f"{name}__below_zero")
    ok = finite & ~negative & rounded.isNotNull()
    error = F.when(negative, F.lit("negative")).when(~ok, F.lit("invalid"))
    return F.when(ok, rounded), error


def _time_parts(name: str) -> list[Column]:
    """Stage 3: day, time and offset of a time text as numbers; zeros for what it leaves out."""
    text = F.col(f"{name}__text")

    def digits(place: int) -> Column:
        return F.substring(text, place, 2).cast("int")

    offset = F.when(F.length(text) > 16, F.substring(text, -6, 6))  # if it starts with a sign
    has_offset = F.substring(offset, 1, 1).isin("+", "-")
    fraction = F.regexp_extract(text, "[.]([0-9]{1,6})", 1)
    return [
        F.substring(text, 1, 10).try_cast("date").alias(f"{name}__day"),
        *[F.when(F.length(text) > 10, digits(place)).otherwise(0).alias(f"{name}__{unit}") for place, unit in ((12, "hh"), (15, "mi"))],
        F.when(F.substring(text, 17, 1) == ":", digits(18)).otherwise(0).alias(f"{name}__ss"),
        F.when(F.substring(text, 20, 1) == ".", F.rpad(fraction, 6, "0").cast("long")).alias(f"{name}__frac"),
        F.when(F.substring(offset, 1, 1) == "-", -1).otherwise(1).alias(f"{name}__sign"),
        F.when(has_offset, F.substring(offset, 2, 2).cast("int")).otherwise(0).alias(f"{name}__off_h"),
        F.when(has_offset, F.substring(offset, 5, 2).cast("int")).otherwise(0).alias(f"{name}__off_m"),
    ]


def _micros(name: str) -> Column:
    """Stage 4: microseconds since the epoch, of a time text or an epoch number."""
    day, hh, mi, ss, frac, sign, off_h, off_m = (
        F.col(f"{name}__{unit}") for unit in ("day", "hh", "mi", "ss", "frac", "sign", "off_h", "off_m")
    )
    fields_ok = (
        (F.unix_date(day) >= MIN_MICROS // MICROS_PER_DAY) & (hh <= 23) & (mi <= 59) & (ss <= 59) & (off_h <= 23) & (off_m <= 59)
    )
    seconds = hh * 3600 + mi * 60 + ss - sign * (off_h * 3600 + off_m * 60)
    text_micros = (
        F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY)
        + seconds.cast("long") * F.lit(MICROS_PER_SECOND)
        + F.coalesce(frac, F.lit(0).cast("long"))
    )
    # Epoch numbers are bounded first so the scaling cannot overflow.
    n = F.col(f"{name}__epoch")
    n_ok = n.isNotNull() & (F.abs(n) < F.lit(1e15))
    scaled = F.when(n > F.lit(MILLIS_THRESHOLD), n * F.lit(1000)).otherwise(
        n * F.lit(MICROS_PER_SECOND)
    )
    return F.when(F.col(f"{name}__text").isNotNull() & fields_ok, text_micros).when(
        n_ok, F.round(scaled, 0).cast("long")
    )


def _timestamp(name: str) -> tuple[Column, Column]:
    micros = F.col(f"{name}__micros")
    ok = micros.isNotNull() & (micros >= F.lit(MIN_MICROS)) & (micros <= F.lit(MAX_MICROS))
    return F.when(ok, F.timestamp_micros(micros)), F.when(~ok, F.lit("invalid"))


_RULES = {
    "order_id": _bigint,
    "customer_id": _bigint,
    "status": _string,
    "amount": _amount,
    "ordered_at": _timestamp,
}


def coerce_fields(df: DataFrame, fields: Column, names: tuple[str, ...]) -> DataFrame:
    """Add ``<name>`` (typed value) and ``<name>__error`` for each order field.

    ``fields`` is a struct of variants with one field per name; a NULL field means the
    key was absent.  Intermediate ``<name>__*`` columns are dropped again.
    """
    staged = df.select("*", *[c for n in names for c in _raw_facts(fields[n], n)])
    if "amount" in names:
        staged = staged.withColumn("amount__plain", _plain_amount(fields["amount"], "amount"))
    staged = staged.select("*", *[c for n in names for c in _numeric_facts(fields[n], n)])
    staged = staged.select("*", *[_whole_number(fields[n], n).alias(f"{n}__long") for n in names if n in INTEGER_FIELDS])
    if "ordered_at" in names:
        staged = staged.select("*", *_time_parts("ordered_at"))
        staged = staged.withColumn("ordered_at__micros", _micros("ordered_at"))
    outs = []
    for n in names:
        value, error = _RULES[n](n)
        missing = F.col(f"{n}__missing")
        outs.append(F.when(~missing, value).alias(n))
        outs.append(F.when(missing, F.lit("missing")).otherwise(error).alias(f"{n}__error"))
    result = staged.select("*", *outs)
    scratch = [c for c in result.columns if "__" in c and not c.endswith("__error")]
    return result.drop(*scratch)


def amount_is_non_negative(df: DataFrame, amount: Column) -> DataFrame:
    """Add ``non_negative`` for a variant amount: NULL unless it is a finite number or
    numeric string, else whether its exact value is zero or more."""
    staged = df.select("*", *_raw_facts(amount, "amount"))
    staged = staged.withColumn("amount__plain", _plain_amount(amount, "amount"))
    staged = staged.select("*", *_numeric_facts(amount, "amount"))
    out = staged.select("*", F.when(_finite("amount"), ~F.col("amount__below_zero")).alias("non_negative"))
    return out.drop(*[c for c in out.columns if c.startswith("amount__")])


def with_whole_number(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Add ``name``: the whole number that a variant holds, read like an order id, else NULL."""
    staged = df.select("*", *_raw_facts(value, name))
    staged = staged.select("*", *_numeric_facts(value, name))
    out = staged.select("*", _whole_number(value, name).alias(name))
    return out.drop(*[c for c in out.columns if c.startswith(f"{name}__")])
