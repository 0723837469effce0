"""Lenient parsing and validation of JSON scoring-request bodies.

Bodies are parsed once into Spark's VARIANT type, which keeps each value's JSON
type, so a number and a quoted number can be told apart without a Python UDF.

Conversion rules per field:

* number fields (double): a JSON number, or a JSON string whose trimmed text is
  a decimal number;
* integer fields (bigint): a JSON integer, a JSON number with a zero fraction
  (``1.0``), or a JSON string of an optional sign and digits;
* anything else (null, true/false, other text, a fraction in an integer field,
  arrays, objects) does not convert.

A field is ``missing`` when its key is absent or the body is not a JSON object,
``invalid`` when present but not convertible.  Keys are case-sensitive, unknown
keys are ignored and a repeated key keeps its last value (this needs
``spark.sql.variant.allowDuplicateKeys``, which the parser turns on for its session).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit import schema as S

DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"
INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
LONG_LIMIT = 9.2233720368547758e18


def _field_value(f: str, is_double: bool) -> Column:
    kind, text = F.col(f"__k_{f}"), F.col(f"__t_{f}")
    as_double = F.col(f"__d_{f}")
    is_int_type = kind.isin(*INTEGER_TYPES) | kind.rlike(r"^DECIMAL\([0-9]+,0\)$")
    is_number = is_int_type | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
    if is_double:
        return (F.when(is_number, as_double)
                .when(kind == "STRING", F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))))
    whole_double = kind.isin("DOUBLE", "FLOAT") & (as_double == F.rint(as_double)) & (F.abs(as_double) < LONG_LIMIT)
    return (F.when(is_int_type, F.col(f"__b_{f}"))
            .when(whole_double, as_double.cast("bigint"))
            .when(kind == "STRING", F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))))


def parse_bodies(df: DataFrame, body_col: str = "body", fields: list[str] = S.RAW_FEATURES,
                 double_fields: set[str] = S.REQUEST_DOUBLE_FIELDS) -> DataFrame:
    """Add one typed column per field and ``__status_<field>`` ('ok', 'missing', 'invalid').

    The body is parsed once; each later step reads the previous step's columns,
    so no step repeats the parse.
    """
    # The rule that a repeated key keeps its last value needs this runtime setting.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body = F.col(body_col)
    keep = list(df.columns)
    parsed = df.withColumn("__v", F.when(F.ltrim(body, F.lit(" \t\n\r")).startswith("{"), F.try_parse_json(body)))
    located = parsed.select(*keep, *[F.variant_get(F.col("__v"), f"$.{f}", "variant").alias(f"__fv_{f}")
                                     for f in fields])
    typed = located.select(*keep, *[x for f in fields for x in (
        F.col(f"__fv_{f}").isNotNull().alias(f"__p_{f}"),
        F.schema_of_variant(F.col(f"__fv_{f}")).alias(f"__k_{f}"),
        F.regexp_replace(F.try_variant_get(F.col(f"__fv_{f}"), "$", "string"), r"^\s+|\s+$", "").alias(f"__t_{f}"),
        F.try_variant_get(F.col(f"__fv_{f}"), "$", "double").alias(f"__d_{f}"),
        F.try_variant_get(F.col(f"__fv_{f}"), "$", "bigint").alias(f"__b_{f}"))])
    # A one-element ``inline`` ends the chain: predicates on the typed values are not pushed
    # below it, so they never re-expand the parsing expressions.
    typed_values = F.struct(*[F.col(f"__p_{f}").alias(f"__p_{f}") for f in fields],
                            *[_field_value(f, f in double_fields).alias(f) for f in fields])
    valued = typed.select(*keep, F.inline(F.array(typed_values)))
    return valued.select(*keep, *fields, *[
        F.when(~F.col(f"__p_{f}"), F.lit("missing")).when(F.col(f).isNull(), F.lit("invalid"))
        .otherwise(F.lit("ok")).alias(f"__status_{f}") for f in fields])


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster before parsing when the scan gives fewer tasks than cores.

    Large inputs arrive in many splits and are parsed where they are read; a
    small input in one Parquet row group would otherwise be parsed by one task.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def request_errors(fields: list[str] = S.RAW_FEATURES) -> Column:
    """Array of '<field>:missing' / '<field>:invalid' entries, in field order."""
    entries = [F.when(F.col(f"__status_{f}") != "ok", F.concat(F.lit(f"{f}:"), F.col(f"__status_{f}")))
               for f in fields]
    return F.filter(F.array(*entries), lambda e: e.isNotNull())


def valid_count(fields: list[str] = S.RAW_FEATURES) -> Column:
    return sum((F.col(f).isNotNull().cast("long") for f in fields), F.lit(0).cast("long"))
