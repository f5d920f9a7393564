"""Rule checks against a declared schema: per-value violations, quarantine splits, key and
relationship checks, and error counters."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions import constants as K
from refinery.functions.columns import is_decimal_text, is_int32_text, longer_than


@dataclass(frozen=True)
class Check:
    """One rule on one column: ``failed`` is true for a bad value and never NULL."""

    column: str
    rule: str
    failed: Column
    message: str
    report_value: bool = True


def required(column: str) -> Check:
    return Check(column, "required", F.col(column).isNull(), K.MSG_REQUIRED, report_value=False)


def max_length(column: str, n: int) -> Check:
    return Check(column, "length", longer_than(column, n), K.MSG_LENGTH)


def int32_text(column: str) -> Check:
    c = F.col(column)
    return Check(column, "type", c.isNotNull() & ~is_int32_text(c), K.MSG_TYPE)


def decimal_text(column: str, missing: Column | None = None) -> Check:
    """Fails when the value (after ``missing`` tokens become NULL) is not a decimal number."""
    c = F.col(column) if missing is None else missing
    return Check(column, "type", c.isNotNull() & ~is_decimal_text(c), K.MSG_TYPE)


def parses(column: str, parsed: Column, message: str = K.MSG_TYPE) -> Check:
    """Fails when a non-NULL value has no parse (``parsed`` is NULL)."""
    return Check(column, "type", F.col(column).isNotNull() & parsed.isNull(), message)


def one_of(column: str, allowed: Iterable[str], rule: str = "type", message: str = K.MSG_TYPE) -> Check:
    """Fails when a non-NULL value is none of ``allowed`` (exact comparison)."""
    c = F.col(column)
    return Check(column, rule, c.isNotNull() & ~c.isin(list(allowed)), message)


def in_range(column: str, lo, hi) -> Check:
    c = F.col(column)
    return Check(column, "range", c.isNotNull() & ~c.between(lo, hi), K.MSG_RANGE)


def length_checks(df: DataFrame, limits: dict[str, int], default: int | None,
                  skip: Iterable[str] = ()) -> list[Check]:
    """Length checks for every string column: its own limit, else ``default``; columns in
    ``skip`` (declared non-string, or unlimited) are left out."""
    skip = set(skip)
    out = []
    for field in df.schema.fields:
        if field.dataType.typeName() != "string" or field.name in skip:
            continue
        n = limits.get(field.name, default)
        if n is not None:
            out.append(max_length(field.name, n))
    return out


_ERR = "__errors"


def error_array(checks: Sequence[Check]) -> Column:
    """The array of (column_name, rule, error_message, value) of the checks a row fails,
    empty for a valid row."""
    items = [
        F.when(ch.failed, F.struct(
            F.lit(ch.column).alias("column_name"),
            F.lit(ch.rule).alias("rule"),
            F.lit(ch.message).alias("error_message"),
            (F.col(f"`{ch.column}`").cast("string") if ch.report_value else F.lit(None).cast("string")).alias("value"),
        ))
        for ch in checks
    ]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def with_errors(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Append ``__errors`` (see ``error_array``). One projection, no shuffle."""
    return df.withColumn(_ERR, error_array(checks))


def exploded_errors(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per element of an ``__errors`` column, with the record key."""
    return (df.filter(F.size(_ERR) > 0).select(*key, F.inline(_ERR))
              .select(*key, "column_name", "rule", "error_message", "value"))


def violations(df: DataFrame, key: Sequence[str], checks: Sequence[Check], distinct: bool = True) -> DataFrame:
    """One row per failed (key, column, rule) with the raw value and message.

    Only failing rows are exploded, so the shuffle of the final ``distinct`` (which folds
    identical copies of a record) carries error rows, not the table.
    """
    flagged = with_errors(df.select(*key, *{ch.column for ch in checks} - set(key)), checks)
    rows = (flagged.filter(F.size(_ERR) > 0)
                   .select(*key, F.inline(_ERR)))
    rows = rows.select(*key, "column_name", "rule", "error_message", "value")
    return rows.distinct() if distinct else rows


def split_valid(df: DataFrame, checks: Sequence[Check]) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with their ``__errors`` array) in one pass per consumer."""
    flagged = with_errors(df, checks)
    valid = flagged.filter(F.size(_ERR) == 0).drop(_ERR)
    rejected = flagged.filter(F.size(_ERR) > 0)
    return valid, rejected


def error_summary(violation_rows: DataFrame, record_key: str) -> DataFrame:
    """Rejected records and distinct error messages of a run (both 0 with no violations)."""
    return violation_rows.agg(
        F.count_distinct(record_key).cast("long").alias("error_records"),
        F.count_distinct("error_message").cast("long").alias("distinct_errors"),
    )


def key_violations(df: DataFrame, key: Sequence[str], primary: bool = True) -> DataFrame:
    """Key values held by more than one row, with their row counts; for a primary key also
    rows whose key has a NULL part."""
    dup = df.groupBy(*key).agg(F.count(F.lit(1)).alias("row_count")).filter("row_count > 1")
    if not primary:
        return dup
    null_part = None
    for k in key:
        term = F.col(k).isNull()
        null_part = term if null_part is None else null_part | term
    return dup.unionByName(df.filter(null_part).groupBy(*key).agg(F.count(F.lit(1)).alias("row_count"))).distinct()


def orphans(child: DataFrame, parent: DataFrame, on: Sequence[tuple[str, str]]) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row (a foreign-key check)."""
    parent_keys = parent.select(*[F.col(p).alias(f"__p{i}") for i, (_, p) in enumerate(on)]).distinct()
    cond = None
    present = None
    for i, (c, _) in enumerate(on):
        term = F.col(c) == F.col(f"__p{i}")
        cond = term if cond is None else cond & term
        nn = F.col(c).isNotNull()
        present = nn if present is None else present & nn
    return child.filter(present).join(parent_keys, cond, "left_anti")


def conform(df: DataFrame, ddl: str) -> tuple[DataFrame, list[Check]]:
    """Cast each column to its declared type (matching names without case) and return the
    cast table with one type check per changed column: a non-NULL value whose cast is NULL."""
    from pyspark.sql.types import StructType

    declared = {f.name.lower(): f for f in StructType.fromDDL(ddl).fields}
    cols, checks = [], []
    for name, kind in df.dtypes:
        target = declared.get(name.lower())
        if target is None or target.dataType.simpleString() == kind:
            cols.append(F.col(f"`{name}`"))
            continue
        cast = F.col(f"`{name}`").try_cast(target.dataType)
        cols.append(cast.alias(target.name))
        checks.append(Check(name, "type", F.col(f"`{name}`").isNotNull() & cast.isNull(), K.MSG_TYPE))
    return df.select(*cols), checks


def column_error_table(violation_rows: DataFrame, records: DataFrame, catalog: DataFrame, key: str) -> DataFrame:
    """One row per violation with its record's ``Record_ID`` (from ``records``), see ``link_messages``."""
    return link_messages(violation_rows.join(records.select(key, "Record_ID"), key), catalog)


def link_messages(errors: DataFrame, catalog: DataFrame) -> DataFrame:
    """Errors of records (``Record_ID``) with the rule's error code and the ID of their message:
    the smallest ``Error_Id`` of that text in ``catalog``."""
    codes = F.create_map(*[x for k, v in K.ERROR_CODES.items() for x in (F.lit(k), F.lit(v))])
    message_ids = catalog.groupBy(F.col("Error_Message").alias("error_message")).agg(F.min("Error_Id").alias("Error_Id"))
    return (errors.join(message_ids, "error_message", "left")
                  .select("Record_ID", F.col("column_name").alias("Column_Name"),
                                  F.try_element_at(codes, F.col("rule")).cast("int").alias("Error_Code"),
                                  F.col("Error_Id").cast("long")))
