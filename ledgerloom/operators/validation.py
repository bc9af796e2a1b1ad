"""Flag every row of a table with the names of the rules it breaks.

Row-local rules (NULL key, required columns, widths, allowed values) are
plain expressions. Repeated keys are counted where the rows of a key meet;
such a group spills to disk if it is large. Shared unique values and
references without a parent are found on their column alone and joined back.
Tasks are as many as the size of the table asks for.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.dimensions import broadcast_if_small
from ledgerloom.session import tasks_for


def _repeated_values(df: DataFrame, column: str, flag: str) -> DataFrame:
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(F.col(column).alias(f"_v_{flag}"), F.lit(True).alias(flag))
    )


def flag_rules(
    df: DataFrame,
    key: str,
    row_rules: Mapping[str, Column] | None = None,
    unique: Sequence[str] = (),
    references: Sequence[tuple[str, DataFrame, str]] = (),
) -> DataFrame:
    """The rows of the table ``df`` with ``rules``: the sorted names of the
    rules each row breaks. Exact repeated rows collapse to one first.

    ``row_rules`` maps a rule name to a boolean column that is true when the
    rule is broken. ``key_null:<key>`` and ``key_repeated:<key>`` are always
    checked; ``unique`` columns compare NULL equal to NULL; ``references``
    are ``(column, parent, parent_column)`` and a NULL reference passes.
    """
    flags: dict[str, Column] = {f"key_null:{key}": F.col(key).isNull()}
    flags.update(row_rules or {})
    tasks = tasks_for(df)
    raw, df = df, df.repartition(tasks, key).distinct()
    out = df
    extra: list[tuple[str, str]] = []

    same_key = F.count(F.lit(1)).over(Window.partitionBy(key))
    out = out.withColumn("_rep_key", F.col(key).isNotNull() & (same_key > 1))
    extra.append((f"key_repeated:{key}", "_rep_key"))

    for i, column in enumerate(unique):
        flag = f"_uniq_{i}"
        shared = _repeated_values(df, column, flag)
        out = out.join(shared, out[column].eqNullSafe(shared[f"_v_{flag}"]), "left").drop(f"_v_{flag}")
        extra.append((f"unique:{column}", flag))

    for i, (column, parent, parent_column) in enumerate(references):
        flag = f"_ref_{i}"
        value = f"_v_{flag}"
        spread = max(tasks, tasks_for(parent))
        parents = parent.select(F.col(parent_column).alias(value)).repartition(spread, value)
        named = raw.select(F.col(column).alias(value)).where(F.col(value).isNotNull())
        missing = named.repartition(spread, value).distinct()
        missing = missing.join(parents, value, "left_anti").withColumn(flag, F.lit(True)).checkpoint()
        out = out.join(broadcast_if_small(missing), out[column] == missing[value], "left").drop(value)
        extra.append((f"orphan:{column}", flag))

    for rule, flag in extra:
        flags[rule] = F.coalesce(F.col(flag), F.lit(False))
    names = [F.when(test, F.lit(rule)) for rule, test in sorted(flags.items())]
    rules = F.filter(F.array(*names), lambda x: x.isNotNull())
    return out.withColumn("rules", rules).drop(*(flag for _, flag in extra))


def width_rules(widths: Mapping[str, int]) -> dict[str, Column]:
    """``width:<column>`` rules: text longer than its declared width."""
    return {f"width:{c}": F.char_length(F.col(c)) > w for c, w in widths.items()}


def domain_rules(allowed: Mapping[str, Sequence[str]]) -> dict[str, Column]:
    """``domain:<column>`` rules: a non-NULL value outside its allowed list."""
    return {
        f"domain:{c}": F.col(c).isNotNull() & ~F.col(c).isin(*values) for c, values in allowed.items()
    }


def not_null_rules(columns: Sequence[str]) -> dict[str, Column]:
    """``not_null:<column>`` rules for required columns."""
    return {f"not_null:{c}": F.col(c).isNull() for c in columns}


def rule_counts(flagged: DataFrame, table: str) -> DataFrame:
    """Rows breaking each rule: ``table_name, rule, violations``."""
    return (
        flagged.where(F.size("rules") > 0)
        .select(F.explode("rules").alias("rule"))
        .groupBy("rule")
        .agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit(table).alias("table_name"), "rule", "violations")
    )
