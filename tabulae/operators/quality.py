"""Data-quality audits and cleaning steps for any DataFrame.

Audits are global aggregates: every task folds its rows into one partial row,
so the single final merge sees one row per task whatever the table size.
Distinct counts are computed as separate aggregates over only the columns they
need, rather than as several DISTINCT aggregates in one pass (which Spark
would evaluate by expanding every input row once per distinct key).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text timestamps accepted by the cleaning step.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def null_counts(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """One row: for each ``output name -> column``, how many rows hold NULL there.

    Counts are sums, so an empty table gives NULLs, as SQL's SUM does.
    """
    return df.agg(*[F.sum(F.col(col).isNull().cast("long")).alias(name) for name, col in columns.items()])


def key_audit(df: DataFrame, key: str, total_name: str = "total_rows", distinct_name: str = "distinct_keys") -> DataFrame:
    """Total rows beside the number of different non-NULL ``key`` values."""
    return df.agg(F.count(F.lit(1)).alias(total_name), F.count_distinct(key).alias(distinct_name))


def negative_rows(df: DataFrame, column: str) -> DataFrame:
    """Whole rows whose ``column`` is below zero; zero and NULL are not flagged."""
    return df.where(F.col(column) < 0)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Rows left after removing those equal in every column (NULL equals NULL).
    Rows that share a business key but differ anywhere else all stay."""
    return df.distinct()


def cast_timestamps(df: DataFrame, columns: Sequence[str], strict: bool = False) -> DataFrame:
    """Cast ``columns`` to session-zone timestamps, keeping names and positions.

    Zone-less timestamps keep their wall-clock value.  Text must read
    ``yyyy-MM-dd HH:mm:ss``; malformed or impossible values become NULL, or
    raise when ``strict``.
    """
    wanted = set(columns)
    out = []
    for field in df.schema.fields:
        col = F.col(f"`{field.name}`")
        if field.name in wanted:
            if isinstance(field.dataType, T.StringType):
                fmt = F.lit(TIMESTAMP_TEXT_FORMAT)
                col = F.to_timestamp(col, fmt) if strict else F.try_to_timestamp(col, fmt)
                col = col.cast("timestamp")
            else:
                col = col.cast("timestamp")
        out.append(col.alias(field.name))
    return df.select(*out)


def _metric_rows(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Turn a one-row frame of counts into (metric, value) rows, NULL as 0."""
    stacked = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("metric"), F.coalesce(F.col(n).cast("long"), F.lit(0)).alias("value"))
                    for n in names
                ]
            )
        ).alias("m")
    )
    return stacked.select("m.metric", "m.value")


def quality_report(
    df: DataFrame,
    null_columns: Sequence[str],
    key: str,
    non_negative: str,
    copy_key: str | None = None,
) -> DataFrame:
    """The audit as (metric, value) rows: total_rows, null_<column> for each of
    ``null_columns``, distinct_<key>, distinct_rows and negative_<col>_rows.
    All values are counts, 0 on an empty table.

    ``copy_key`` names a column for which equal values are promised to mark
    exact copies; distinct rows are then counted on it alone instead of on
    every column.
    """
    base = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in null_columns],
        F.count_if(F.col(non_negative) < 0).alias(f"negative_{non_negative}_rows"),
    )
    keys = df.agg(F.count_distinct(key).alias(f"distinct_{key}"))
    if copy_key is None:
        rows = dedup_rows(df).agg(F.count(F.lit(1)).alias("distinct_rows"))
    else:
        rows = df.agg(F.count_distinct(copy_key).alias("distinct_rows"))
    names = ["total_rows", *[f"null_{c}" for c in null_columns], f"negative_{non_negative}_rows"]
    return (
        _metric_rows(base, names)
        .unionByName(_metric_rows(keys, [f"distinct_{key}"]))
        .unionByName(_metric_rows(rows, ["distinct_rows"]))
    )


def metric_rows(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Public form of the one-row-to-(metric, value) reshaping."""
    return _metric_rows(df, names)
