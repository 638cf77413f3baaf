"""Upserts between DataFrames. Both sides must be unique on the merge keys, so the joins have no key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_new_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Return the ``source`` rows whose key is not in ``target``."""
    return source.join(target.select(*keys), list(keys), "left_anti").select(
        *source.columns
    )


def insert_new(
    target: DataFrame, source: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Append the ``source`` rows with new keys, leaving all ``target`` rows unchanged."""
    return target.unionByName(find_new_rows(target, source, keys))


def update_matched(
    target: DataFrame, source: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Replace ``target`` rows with their matching ``source`` rows, without inserting new ones."""
    row = F.struct(*target.columns)
    joined = target.join(source.select(*keys, row.alias("_new")), list(keys), "left")
    return joined.select(F.coalesce("_new", row).alias("row")).select("row.*")


def upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Overwrite every column of matched rows, even with nulls, insert new rows and keep the rest."""
    return insert_new(source, target, keys).select(*target.columns)


def rows_retained_by_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] = ("id",),
    version_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the ``target`` rows that an upsert would not replace.

    With ``version_columns``, a row is replaced only by a strictly greater version. Nulls sort lowest.
    """
    replace_conditions = [target[key] == source[key] for key in keys]
    if version_columns:
        replace_conditions.append(
            F.struct(*[source[name] for name in version_columns])
            > F.struct(*[target[name] for name in version_columns])
        )
    return target.join(source, replace_conditions, "left_anti")


def changes(
    target: DataFrame, source: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Preview an upsert by adding ``change_kind`` and, for updates, ``changed_columns`` to each ``source`` row."""
    value_columns = sorted(name for name in target.columns if name not in keys)
    joined = source.join(
        target.select(*keys, F.struct(*value_columns).alias("_stored")),
        list(keys),
        "left",
    )
    changed_columns = F.concat_ws(
        ",",
        *[
            F.when(~F.col(name).eqNullSafe(F.col("_stored")[name]), name)
            for name in value_columns
        ],
    )
    is_new = F.col("_stored").isNull()
    is_changed = F.col("_differing") != ""
    return joined.withColumn("_differing", changed_columns).select(
        *source.columns,
        F.when(is_new, "insert")
        .when(is_changed, "update")
        .otherwise("unchanged")
        .alias("change_kind"),
        F.when(~is_new & is_changed, F.col("_differing")).alias("changed_columns"),
    )
