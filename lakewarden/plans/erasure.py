"""Resolve the IDs covered by erasure requests and find the rows that contain them.

Erased IDs are stored as SHA-256 digests. This is enough to resume an interrupted erasure and to
detect a person's rows if they are resent, without retaining a plaintext list of requesters.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    expr,
    lit,
    nullif,
    posexplode,
    sha2,
    try_element_at,
)

from lakewarden.operators.cleaning import filter_not_null
from lakewarden.operators.components import find_reachable_nodes
from lakewarden.operators.joins import union_all
from lakewarden.operators.keysets import KeySet, key_set
from lakewarden.sources.scratch import materialize
from lakewarden.sources.tables import partition_path_sql

# Each ID type is its own namespace: equal values of different types are unrelated.
PERSON, ACCOUNT, ORDER = KINDS = ("customer_unique_id", "customer_id", "order_id")

DIGEST_COLUMN = "id_digest"

# Report ID columns that never identify a person, an account or an order.
_NON_PERSONAL_ID_COLUMNS = (
    "product_id",
    "seller_id",
    "event_id",
    "run_id",
    "version_id",
)


def hash_id(id_type: str, value: Column | None = None) -> Column:
    """Hash `value`, which defaults to the `id_type` column. Null or empty IDs yield null."""
    value = col(id_type) if value is None else value
    return sha2(concat(lit(f"{id_type}:"), nullif(value, lit(""))), 256)


def erased_ids(
    customers: DataFrame,
    orders: DataFrame,
    requests: DataFrame,
    previous_digests: DataFrame,
    run_date: date,
) -> DataFrame:
    """Return the digests of the requesters, all transitively linked IDs, and their orders.

    `customers` and `orders` are raw rows, including invalid ones. `previous_digests` holds the
    digests from earlier erasures, whose links are also traversed.
    """
    due_requests = requests.filter(col("request_date") <= run_date)
    requested_digests = due_requests.select(hash_id(PERSON).alias(DIGEST_COLUMN))
    edges = filter_not_null(customers, [ACCOUNT, PERSON]).select(
        hash_id(ACCOUNT).alias("left"), hash_id(PERSON).alias("right")
    )
    linked_digests = materialize(
        find_reachable_nodes(
            edges, requested_digests.union(previous_digests).toDF("node")
        ).toDF(DIGEST_COLUMN)
    )
    account_orders = orders.select(
        hash_id(ACCOUNT).alias(DIGEST_COLUMN), hash_id(ORDER).alias("order")
    )
    with key_set(linked_digests, [DIGEST_COLUMN]) as linked_keys:
        order_digests = materialize(
            linked_keys.within(account_orders).select("order").dropna()
        )
    return union_all([linked_digests, order_digests.toDF(DIGEST_COLUMN)]).distinct()


def get_id_digests(df: DataFrame, *, under_any_name: bool = False) -> list[Column]:
    """Return a digest expression for each ID that `df` can hold in a column or quarantined record.

    Reports store IDs under names such as `key_id`. With `under_any_name`, other string columns
    named `id` or `*_id` are hashed as every ID type, unless they are known to be non-personal.
    """
    dtypes = dict(df.dtypes)
    digests = [hash_id(id_type) for id_type in KINDS if dtypes.get(id_type) == "string"]
    if dtypes.get("record", "").startswith("map"):
        digests += [
            hash_id(id_type, try_element_at("record", lit(id_type)))
            for id_type in KINDS
        ]
    for name in (
        sorted(dtypes.keys() - {*KINDS, *_NON_PERSONAL_ID_COLUMNS})
        if under_any_name
        else ()
    ):
        if dtypes[name] == "string" and f"_{name}".lower().endswith("_id"):
            digests += [hash_id(id_type, col(f"`{name}`")) for id_type in KINDS]
    return digests


def exclude_erased_rows(
    df: DataFrame, erased_keys: KeySet, digests: Sequence[Column] = ()
) -> DataFrame:
    """Drop rows where any of `digests` is in `erased_keys`. By default, check every ID in `df`."""
    digests = digests or get_id_digests(df)
    if erased_keys.sieve and digests:
        # Split the rows once for all IDs, because each split scans the input twice.
        flag_cols, flagged = [f"_passes_{index}" for index in range(len(digests))], df
        for flag_col, digest in zip(flag_cols, digests):
            flagged = erased_keys.sieve.mark(
                flagged.withColumn(DIGEST_COLUMN, digest), flag_col
            ).drop(DIGEST_COLUMN)
        might_match = expr(" OR ".join(flag_cols))
        unmatched, candidates = (
            flagged.filter(condition).drop(*flag_cols)
            for condition in (~might_match, might_match)
        )
        return unmatched.unionByName(
            exclude_erased_rows(candidates, replace(erased_keys, sieve=None), digests)
        )
    for digest in digests:
        df = erased_keys.outside(df.withColumn(DIGEST_COLUMN, digest)).drop(
            DIGEST_COLUMN
        )
    return df


def find_erased(
    df: DataFrame,
    erased_keys: KeySet,
    digests: Sequence[Column],
    partition_cols: Sequence[str],
) -> tuple[list[Column], list[str]]:
    """Return the `digests` that match an erased ID and the affected partitions, in a single scan."""
    if not digests:
        return [], []
    exploded_digests = posexplode(array(*digests)).alias("place", DIGEST_COLUMN)
    matches = erased_keys.within(
        df.select(
            expr(partition_path_sql(partition_cols)).alias("folder"), exploded_digests
        )
    )
    indices, partition_paths = matches.agg(
        collect_set("place"), collect_set("folder")
    ).first()
    return [digests[index] for index in indices], sorted(partition_paths)
