"""Access scopes: which entries a user may export.

Scopes for user ``u``:

* ``public``: published and not under embargo;
* ``user``: ``u`` is the main author;
* ``shared``: ``user``, or ``u`` is listed among the viewers;
* ``visible``: ``public`` or ``shared``;
* ``staging``: ``shared`` and not published.

A null never grants access. This is a row filter for building exports, not a
security boundary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entryflow.functions.paths import literal, quote_name

SCOPES = ("public", "visible", "shared", "user", "staging")


@dataclass(frozen=True)
class AccessColumns:
    """Names of the columns that decide access; configurable per corpus."""

    main_author: str = "main_author"
    viewers: str = "viewers"
    published: str = "published"
    with_embargo: str = "with_embargo"


DEFAULT_ACCESS = AccessColumns()


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def is_public(cols: AccessColumns = DEFAULT_ACCESS) -> Column:
    return _true(F.col(cols.published) & ~F.col(cols.with_embargo))


def is_unpublished(cols: AccessColumns = DEFAULT_ACCESS) -> Column:
    return _true(~F.col(cols.published))


def scope_condition(scope: str, user: str | None, cols: AccessColumns = DEFAULT_ACCESS) -> str:
    """``scope_predicate`` as SQL text, which is quick to build for many users at once."""
    if scope not in SCOPES:
        raise ValueError(f"unknown owner scope {scope!r}; expected one of {SCOPES}")
    main_author, viewers, published, with_embargo = (
        name if "`" in name else ".".join(map(quote_name, name.split(".")))
        for name in (cols.main_author, cols.viewers, cols.published, cols.with_embargo)
    )
    public = f"({published} AND NOT {with_embargo})"
    if scope == "public":
        return public
    own = f"{main_author} = {literal(user)}"
    shared = f"({own} OR array_contains({viewers}, {literal(user)}))"
    if scope == "user":
        return own
    if scope == "shared":
        return shared
    if scope == "visible":
        return f"({public} OR {shared})"
    return f"({shared} AND NOT {published})"


def scope_predicate(
    scope: str, user: str | None, cols: AccessColumns = DEFAULT_ACCESS
) -> Column:
    """A filter condition for the entries in ``scope`` for ``user``.

    It may be null, which a filter takes as false: a null never grants access.
    To store it as a flag, wrap it in ``coalesce``.
    """
    return F.expr(scope_condition(scope, user, cols))


def filter_owner(
    entries: DataFrame, user: str | None, scope: str, cols: AccessColumns = DEFAULT_ACCESS
) -> DataFrame:
    """Keep the entries in ``scope`` for ``user``."""
    return entries.where(scope_predicate(scope, user, cols))


def owner_scope_counts(
    entries: DataFrame,
    accounts: DataFrame,
    user_column: str = "user_id",
    cols: AccessColumns = DEFAULT_ACCESS,
) -> DataFrame:
    """For every account, the number of entries each scope would export.

    No account-by-entry pairs are formed. Each entry is expanded to the set of
    users it is shared with (its main author and distinct viewers), counted
    per user with a map-side combined aggregation, and joined to the accounts;
    the public count is one global number.
    """
    flagged = entries.select(
        F.col(cols.main_author).alias("__author"),
        F.array_distinct(
            F.concat(
                F.array(F.col(cols.main_author)),
                F.coalesce(F.col(cols.viewers), F.array().cast("array<string>")),
            )
        ).alias("__users"),
        is_public(cols).alias("__public"),
        is_unpublished(cols).alias("__unpublished"),
    )
    public_total = flagged.agg(F.count_if(F.col("__public")).alias("n")).first()["n"]
    per_user = (
        flagged.select(
            F.explode("__users").alias("__u"), "__author", "__public", "__unpublished"
        )
        .where(F.col("__u").isNotNull())
        .groupBy("__u")
        .agg(
            F.count_if(_true(F.col("__author") == F.col("__u"))).alias("user"),
            F.count(F.lit(1)).alias("shared"),
            F.count_if(~F.col("__public")).alias("shared_not_public"),
            F.count_if(F.col("__unpublished")).alias("staging"),
        )
    )
    users = accounts.select(F.col(user_column).alias(user_column)).distinct()
    joined = users.join(per_user, users[user_column] == per_user["__u"], "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        F.col(user_column),
        F.lit(public_total).cast("bigint").alias("public"),
        F.coalesce(F.col("user"), zero).alias("user"),
        F.coalesce(F.col("shared"), zero).alias("shared"),
        (F.lit(public_total) + F.coalesce(F.col("shared_not_public"), zero))
        .cast("bigint")
        .alias("visible"),
        F.coalesce(F.col("staging"), zero).alias("staging"),
    )
