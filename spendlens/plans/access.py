"""Report entitlements from access grants.

Grants are (email, client, account, role) rows with an ``__all__`` wildcard.
Access is denied by default: a user sees only what an active grant allows.
The user key is the trimmed, lower-cased email.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.operators.latest import first_of
from spendlens.operators.scalars import with_scalars

ALL = "__all__"


def user_key(c: str = "email") -> Column:
    return F.lower(F.trim(F.col(c)))


def _grant_is_admin() -> Column:
    return (F.col("role") == "admin") | (F.col("client_id") == ALL)


def _fold(grants: DataFrame) -> DataFrame:
    return grants.groupBy(user_key().alias("email")).agg(
        F.bool_or(_grant_is_admin()).alias("is_admin"),
        F.bool_or(F.col("role") == "editor").alias("_editor"),
        F.array_sort(F.collect_set("client_id")).alias("clients"),
        F.array_sort(F.collect_set("account_id")).alias("accounts"),
        F.min("telegram_chat_id").alias("telegram_chat_id"),
    )


def _role() -> Column:
    return F.when(F.col("is_admin"), "admin").when(F.col("_editor"), "editor").otherwise("viewer")


def user_entitlements(grants: DataFrame) -> DataFrame:
    """Per user: role, admin flag and the sorted clients and accounts of active grants."""
    folded = _fold(grants.where(F.col("is_active")))
    return folded.select("email", _role().alias("role"), "is_admin", "clients", "accounts")


def visible_rows(df: DataFrame, grants: DataFrame, email: str) -> DataFrame:
    """The rows of df (with client_id and account_id) one user may see.

    Admins see every row. Otherwise a row is visible when an active grant of
    the user names its client and its account or ``__all__``. The
    semi joins keep df's rows as they are, repeats included, and never
    multiply them.
    """
    mine = grants.where(F.col("is_active") & (user_key() == F.lit(email.strip().lower())))
    admin = mine.agg(F.bool_or(_grant_is_admin()).alias("_admin"))
    allowed = with_scalars(mine, admin).where(~F.col("_admin")).select(
        F.col("client_id").alias("_g_client"), F.col("account_id").alias("_g_account")
    ).distinct()
    by_grant = df.join(
        allowed,
        (df["client_id"] == F.col("_g_client")) & ((F.col("_g_account") == ALL) | (F.col("_g_account") == df["account_id"])),
        "left_semi",
    )
    admin_marker = admin.where(F.col("_admin")).select(F.lit(1).alias("_one"))
    by_admin = df.withColumn("_one", F.lit(1)).join(F.broadcast(admin_marker), "_one", "left_semi").drop("_one")
    return by_grant.unionByName(by_admin)


def digest_recipients(grants: DataFrame) -> DataFrame:
    """One digest profile per chat id, admins first, then the smallest email.

    Users come from active grants that carry a chat id; a user's chat id is
    the smallest on those grants. ``emails_sharing`` counts the users behind
    each chat id.
    """
    users = _fold(grants.where(F.col("is_active") & F.col("telegram_chat_id").isNotNull()))
    profile = [F.col("email"), F.col("is_admin"), F.col("clients"), F.col("accounts")]
    per_chat = users.groupBy("telegram_chat_id").agg(
        first_of([~F.col("is_admin"), F.col("email")], profile).alias("_p"),
        F.count(F.lit(1)).alias("emails_sharing"),
    )
    return per_chat.select(
        "telegram_chat_id", "_p.email", "_p.is_admin", "_p.clients", "_p.accounts", "emails_sharing"
    )
