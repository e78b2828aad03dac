"""Back-office permissions.

An account's access level decides what it may do on each page: ``full``
allows everything, ``view`` only viewing, ``edit`` viewing, adding and
editing, and ``custom`` exactly what its stored JSON map (page -> action ->
boolean) grants.  Anything else denies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millstone.schema import PERMISSION_ACTIONS, PERMISSION_PAGES

# Actions each fixed access level allows.
LEVEL_ACTIONS = {"full": PERMISSION_ACTIONS, "view": ("view",), "edit": ("view", "add", "edit")}


def permission_json(granted: Column) -> Column:
    """JSON object page -> action -> boolean from ticked ``<page>_<action>`` boxes."""
    pages = [
        F.struct(*[F.coalesce(F.array_contains(granted, f"{p}_{a}"), F.lit(False)).alias(a)
                   for a in PERMISSION_ACTIONS]).alias(p)
        for p in PERMISSION_PAGES
    ]
    return F.to_json(F.struct(*pages))


def effective_permissions(users: DataFrame) -> DataFrame:
    """One allow/deny row per user, page and action.

    The permission text is parsed once per user; each of the 24 fixed
    (page, action) paths is read from it and counts only when it is the JSON
    literal ``true``.  Null, empty or malformed text, a missing page or
    action, or any other value denies.  The pairs are expanded per user with
    an inline array, so no join is involved.
    """
    level = F.col("access_level")
    pairs = []
    for page in PERMISSION_PAGES:
        for action in PERMISSION_ACTIONS:
            value = F.expr(f"to_json(try_variant_get(try_parse_json(permissions), '$.{page}.{action}'))")
            custom = F.coalesce(value == F.lit("true"), F.lit(False))
            allowed = F.when(level == "full", F.lit(True))
            for lvl in ("view", "edit"):
                allowed = allowed.when(level == lvl, F.lit(action in LEVEL_ACTIONS[lvl]))
            allowed = allowed.when(level == "custom", custom).otherwise(F.lit(False))
            pairs.append(F.struct(F.lit(page).alias("page"), F.lit(action).alias("action"),
                                  allowed.alias("allowed")))
    return users.select(F.col("id").alias("user_id"), F.explode(F.array(*pairs)).alias("p")).select(
        "user_id", "p.page", "p.action", "p.allowed")
