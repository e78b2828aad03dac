"""Sales agent maintenance: assign, partial patch, guarded delete and
onboarding (a new user and agent together)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstone import schema
from millstone.functions.parsing import clean, errors_array, parse_enum, parse_flag, parse_id, parse_number, supplied
from millstone.functions.permissions import permission_json
from millstone.operators.listings import normalized_email
from millstone.operators.maintenance.common import (
    APPLIED, CONFLICT, INVALID, NOT_FOUND, Change, exists_in, first_applied_delete, is_valid, keep, named_ids, named_status,
    new_ids, outcome, replace_rows, ts,
)
from millstone.operators.maintenance.sales import _deletions
from millstone.sources.tables import Tables

AGENT_COLUMNS = ["id", "user_id", "agent_type", "commission_rate", "is_active", "created_at", "updated_at"]
USER_COLUMNS = ["id", "name", "email", "role", "phone", "access_level", "permissions", "created_at", "updated_at"]


def assign_agents(t: Tables, batch: DataFrame, now: dt.datetime, materialize=None) -> Change:
    """Make existing users active agents (commission 0).

    ``conflict`` when the user already has an agent row or a lower seq in
    the batch assigned them.
    """
    reqs = batch.where(F.col("action") == "assign").select(
        "seq", parse_id("user_id").alias("user_id"),
        parse_enum("agent_type", schema.AGENT_TYPES).alias("agent_type"))
    reqs = exists_in(reqs, "user_id", t.users, "user_known")
    reqs = exists_in(reqs, "user_id", t.sales_agents, "already_agent", table_key="user_id")
    reqs = reqs.withColumn("errors", errors_array([
        ("user_id", F.col("user_id").isNull() | ~F.col("user_known")),
        ("agent_type", F.col("agent_type").isNull())]))
    first = (reqs.where(is_valid() & ~F.col("already_agent")).groupBy("user_id")
             .agg(F.min("seq").alias("first_seq")))
    reqs = reqs.join(first, "user_id", "left")
    wins = is_valid() & (F.col("seq") == F.col("first_seq"))
    status = F.when(~is_valid(), F.lit(INVALID)).when(wins, F.lit(APPLIED)).otherwise(F.lit(CONFLICT))
    reqs = keep(reqs.withColumn("new_id", F.when(wins, new_ids(t.sales_agents))), materialize)
    outcomes = reqs.select(*outcome(status, F.col("errors"), F.col("new_id")))
    created = reqs.where(wins).select(
        F.col("new_id").alias("id"), "user_id", "agent_type", F.lit(0).cast("decimal(5,2)").alias("commission_rate"),
        F.lit(True).alias("is_active"), ts(now).alias("created_at"), ts(now).alias("updated_at"))
    table = t.sales_agents.select(*AGENT_COLUMNS).unionByName(created)
    return Change({"sales_agents": table}, outcomes, created)


def patch_agents(t: Tables, batch: DataFrame, now: dt.datetime, materialize=None) -> Change:
    """Partial edits: each of type, commission rate and active flag takes the
    value of the highest-seq valid patch supplying it, else keeps its value.

    Blank fields are not supplied; 0 and false are values and apply.
    """
    reqs = batch.where(F.col("action") == "patch").select(
        "seq", parse_id("agent_id").alias("target"),
        parse_enum("agent_type", schema.AGENT_TYPES).alias("agent_type"), supplied("agent_type").alias("s_type"),
        parse_number("commission_rate", "decimal(5,2)").alias("commission_rate"),
        supplied("commission_rate").alias("s_rate"),
        parse_flag("is_active").alias("is_active"), supplied("is_active").alias("s_active"))
    reqs = reqs.withColumn("errors", errors_array([
        ("agent_id", F.col("target").isNull()),
        ("agent_type", F.col("s_type") & F.col("agent_type").isNull()),
        ("commission_rate", F.col("s_rate") & F.col("commission_rate").isNull()),
        ("is_active", F.col("s_active") & F.col("is_active").isNull())]))
    reqs = keep(exists_in(reqs, "target", t.sales_agents, "known"), materialize)
    status = F.when(~is_valid(), F.lit(INVALID)).when(~F.col("known"), F.lit(NOT_FOUND)).otherwise(F.lit(APPLIED))
    outcomes = reqs.select(*outcome(status, F.col("errors"), F.col("target")))
    good = reqs.where(is_valid() & F.col("known"))
    latest = good.groupBy(F.col("target").alias("id")).agg(
        F.max_by("agent_type", F.when(F.col("s_type"), F.col("seq"))).alias("p_type"),
        F.max_by("commission_rate", F.when(F.col("s_rate"), F.col("seq"))).alias("p_rate"),
        F.max_by("is_active", F.when(F.col("s_active"), F.col("seq"))).alias("p_active"))
    joined = keep(t.sales_agents.select(*AGENT_COLUMNS).join(latest, "id", "inner"), materialize)
    changed = joined.select(
        "id", "user_id", F.coalesce("p_type", "agent_type").alias("agent_type"),
        F.coalesce("p_rate", "commission_rate").alias("commission_rate"),
        F.coalesce("p_active", "is_active").alias("is_active"), "created_at", ts(now).alias("updated_at"))
    rows = changed.select("id", "user_id", "agent_type", "commission_rate", "is_active", "updated_at")
    return Change({"sales_agents": replace_rows(t.sales_agents, changed, AGENT_COLUMNS)}, outcomes, rows)


def delete_agents(t: Tables, batch: DataFrame, materialize=None) -> Change:
    """Delete agents that no sale names (others are ``blocked``); users stay."""
    outcomes = _deletions(batch, "delete", "agent_id", t.sales_agents, t.sale_records, "sales_agent_id",
                          materialize)
    gone = outcomes.where(F.col("status") == APPLIED).select("id")
    table = t.sales_agents.join(gone, "id", "left_anti").select(*AGENT_COLUMNS)
    return Change({"sales_agents": table}, outcomes, gone)


def onboard_agents(t: Tables, batch: DataFrame, now: dt.datetime, materialize=None) -> Change:
    """Create a user (role agent) and an active agent for each valid form.

    A valid form conflicts when its email, ignoring case and surrounding
    blanks, belongs to an existing user or to a lower-seq applied form.
    ``custom`` access stores the ticked boxes as a permission map.  The two
    new tables come from the same accepted set, so callers write both or
    neither.
    """
    forms = batch.where(F.col("action") == "onboard").select(
        "seq", clean("name").alias("name"), clean("email").alias("email"), clean("phone").alias("phone"),
        parse_enum("access_level", schema.ACCESS_LEVELS).alias("access_level"),
        parse_enum("agent_type", schema.AGENT_TYPES).alias("agent_type"), "granted",
        normalized_email("email").alias("email_key"))
    forms = forms.withColumn("errors", errors_array([
        ("name", F.col("name").isNull()), ("email", F.col("email").isNull()), ("phone", F.col("phone").isNull()),
        ("access_level", F.col("access_level").isNull()), ("agent_type", F.col("agent_type").isNull())]))
    known = t.users.select(normalized_email("email").alias("email_key")).where(F.col("email_key").isNotNull()) \
        .distinct().withColumn("taken", F.lit(True))
    forms = forms.join(known, "email_key", "left").withColumn("taken", F.coalesce("taken", F.lit(False)))
    first = (forms.where(is_valid() & ~F.col("taken")).groupBy("email_key").agg(F.min("seq").alias("first_seq")))
    forms = forms.join(first, "email_key", "left")
    wins = is_valid() & (F.col("seq") == F.col("first_seq"))
    forms = forms.withColumn("user_id", F.when(wins, new_ids(t.highest.get("users", t.users)))) \
        .withColumn("agent_id", F.when(wins, new_ids(t.highest.get("sales_agents", t.sales_agents)))) \
        .withColumn("permissions", F.when(F.col("access_level") == "custom",
                                          permission_json(F.coalesce("granted", F.array().cast("array<string>")))))
    forms = keep(forms, materialize)
    status = F.when(~is_valid(), F.lit(INVALID)).when(wins, F.lit(APPLIED)).otherwise(F.lit(CONFLICT))
    outcomes = forms.select(
        "seq", F.col("agent_id").alias("id"), status.alias("status"), "errors", "user_id", "agent_id",
        "permissions")
    accepted = forms.where(wins)
    new_users = accepted.select(
        F.col("user_id").alias("id"), "name", "email", F.lit("agent").alias("role"), "phone", "access_level",
        "permissions", ts(now).alias("created_at"), ts(now).alias("updated_at"))
    new_agents = accepted.select(
        F.col("agent_id").alias("id"), "user_id", "agent_type", F.lit(0).cast("decimal(5,2)").alias("commission_rate"),
        F.lit(True).alias("is_active"), ts(now).alias("created_at"), ts(now).alias("updated_at"))
    tables = {
        "users": t.users.select(*USER_COLUMNS).unionByName(new_users),
        "sales_agents": t.sales_agents.select(*AGENT_COLUMNS).unionByName(new_agents),
    }
    return Change(tables, outcomes, outcomes, {"new_users": new_users, "new_agents": new_agents})


def _free_from(t: Tables, forms: DataFrame) -> DataFrame:
    """user_id and the seq from which the user has no agent row, for users whose agents the batch deletes."""
    gone = forms.where(F.col("action") == "delete").select(
        F.col("agent_id").alias("id"), F.when(F.col("seq") == F.col("delete_seq"), F.col("seq")).alias("deleted_at"))
    gone = gone.where("deleted_at is not null")
    held = t.sales_agents.select("id", "user_id").join(gone, "id", "left").groupBy("user_id")
    return held.agg(F.when(F.count("*") == F.count("deleted_at"), F.max("deleted_at")).alias("free_from")).withColumn(
        "has_agent", F.lit(True))


def apply_agent_requests(t: Tables, batch: DataFrame, now: dt.datetime, materialize=None) -> Change:
    """Apply a mixed batch (assign, patch, delete, onboard) in seq order.

    Each request is judged like the single-action jobs do, on the agents and users that
    lower seqs left: a user whose agent was deleted can be assigned again.  The changed
    agents carry ``present``; new users are in ``extra``.
    """
    typed = batch.select(
        "seq", "action", parse_id("agent_id").alias("agent_id"), parse_id("user_id").alias("user_id"),
        parse_enum("agent_type", schema.AGENT_TYPES).alias("agent_type"), supplied("agent_type").alias("s_type"),
        parse_number("commission_rate", "decimal(5,2)").alias("commission_rate"),
        supplied("commission_rate").alias("s_rate"),
        parse_flag("is_active").alias("is_active"), supplied("is_active").alias("s_active"))
    typed = exists_in(typed, "user_id", t.known("users"), "user_known")
    typed = exists_in(typed, "agent_id", t.known("sales_agents"), "known")
    sellers = t.sale_records.join(named_ids(batch, "agent_id", "sales_agent_id", materialize), "sales_agent_id", "left_semi")
    typed = exists_in(typed, "agent_id", sellers.select("sales_agent_id").distinct(), "blocked", table_key="sales_agent_id")
    rules = {
        "assign": [("user_id", F.col("user_id").isNull() | ~F.col("user_known")),
                   ("agent_type", F.col("agent_type").isNull())],
        "patch": [("agent_id", F.col("agent_id").isNull()),
                  ("agent_type", F.col("s_type") & F.col("agent_type").isNull()),
                  ("commission_rate", F.col("s_rate") & F.col("commission_rate").isNull()),
                  ("is_active", F.col("s_active") & F.col("is_active").isNull())],
        "delete": [("agent_id", F.col("agent_id").isNull())],
    }
    errors = F.array(F.lit("action"))
    for action, checks in rules.items():
        errors = F.when(F.col("action") == action, errors_array(checks)).otherwise(errors)
    # Onboarding creates users and their agents, which no request of the batch names.
    forms = typed.where(F.col("action") != "onboard").withColumn("errors", errors)
    forms = keep(first_applied_delete(forms, "agent_id"), materialize)

    assigns = F.col("action") == "assign"
    forms = forms.join(_free_from(t, forms), "user_id", "left")
    free = F.col("has_agent").isNull() | F.coalesce(F.col("seq") > F.col("free_from"), F.lit(False))
    first = forms.where(assigns & is_valid() & free).groupBy("user_id").agg(F.min("seq").alias("first_seq"))
    forms = forms.join(first, "user_id", "left")
    wins = F.when(F.col("seq") == F.col("first_seq"), F.lit(APPLIED)).otherwise(F.lit(CONFLICT))
    status = F.when(assigns & is_valid(), wins).otherwise(named_status(~F.col("known")))
    new_id = new_ids(t.highest.get("sales_agents", t.sales_agents))
    forms = forms.withColumn("status", status)
    done = F.col("status") == APPLIED
    forms = keep(forms.withColumn("id", F.when(done, F.when(assigns, new_id).otherwise(F.col("agent_id")))), materialize)

    onboarded = onboard_agents(t, batch, now, materialize)
    fixed = [ts(now).alias("created_at"), ts(now).alias("updated_at")]
    created = forms.where(done & assigns).select(
        "id", "user_id", "agent_type", F.lit(0).cast("decimal(5,2)").alias("commission_rate"),
        F.lit(True).alias("is_active"), *fixed).unionByName(onboarded.extra["new_agents"])
    patches = forms.where(done & (F.col("action") == "patch") & F.col("delete_seq").isNull())
    given = {"agent_type": "s_type", "commission_rate": "s_rate", "is_active": "s_active"}
    latest = patches.groupBy("id").agg(*[
        F.max_by(c, F.when(F.col(flag), F.col("seq"))).alias(f"_{c}") for c, flag in given.items()])
    agents = t.sales_agents.select(*AGENT_COLUMNS)
    patched = agents.join(latest, "id").select(
        "id", "user_id", *[F.coalesce(f"_{c}", c).alias(c) for c in given], "created_at", ts(now).alias("updated_at"))
    deleted = agents.join(forms.where(done & (F.col("action") == "delete")).select("id"), "id", "left_semi")
    rows = created.unionByName(patched).withColumn("present", F.lit(True)).unionByName(
        deleted.withColumn("present", F.lit(False)))
    outcomes = forms.select("seq", "action", "id", "status", "errors").unionByName(
        onboarded.outcomes.select("seq", F.lit("onboard").alias("action"), "id", "status", "errors"))
    new_users = onboarded.extra["new_users"].withColumn("present", F.lit(True))
    return Change({}, outcomes, rows, {"users": new_users})
