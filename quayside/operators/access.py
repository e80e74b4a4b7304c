"""Access reconciliation: desired users and groups against a directory snapshot.

The desired state is a list of ``(email, groups[])``; the directory is three
snapshots (users, groups, paged group-member lists). Reconciling them is a set
difference, so every decision here is a semi, anti or equi-join on normalised
names — no per-user calls. The plan is additive only: nothing is ever removed.

Emails and group names are compared, and output, trimmed and lower-cased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.joins import bounded_broadcast
from quayside.functions.names import normalized
from quayside.sources.tables import read_table


# --------------------------------------------------------------------------- building blocks


def desired_memberships(desired_access: DataFrame) -> DataFrame:
    """One row per distinct (email, group_name) some desired row asks for."""
    return (
        desired_access.select(normalized("email").alias("email"), F.explode("groups").alias("g"))
        .select("email", normalized("g").alias("group_name"))
        .where(F.col("group_name").isNotNull() & (F.col("group_name") != ""))
        .distinct()
    )


def desired_emails(desired_access: DataFrame) -> DataFrame:
    """Distinct non-empty desired emails, including users asking for no group."""
    return (
        desired_access.select(normalized("email").alias("email"))
        .where(F.col("email").isNotNull() & (F.col("email") != ""))
        .distinct()
    )


def user_ids_by_name(directory_users: DataFrame) -> DataFrame:
    """Normalised user name -> smallest user id (the first match wins)."""
    return directory_users.groupBy(normalized("user_name").alias("email")).agg(
        F.min("user_id").alias("user_id")
    )


def group_ids_by_name(directory_groups: DataFrame) -> DataFrame:
    """Normalised display name -> smallest group id."""
    return directory_groups.groupBy(normalized("display_name").alias("group_name")).agg(
        F.min("group_id").alias("group_id")
    )


def current_memberships(group_members: DataFrame) -> DataFrame:
    """Distinct (group_id, user_id) over every page of every group's member list."""
    return (
        group_members.select("group_id", F.explode("members").alias("m"))
        .select("group_id", F.col("m.value").alias("user_id"))
        .distinct()
    )


def _resolved_pairs(desired_access, directory_users, directory_groups) -> DataFrame:
    pairs = desired_memberships(desired_access)
    users = user_ids_by_name(directory_users)
    groups = bounded_broadcast(group_ids_by_name(directory_groups))
    return pairs.join(users, "email", "left").join(groups, "group_name", "left").select(
        "email", "group_name", "user_id", "group_id"
    )


# --------------------------------------------------------------------------- queries


def users_to_create(desired_access: DataFrame, directory_users: DataFrame) -> DataFrame:
    """Desired emails with no directory account (inactive accounts count as existing)."""
    existing = directory_users.select(normalized("user_name").alias("email"))
    return desired_emails(desired_access).join(existing, "email", "left_anti")


def groups_to_create(desired_access: DataFrame, directory_groups: DataFrame) -> DataFrame:
    """Groups some desired user lists that no directory group is named."""
    existing = bounded_broadcast(directory_groups.select(normalized("display_name").alias("group_name")))
    wanted = desired_memberships(desired_access).select("group_name").distinct()
    return wanted.join(existing, "group_name", "left_anti")


def resolve_principal_ids(desired_access, directory_users, directory_groups) -> DataFrame:
    """Each desired user and group name with its existing id, or null when to be created."""
    users = desired_emails(desired_access).join(user_ids_by_name(directory_users), "email", "left")
    groups = (
        desired_memberships(desired_access)
        .select("group_name")
        .distinct()
        .join(bounded_broadcast(group_ids_by_name(directory_groups)), "group_name", "left")
    )
    return users.select(
        F.lit("user").alias("principal_type"), F.col("email").alias("name"), F.col("user_id").alias("principal_id")
    ).unionByName(
        groups.select(
            F.lit("group").alias("principal_type"),
            F.col("group_name").alias("name"),
            F.col("group_id").alias("principal_id"),
        )
    )


def existing_memberships(desired_access, directory_users, directory_groups, group_members) -> DataFrame:
    """Desired memberships that already hold: both principals exist and the member is listed."""
    pairs = _resolved_pairs(desired_access, directory_users, directory_groups)
    return pairs.join(current_memberships(group_members), ["group_id", "user_id"], "left_semi").select(
        "email", "group_name", "user_id", "group_id"
    )


def memberships_to_add(desired_access, directory_users, directory_groups, group_members) -> DataFrame:
    """Desired memberships not yet present; ids are null for principals still to be created."""
    pairs = _resolved_pairs(desired_access, directory_users, directory_groups)
    return pairs.join(current_memberships(group_members), ["group_id", "user_id"], "left_anti").select(
        "email", "group_name", "user_id", "group_id"
    )


def access_plan(desired_access, directory_users, directory_groups, group_members) -> DataFrame:
    """The whole reconciliation as one additive change plan ``(action, email, group_name)``."""
    create_users = users_to_create(desired_access, directory_users).select(
        F.lit("create_user").alias("action"), "email", F.lit(None).cast("string").alias("group_name")
    )
    create_groups = groups_to_create(desired_access, directory_groups).select(
        F.lit("create_group").alias("action"), F.lit(None).cast("string").alias("email"), "group_name"
    )
    add_members = memberships_to_add(desired_access, directory_users, directory_groups, group_members).select(
        F.lit("add_member").alias("action"), "email", "group_name"
    )
    return create_users.unionByName(create_groups).unionByName(add_members)


def unmanaged_memberships(desired_access, directory_users, directory_groups, group_members) -> DataFrame:
    """Directory memberships the desired list does not ask for (for review; never removed)."""
    names_of_groups = bounded_broadcast(
        directory_groups.select("group_id", normalized("display_name").alias("group_name"))
    )
    names_of_users = directory_users.select("user_id", normalized("user_name").alias("email"))
    current = (
        current_memberships(group_members)
        .join(names_of_groups, "group_id", "left")
        .join(names_of_users, "user_id", "left")
    )
    return current.join(desired_memberships(desired_access), ["email", "group_name"], "left_anti").select(
        "group_id", "user_id", "group_name", "email"
    )


def duplicate_directory_names(directory_users: DataFrame, directory_groups: DataFrame) -> DataFrame:
    """Names held by two or more ids, which make name-based matching ambiguous."""

    def dupes(df, kind, name_col, id_col):
        return (
            df.groupBy(normalized(name_col).alias("name"))
            .agg(F.array_sort(F.collect_set(id_col)).alias("ids"))
            .where(F.size("ids") >= 2)
            .select(F.lit(kind).alias("principal_type"), "name", "ids")
        )

    return dupes(directory_users, "user", "user_name", "user_id").unionByName(
        dupes(directory_groups, "group", "display_name", "group_id")
    )


def group_permissions(group_grants: DataFrame) -> DataFrame:
    """Distinct (group_name, permission): trimmed, lower-cased, empty ones dropped."""
    return (
        group_grants.select(normalized("group_name").alias("group_name"), F.explode("permissions").alias("p"))
        .select("group_name", normalized("p").alias("permission"))
        .where(F.col("permission").isNotNull() & (F.col("permission") != ""))
        .distinct()
    )


def ungranted_groups(desired_access: DataFrame, group_grants: DataFrame) -> DataFrame:
    """Desired groups with no permission configured, and how many desired users are in each."""
    granted = bounded_broadcast(group_permissions(group_grants).select("group_name").distinct())
    return (
        desired_memberships(desired_access)
        .join(granted, "group_name", "left_anti")
        .groupBy("group_name")
        .agg(F.count(F.lit(1)).alias("members"))
    )


def effective_permissions(desired_access: DataFrame, group_grants: DataFrame) -> DataFrame:
    """Permissions each desired user receives through the groups they are asked to join."""
    perms = bounded_broadcast(group_permissions(group_grants))
    return desired_memberships(desired_access).join(perms, "group_name").select("email", "permission").distinct()


# --------------------------------------------------------------------------- jobs over the input tables


def _tables(spark: SparkSession, folder: str, *names: str):
    return [read_table(spark, folder, n) for n in names]


def desired_memberships_job(spark: SparkSession, folder: str) -> DataFrame:
    return desired_memberships(*_tables(spark, folder, "desired_access"))


def users_to_create_job(spark: SparkSession, folder: str) -> DataFrame:
    return users_to_create(*_tables(spark, folder, "desired_access", "directory_users"))


def groups_to_create_job(spark: SparkSession, folder: str) -> DataFrame:
    return groups_to_create(*_tables(spark, folder, "desired_access", "directory_groups"))


def resolve_principal_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    return resolve_principal_ids(*_tables(spark, folder, "desired_access", "directory_users", "directory_groups"))


_DIRECTORY = ("desired_access", "directory_users", "directory_groups", "group_members")


def existing_memberships_job(spark: SparkSession, folder: str) -> DataFrame:
    return existing_memberships(*_tables(spark, folder, *_DIRECTORY))


def memberships_to_add_job(spark: SparkSession, folder: str) -> DataFrame:
    return memberships_to_add(*_tables(spark, folder, *_DIRECTORY))


def unmanaged_memberships_job(spark: SparkSession, folder: str) -> DataFrame:
    return unmanaged_memberships(*_tables(spark, folder, *_DIRECTORY))


def duplicate_directory_names_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_directory_names(*_tables(spark, folder, "directory_users", "directory_groups"))


def ungranted_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    return ungranted_groups(*_tables(spark, folder, "desired_access", "group_grants"))


def effective_permissions_job(spark: SparkSession, folder: str) -> DataFrame:
    return effective_permissions(*_tables(spark, folder, "desired_access", "group_grants"))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

_PAIRS_SQL = """
  SELECT DISTINCT lower(trim(email)) AS email, lower(trim(g)) AS group_name
  FROM (SELECT email, unnest("groups") AS g FROM desired_access)
  WHERE g IS NOT NULL AND lower(trim(g)) <> ''
"""

_EMAILS_SQL = "SELECT DISTINCT lower(trim(email)) AS email FROM desired_access WHERE lower(trim(email)) <> ''"

_USER_IDS_SQL = "SELECT lower(trim(user_name)) AS email, min(user_id) AS user_id FROM directory_users GROUP BY 1"

_GROUP_IDS_SQL = "SELECT lower(trim(display_name)) AS group_name, min(group_id) AS group_id FROM directory_groups GROUP BY 1"

_MEMBERS_SQL = """
  SELECT DISTINCT group_id, m.value AS user_id
  FROM (SELECT group_id, unnest(members) AS m FROM group_members)
"""

_RESOLVED_SQL = f"""
  SELECT p.email, p.group_name, u.user_id, g.group_id
  FROM ({_PAIRS_SQL}) p LEFT JOIN ({_USER_IDS_SQL}) u USING (email) LEFT JOIN ({_GROUP_IDS_SQL}) g USING (group_name)
"""

DESIRED_MEMBERSHIPS_SQL = _PAIRS_SQL

USERS_TO_CREATE_SQL = f"""
SELECT email FROM ({_EMAILS_SQL}) e
WHERE email NOT IN (SELECT lower(trim(user_name)) FROM directory_users)
"""

GROUPS_TO_CREATE_SQL = f"""
SELECT DISTINCT group_name FROM ({_PAIRS_SQL}) p
WHERE group_name NOT IN (SELECT lower(trim(display_name)) FROM directory_groups)
"""

RESOLVE_PRINCIPAL_IDS_SQL = f"""
SELECT 'user' AS principal_type, e.email AS name, u.user_id AS principal_id
FROM ({_EMAILS_SQL}) e LEFT JOIN ({_USER_IDS_SQL}) u USING (email)
UNION ALL
SELECT 'group', p.group_name, g.group_id
FROM (SELECT DISTINCT group_name FROM ({_PAIRS_SQL})) p LEFT JOIN ({_GROUP_IDS_SQL}) g USING (group_name)
"""

EXISTING_MEMBERSHIPS_SQL = f"""
SELECT r.email, r.group_name, r.user_id, r.group_id FROM ({_RESOLVED_SQL}) r
WHERE EXISTS (SELECT 1 FROM ({_MEMBERS_SQL}) m WHERE m.group_id = r.group_id AND m.user_id = r.user_id)
"""

MEMBERSHIPS_TO_ADD_SQL = f"""
SELECT r.email, r.group_name, r.user_id, r.group_id FROM ({_RESOLVED_SQL}) r
WHERE NOT EXISTS (SELECT 1 FROM ({_MEMBERS_SQL}) m WHERE m.group_id = r.group_id AND m.user_id = r.user_id)
"""

ACCESS_PLAN_SQL = f"""
SELECT 'create_user' AS action, email, NULL::VARCHAR AS group_name FROM ({USERS_TO_CREATE_SQL})
UNION ALL SELECT 'create_group', NULL, group_name FROM ({GROUPS_TO_CREATE_SQL})
UNION ALL SELECT 'add_member', email, group_name FROM ({MEMBERSHIPS_TO_ADD_SQL})
"""

UNMANAGED_MEMBERSHIPS_SQL = f"""
SELECT m.group_id, m.user_id, lower(trim(g.display_name)) AS group_name, lower(trim(u.user_name)) AS email
FROM ({_MEMBERS_SQL}) m
LEFT JOIN directory_groups g ON g.group_id = m.group_id
LEFT JOIN directory_users u ON u.user_id = m.user_id
WHERE NOT EXISTS (
  SELECT 1 FROM ({_PAIRS_SQL}) p
  WHERE p.email = lower(trim(u.user_name)) AND p.group_name = lower(trim(g.display_name)))
"""

DUPLICATE_DIRECTORY_NAMES_SQL = """
SELECT 'user' AS principal_type, lower(trim(user_name)) AS name, list_sort(list(DISTINCT user_id)) AS ids
FROM directory_users GROUP BY 2 HAVING count(DISTINCT user_id) >= 2
UNION ALL
SELECT 'group', lower(trim(display_name)), list_sort(list(DISTINCT group_id))
FROM directory_groups GROUP BY 2 HAVING count(DISTINCT group_id) >= 2
"""

_GRANTED_SQL = """
  SELECT DISTINCT lower(trim(group_name)) AS group_name, lower(trim(p)) AS permission
  FROM (SELECT group_name, unnest(permissions) AS p FROM group_grants)
  WHERE p IS NOT NULL AND lower(trim(p)) <> ''
"""

UNGRANTED_GROUPS_SQL = f"""
SELECT group_name, count(*) AS members FROM ({_PAIRS_SQL}) p
WHERE group_name NOT IN (SELECT group_name FROM ({_GRANTED_SQL}))
GROUP BY group_name
"""

EFFECTIVE_PERMISSIONS_SQL = f"""
SELECT DISTINCT p.email, g.permission FROM ({_PAIRS_SQL}) p JOIN ({_GRANTED_SQL}) g USING (group_name)
"""
