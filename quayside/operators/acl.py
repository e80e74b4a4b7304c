"""Object permissions: ACL entries to grants, per-object documents, and checks.

An ACL entry is ``(object, permissions[{user, group, permission}])``. Each item
grants to its user when one is named, else to its group; items naming neither,
or with an empty permission, are skipped. Levels are trimmed and upper-cased;
principals are kept as written. All grants of an object are gathered into one
document, so grants accumulate instead of overwriting each other.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.json_payload import parsed_json
from quayside.functions.names import normalized
from quayside.operators.access import desired_memberships
from quayside.sources.files import file_system
from quayside.sources.tables import read_table

# Where a published document lives, relative to the publishing root.
ACL_PATH_PREFIX = "/unity/"
ACL_PATH_SUFFIX = "/_acl"
#: Parts that a group's members are dealt into, so that several tasks share a large group.
GROUP_PARTS = 32


def acl_grants(acl_entries: DataFrame) -> DataFrame:
    """One row per distinct (object, principal_type, principal, permission_level)."""
    p = F.col("p")
    level = F.upper(F.trim(p["permission"]))
    return (
        acl_entries.select("object", F.explode("permissions").alias("p"))
        .select(
            "object",
            F.when(p["user"].isNotNull(), F.lit("user"))
            .when(p["group"].isNotNull(), F.lit("group"))
            .alias("principal_type"),
            F.coalesce(p["user"], p["group"]).alias("principal"),
            level.alias("permission_level"),
        )
        .where(F.col("principal").isNotNull() & F.col("permission_level").isNotNull() & (F.col("permission_level") != ""))
        .distinct()
    )


def acl_documents(acl_entries: DataFrame) -> DataFrame:
    """One JSON permission document per object holding all of its grants.

    Items are ordered user grants first, then by principal, then by level; the
    document is compact JSON ``{"access_control_list":[...]}``.
    """
    item = F.struct(
        F.when(F.col("principal_type") == "user", 0).otherwise(1).alias("rank"),
        F.col("principal").alias("principal"),
        F.col("permission_level").alias("level"),
    )
    grouped = acl_grants(acl_entries).groupBy("object").agg(F.array_sort(F.collect_list(item)).alias("items"))
    entries = F.transform(
        "items",
        lambda x: F.struct(
            F.when(x["rank"] == 0, x["principal"]).alias("user_name"),
            F.when(x["rank"] == 1, x["principal"]).alias("group_name"),
            x["level"].alias("permission_level"),
        ),
    )
    return grouped.select("object", F.to_json(F.struct(entries.alias("access_control_list"))).alias("document"))


def acl_path(object_col: str = "object"):
    return F.concat(F.lit(ACL_PATH_PREFIX), F.col(object_col), F.lit(ACL_PATH_SUFFIX))


def publish_acl_documents(documents: DataFrame, root: str) -> int:
    """Write each object's document to ``root + /unity/<object>/_acl``, replacing the old one.

    The writes run in the tasks that hold the documents (one file per object,
    written beside its target and then moved over it), so publishing is
    parallel and publishing again writes the same content. ``root`` is any
    folder the executors can reach: a path, a ``file:`` URI, or an object-store
    or HDFS URI. Returns the number of documents written.
    """

    def write(batches):
        filesystem, base = file_system(root)
        for pdf in batches:
            for path, doc in zip(pdf["path"], pdf["document"]):
                target = base.rstrip("/") + path
                filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
                tmp = f"{target}.{uuid.uuid4().hex}.tmp"
                with filesystem.open_output_stream(tmp) as out:
                    out.write(doc.encode("utf-8"))
                filesystem.move(tmp, target)
            yield pd.DataFrame({"written": [len(pdf)]})

    out = documents.select("path", "document").mapInPandas(write, "written long")
    return int(out.agg(F.sum("written")).first()[0] or 0)


def read_published_documents(targets: DataFrame, root: str) -> DataFrame:
    """Read back the document stored at each ``(object, path)`` of ``targets`` under ``root``.

    Names starting with ``_`` are hidden from Spark's file sources, so the files are
    read in the tasks that hold their paths. A missing file reads as null.
    """

    def read(batches):
        from pyarrow import fs

        filesystem, base = file_system(root)
        for pdf in batches:
            docs = []
            for path in pdf["path"]:
                target = base.rstrip("/") + path
                if filesystem.get_file_info(target).type == fs.FileType.NotFound:
                    docs.append(None)
                    continue
                with filesystem.open_input_stream(target) as fh:
                    docs.append(fh.read().decode("utf-8"))
            yield pdf.assign(document=docs)

    return targets.select("object", "path").mapInPandas(read, "object string, path string, document string")


def acl_conflicting_grants(acl_entries: DataFrame) -> DataFrame:
    """Principals granted several different levels on the same object."""
    return (
        acl_grants(acl_entries)
        .groupBy("object", "principal_type", "principal")
        .agg(F.array_sort(F.collect_set("permission_level")).alias("levels"))
        .where(F.size("levels") >= 2)
    )


def object_access_matrix(acl_entries: DataFrame, desired_access: DataFrame) -> DataFrame:
    """Who can do what on each object, directly or through a desired group membership.

    Large groups with many grants make far more rows here than there are grants and
    memberships, so those rows are never shuffled to find repeated ones. Each is made
    once: by the first group, in order of names, that has both the user and the grant,
    and by none where a grant names the user.
    """
    grants = acl_grants(acl_entries)
    direct = (
        grants.where(F.col("principal_type") == "user")
        .select("object", normalized("principal").alias("email"), "permission_level")
        .distinct()
    )
    named = direct.groupBy("email").agg(F.collect_list(F.struct("object", "permission_level")).alias("named"))
    users = desired_memberships(desired_access).groupBy("email").agg(F.collect_list("group_name").alias("groups"))
    members = _for_each_group(users.join(named, "email", "left"), "user_groups").withColumn(
        "part", F.pmod(F.xxhash64("email"), F.lit(GROUP_PARTS)).cast("int"))
    of_groups = (
        grants.where(F.col("principal_type") == "group")
        .groupBy("object", "permission_level")
        .agg(F.collect_set(normalized("principal")).alias("groups"))
    )
    granted = _for_each_group(of_groups, "granted_groups").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(GROUP_PARTS - 1))))
    # The number is given, as these small inputs would else be joined in few tasks.
    tasks = int(acl_entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    via_group = (
        members.repartition(tasks, "group_name", "part")
        .join(granted.repartition(tasks, "group_name", "part"), ["group_name", "part"])
        .where(~F.arrays_overlap("user_groups", "granted_groups"))
        .where(~F.coalesce(F.array_contains("named", F.struct("object", "permission_level")), F.lit(False)))
    )
    return direct.select("object", "email", "permission_level", F.lit(True).alias("direct")).unionByName(
        via_group.select("object", "email", "permission_level", F.lit(False).alias("direct")))


def _for_each_group(rows: DataFrame, before: str) -> DataFrame:
    """One row for each of a row's ``groups``, with those that come before it by name in the column ``before``."""
    return rows.withColumn("group_name", F.explode("groups")).withColumn(
        before, F.filter("groups", lambda g: g < F.col("group_name"))).drop("groups")


def published_grants(published_acls: DataFrame) -> DataFrame:
    """One row per grant found in the published documents, and one with a null principal for each document."""
    path = F.col("path")
    inner = F.length(path) - len(ACL_PATH_PREFIX) - len(ACL_PATH_SUFFIX)
    items = F.try_variant_get(parsed_json(F.col("document").cast("binary")), "$.access_control_list", "array<variant>")
    grants = F.transform(items, lambda i: F.struct(
        F.try_variant_get(i, "$.user_name", "string").alias("user"),
        F.try_variant_get(i, "$.group_name", "string").alias("group"),
        F.try_variant_get(i, "$.permission_level", "string").alias("permission_level"),
    ))
    no_grant = F.lit(None).cast("struct<user:string,group:string,permission_level:string>")
    return (
        published_acls.where(path.startswith(ACL_PATH_PREFIX) & path.endswith(ACL_PATH_SUFFIX) & (inner > 0))
        .select(
            F.substring(path, F.lit(len(ACL_PATH_PREFIX) + 1), inner).alias("object"),
            F.explode(F.concat(F.array(no_grant), F.coalesce(grants, F.array()))).alias("g"),
        )
        .select(
            "object",
            F.when(F.col("g.user").isNotNull(), "user").when(F.col("g.group").isNotNull(), "group").alias("principal_type"),
            F.coalesce("g.user", "g.group").alias("principal"),
            "g.permission_level",
        )
    )


def acl_drift(acl_entries: DataFrame, published_acls: DataFrame) -> DataFrame:
    """Objects whose published document differs from the one that the configuration now builds.

    ``added`` are grants that publishing would add, ``removed`` those that it would
    take away. Objects without configured grants are left out, as publishing leaves
    their documents alone; a document that cannot be read grants nothing.
    """
    grant = ["principal_type", "principal", "permission_level"]
    both = acl_grants(acl_entries).select("object", *grant, F.lit(1).alias("wanted"), F.lit(0).alias("found")).unionByName(
        published_grants(published_acls).select("object", *grant, F.lit(0).alias("wanted"), F.lit(1).alias("found"))
    )
    per_grant = both.groupBy("object", *grant).agg(F.max("wanted").alias("wanted"), F.max("found").alias("found"))
    whole = F.col("principal").isNotNull() & F.col("permission_level").isNotNull()
    only = {
        "added": whole & (F.col("found") == 0),
        "removed": whole & (F.col("wanted") == 0),
    }
    return (
        per_grant.groupBy("object")
        .agg(
            F.max("wanted").alias("wanted"),
            (F.max("found") == 1).alias("published"),
            *[F.array_sort(F.collect_list(F.when(c, F.struct(*grant)))).alias(n) for n, c in only.items()],
        )
        .where((F.col("wanted") == 1) & (F.size("added") + F.size("removed") > 0))
        .select("object", "published", "added", "removed")
    )


def acl_unknown_principals(acl_entries, directory_users, directory_groups) -> DataFrame:
    """ACL principals with no directory user or group of that name, and how many objects grant to them."""
    grants = acl_grants(acl_entries).select("object", "principal_type", "principal", normalized("principal").alias("name"))
    known = directory_users.select(F.lit("user").alias("principal_type"), normalized("user_name").alias("name")).unionByName(
        directory_groups.select(F.lit("group").alias("principal_type"), normalized("display_name").alias("name"))
    )
    return (
        grants.join(known, ["principal_type", "name"], "left_anti")
        .groupBy("principal_type", "principal")
        .agg(F.countDistinct("object").alias("objects"))
    )


def inactive_user_grants(acl_entries: DataFrame, directory_users: DataFrame) -> DataFrame:
    """Direct grants to users whose every matching directory account is inactive."""
    accounts = directory_users.groupBy(normalized("user_name").alias("name")).agg(
        F.max(F.col("active").cast("int")).alias("any_active")
    )
    return (
        acl_grants(acl_entries)
        .where(F.col("principal_type") == "user")
        .withColumn("name", normalized("principal"))
        .join(accounts, "name")
        .where(F.col("any_active") == 0)
        .select("object", "principal", "permission_level")
    )


# --------------------------------------------------------------------------- jobs over the input tables


def acl_grants_job(spark: SparkSession, folder: str) -> DataFrame:
    return acl_grants(read_table(spark, folder, "acl_entries"))


def acl_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    return acl_documents(read_table(spark, folder, "acl_entries"))


def acl_publish_job(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Publish every object's document under ``root`` and return what was written there."""
    docs = acl_documents(read_table(spark, folder, "acl_entries")).select("object", acl_path().alias("path"), "document")
    publish_acl_documents(docs, root)
    return read_published_documents(docs, root)


def acl_conflicting_grants_job(spark: SparkSession, folder: str) -> DataFrame:
    return acl_conflicting_grants(read_table(spark, folder, "acl_entries"))


def object_access_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    return object_access_matrix(read_table(spark, folder, "acl_entries"), read_table(spark, folder, "desired_access"))


def acl_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    return acl_drift(read_table(spark, folder, "acl_entries"), read_table(spark, folder, "published_acls"))


def acl_unknown_principals_job(spark: SparkSession, folder: str) -> DataFrame:
    return acl_unknown_principals(*(read_table(spark, folder, t) for t in ("acl_entries", "directory_users", "directory_groups")))


def inactive_user_grants_job(spark: SparkSession, folder: str) -> DataFrame:
    return inactive_user_grants(read_table(spark, folder, "acl_entries"), read_table(spark, folder, "directory_users"))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

ACL_GRANTS_SQL = """
SELECT DISTINCT object,
       CASE WHEN p."user" IS NOT NULL THEN 'user' ELSE 'group' END AS principal_type,
       coalesce(p."user", p."group") AS principal,
       upper(trim(p.permission)) AS permission_level
FROM (SELECT object, unnest(permissions) AS p FROM acl_entries)
WHERE coalesce(p."user", p."group") IS NOT NULL AND p.permission IS NOT NULL AND trim(p.permission) <> ''
"""

ACL_DOCUMENTS_SQL = f"""
SELECT object,
       '{{"access_control_list":[' || string_agg(
           CASE WHEN principal_type = 'user'
                THEN json_object('user_name', principal, 'permission_level', permission_level)
                ELSE json_object('group_name', principal, 'permission_level', permission_level) END::VARCHAR,
           ',' ORDER BY CASE WHEN principal_type = 'user' THEN 0 ELSE 1 END, principal, permission_level)
       || ']}}' AS document
FROM ({ACL_GRANTS_SQL}) GROUP BY object
"""

ACL_PUBLISH_SQL = f"""
SELECT object, '/unity/' || object || '/_acl' AS path, document FROM ({ACL_DOCUMENTS_SQL})
"""

ACL_CONFLICTING_GRANTS_SQL = f"""
SELECT object, principal_type, principal, list_sort(list(DISTINCT permission_level)) AS levels
FROM ({ACL_GRANTS_SQL}) GROUP BY ALL HAVING count(DISTINCT permission_level) >= 2
"""

OBJECT_ACCESS_MATRIX_SQL = f"""
WITH g AS ({ACL_GRANTS_SQL}),
pairs AS (
  SELECT DISTINCT lower(trim(email)) AS email, lower(trim(x)) AS group_name
  FROM (SELECT email, unnest("groups") AS x FROM desired_access)
  WHERE x IS NOT NULL AND lower(trim(x)) <> ''),
allg AS (
  SELECT object, lower(trim(principal)) AS email, permission_level, true AS direct FROM g WHERE principal_type = 'user'
  UNION ALL
  SELECT g.object, p.email, g.permission_level, false FROM g JOIN pairs p ON p.group_name = lower(trim(g.principal))
  WHERE g.principal_type = 'group')
SELECT object, email, permission_level, bool_or(direct) AS direct FROM allg GROUP BY ALL
"""

ACL_UNKNOWN_PRINCIPALS_SQL = f"""
SELECT principal_type, principal, count(DISTINCT object) AS objects FROM ({ACL_GRANTS_SQL}) g
WHERE NOT (
  (principal_type = 'user' AND lower(trim(principal)) IN (SELECT lower(trim(user_name)) FROM directory_users))
  OR (principal_type = 'group' AND lower(trim(principal)) IN (SELECT lower(trim(display_name)) FROM directory_groups)))
GROUP BY ALL
"""

INACTIVE_USER_GRANTS_SQL = f"""
SELECT g.object, g.principal, g.permission_level FROM ({ACL_GRANTS_SQL}) g
JOIN (SELECT lower(trim(user_name)) AS name, bool_or(active) AS any_active FROM directory_users GROUP BY 1) u
  ON u.name = lower(trim(g.principal))
WHERE g.principal_type = 'user' AND NOT u.any_active
"""

ACL_DRIFT_SQL = f"""
WITH cfg AS ({ACL_GRANTS_SQL}),
docs AS (
  SELECT substr(path, 8, length(path) - 12) AS object, CASE WHEN json_valid(document) THEN document END AS document
  FROM published_acls WHERE path LIKE '/unity/_%/\\_acl' ESCAPE '\\'),
items AS (
  SELECT object, unnest(from_json(json_extract(document, '$.access_control_list'), '["json"]')) AS i FROM docs),
pub AS (
  SELECT DISTINCT object, CASE WHEN i->>'user_name' IS NOT NULL THEN 'user' ELSE 'group' END AS principal_type,
         coalesce(i->>'user_name', i->>'group_name') AS principal, i->>'permission_level' AS permission_level
  FROM items WHERE coalesce(i->>'user_name', i->>'group_name') IS NOT NULL AND i->>'permission_level' IS NOT NULL),
diff AS (
  SELECT *, true AS added FROM (SELECT * FROM cfg EXCEPT SELECT * FROM pub)
  UNION ALL
  SELECT *, false FROM (SELECT * FROM pub EXCEPT SELECT * FROM cfg) WHERE object IN (SELECT object FROM cfg)),
g AS (
  SELECT object, added, {{'principal_type': principal_type, 'principal': principal, 'permission_level': permission_level}} AS g,
         row_number() OVER (PARTITION BY object ORDER BY principal_type, principal, permission_level) AS n FROM diff)
SELECT object, object IN (SELECT object FROM docs) AS published,
       coalesce(list(g ORDER BY n) FILTER (added), []) AS added, coalesce(list(g ORDER BY n) FILTER (NOT added), []) AS removed
FROM g GROUP BY object
"""
