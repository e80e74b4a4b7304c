"""Access reconciliation queries against their reference SQL, on the sample and odd tables."""

import pytest
from pyspark.sql import Row

from quayside.operators import access as A
from tests.conftest import assert_same_rows, duck

CASES = [
    ("desired_memberships", A.desired_memberships_job, A.DESIRED_MEMBERSHIPS_SQL),
    ("users_to_create", A.users_to_create_job, A.USERS_TO_CREATE_SQL),
    ("groups_to_create", A.groups_to_create_job, A.GROUPS_TO_CREATE_SQL),
    ("resolve_principal_ids", A.resolve_principal_ids_job, A.RESOLVE_PRINCIPAL_IDS_SQL),
    ("existing_memberships", A.existing_memberships_job, A.EXISTING_MEMBERSHIPS_SQL),
    ("memberships_to_add", A.memberships_to_add_job, A.MEMBERSHIPS_TO_ADD_SQL),
    ("unmanaged_memberships", A.unmanaged_memberships_job, A.UNMANAGED_MEMBERSHIPS_SQL),
    ("duplicate_directory_names", A.duplicate_directory_names_job, A.DUPLICATE_DIRECTORY_NAMES_SQL),
    ("ungranted_groups", A.ungranted_groups_job, A.UNGRANTED_GROUPS_SQL),
    ("effective_permissions", A.effective_permissions_job, A.EFFECTIVE_PERMISSIONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sample", "odd"])
def test_matches_reference_sql(spark, sf_dir, odd_dir, name, job, sql, which):
    folder = sf_dir if which == "sample" else odd_dir
    assert_same_rows(job(spark, folder), duck(folder), sql, name)


def _frames(spark, desired, users, groups, members):
    # Users, groups and memberships passed in here are made up for the tests.
    return (
        spark.createDataFrame(desired, "email string, groups array<string>"),
        spark.createDataFrame(users, "user_id string, user_name string, display_name string, active boolean"),
        spark.createDataFrame(groups, "group_id string, display_name string"),
        spark.createDataFrame(members, "group_id string, start_index int, members array<struct<value:string,display:string>>"),
    )


def test_new_user_is_created(spark):
    d, u, g, m = _frames(spark, [("New.User@example.com ", [])], [], [], [])
    assert [r.email for r in A.users_to_create(d, u).collect()] == ["new.user@example.com"]


def test_non_member_is_added_and_member_is_left_alone(spark):
    d, u, g, m = _frames(
        spark,
        [("a@x.com", ["Team"]), ("b@x.com", ["team"])],
        [("1", "a@x.com", None, True), ("2", "B@X.com", None, False)],
        [("g1", "Team")],
        [("g1", 1, [Row(value="2", display="b")]), ("g1", 2, None)],
    )
    add = A.memberships_to_add(d, u, g, m).collect()
    have = A.existing_memberships(d, u, g, m).collect()
    assert [(r.email, r.user_id, r.group_id) for r in add] == [("a@x.com", "1", "g1")]
    assert [(r.email, r.user_id, r.group_id) for r in have] == [("b@x.com", "2", "g1")]


def test_first_match_wins_and_missing_ids_are_null(spark):
    d, u, g, m = _frames(
        spark,
        [("dup@x.com", ["Ghost", None, " "])],
        [("9", "dup@x.com", None, True), ("10", "DUP@x.com", None, True)],
        [],
        [],
    )
    got = {(r.principal_type, r.name): r.principal_id for r in A.resolve_principal_ids(d, u, g).collect()}
    assert got == {("user", "dup@x.com"): "10", ("group", "ghost"): None}


def test_applied_plan_leaves_an_empty_plan(spark, sf_dir):
    from pyspark.sql import functions as F
    from quayside.sources.tables import read_table

    d, u, g, m = (read_table(spark, sf_dir, t) for t in ("desired_access", "directory_users", "directory_groups", "group_members"))
    plan = A.access_plan(d, u, g, m).cache()
    new_users = plan.where("action = 'create_user'").select(
        F.concat(F.lit("new-"), F.col("email")).alias("user_id"), F.col("email").alias("user_name"),
        F.lit(None).cast("string").alias("display_name"), F.lit(True).alias("active"),
        F.current_timestamp().alias("created_at"))
    u2 = u.unionByName(new_users)
    new_groups = plan.where("action = 'create_group'").select(
        F.concat(F.lit("new-"), F.col("group_name")).alias("group_id"), F.col("group_name").alias("display_name"),
        F.current_timestamp().alias("created_at"))
    g2 = g.unionByName(new_groups)
    adds = (plan.where("action = 'add_member'")
            .join(A.user_ids_by_name(u2), "email").join(A.group_ids_by_name(g2), "group_name")
            .select("group_id", F.lit(1).alias("start_index"),
                    F.array(F.struct(F.col("user_id").alias("value"), F.lit(None).cast("string").alias("display"))).alias("members")))
    m2 = m.unionByName(adds)
    assert plan.count() > 0
    assert A.access_plan(d, u2, g2, m2).count() == 0
