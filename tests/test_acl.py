"""ACL grants, documents and checks against their reference SQL."""

import json
import tempfile

import pytest
from pyspark.sql import Row

from quayside.operators import acl as C
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    ("acl_grants", C.acl_grants_job, C.ACL_GRANTS_SQL),
    ("acl_documents", C.acl_documents_job, C.ACL_DOCUMENTS_SQL),
    ("acl_conflicting_grants", C.acl_conflicting_grants_job, C.ACL_CONFLICTING_GRANTS_SQL),
    ("object_access_matrix", C.object_access_matrix_job, C.OBJECT_ACCESS_MATRIX_SQL),
    ("acl_unknown_principals", C.acl_unknown_principals_job, C.ACL_UNKNOWN_PRINCIPALS_SQL),
    ("inactive_user_grants", C.inactive_user_grants_job, C.INACTIVE_USER_GRANTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sample", "odd"])
def test_matches_reference_sql(spark, sf_dir, odd_dir, name, job, sql, which):
    folder = sf_dir if which == "sample" else odd_dir
    assert_same_rows(job(spark, folder), duck(folder), sql, name)


def test_publish_writes_one_document_per_object_and_is_repeatable(spark, sf_dir):
    root = tempfile.mkdtemp(prefix="acl-publish-")
    first = rows_of_spark(C.acl_publish_job(spark, sf_dir, root))
    again = rows_of_spark(C.acl_publish_job(spark, sf_dir, root))
    assert first == again == rows_of_duck(duck(sf_dir), C.ACL_PUBLISH_SQL)
    for _, _, doc in first:
        assert set(json.loads(doc)) == {"access_control_list"}


def test_document_rules(spark):
    # Made-up ACL entries: principals, groups and levels exist only for this test.
    entries = spark.createDataFrame(
        [
            ("t", [Row(user="b@x", group=None, permission=" can_run "), Row(user=None, group="eng", permission="can_edit"),
                   Row(user="a@x", group="ops", permission="CAN_RUN"), Row(user=None, group=None, permission="x"),
                   Row(user="c@x", group=None, permission="  ")]),
            ("t", [Row(user="b@x", group=None, permission="can_run")]),
        ],
        "object string, permissions array<struct<user:string,group:string,permission:string>>",
    )
    doc = C.acl_documents(entries).collect()[0].document
    assert doc == ('{"access_control_list":[{"user_name":"a@x","permission_level":"CAN_RUN"},'
                   '{"user_name":"b@x","permission_level":"CAN_RUN"},{"group_name":"eng","permission_level":"CAN_EDIT"}]}')


def test_access_through_several_ways_is_listed_once(spark):
    grants = [
        ("o1", [(None, "a", "view"), (None, "b", "view"), ("U@x", None, "VIEW"), (None, "B ", "edit")]),
        ("o2", [(None, "c", "view"), ("w@x", None, "view")]),
        (None, [(None, "a", "view")]),
    ]
    entries = spark.createDataFrame(grants, "object string, permissions array<struct<user: string, group: string, permission: string>>")
    wanted = [("u@x", ["a", "b"]), ("v@x", ["b", "A"]), ("v@x", ["c", "a"]), (None, ["c"]), (None, ["c"])]
    matrix = C.object_access_matrix(entries, spark.createDataFrame(wanted, "email string, groups array<string>"))
    assert sorted((tuple(r) for r in matrix.collect()), key=repr) == sorted([
        ("o1", "u@x", "VIEW", True), ("o1", "u@x", "EDIT", False), ("o1", "v@x", "VIEW", False), ("o1", "v@x", "EDIT", False),
        ("o2", "v@x", "VIEW", False), ("o2", "w@x", "VIEW", True), ("o2", None, "VIEW", False),
        (None, "u@x", "VIEW", False), (None, "v@x", "VIEW", False),
    ], key=repr)


def test_access_rows_are_not_gathered_again(spark):
    """Members and grants of large groups make too many rows to group or shuffle them after the join."""
    entries = spark.createDataFrame([("o", [(None, "g", "view")])], "object string, permissions array<struct<user: string, group: string, permission: string>>")
    matrix = C.object_access_matrix(entries, spark.createDataFrame([("u", ["g"])], "email string, groups array<string>"))
    above_all_rows = matrix._jdf.queryExecution().optimizedPlan().toString().split("Union")[0]
    assert "Aggregate" not in above_all_rows and "Repartition" not in above_all_rows
