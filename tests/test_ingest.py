import os
import tempfile

import pytest

from encorec.plans import access_encoding as ae
from encorec.sources import publish, read_published
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_access_ingest_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(ae.access_ingest(spark, d), ae.ACCESS_INGEST_SQL, d)


def test_conflicts_and_repeats(spark):
    cols = "request_id long, action int, resource long, mgr_id long, role_rollup_1 long, role_rollup_2 long, " \
           "role_deptname long, role_title long, role_family_desc long, role_family long, role_code long"
    rows = [
        (1, 1, 10, 5, 1, 2, 3, 4, 5, 6, 7), (1, 1, 10, 5, 1, 2, 3, 4, 5, 6, 7),   # identical repeat: kept once
        (2, 1, 10, 5, 1, 2, 3, 4, 5, 6, 7), (2, 0, 10, 5, 1, 2, 3, 4, 5, 6, 7),   # conflicting copies
        (3, None, 10, 5, 1, 2, 3, 4, 5, 6, 7),                                     # no label
        (4, 2, 10, 5, 1, 2, 3, 4, 5, 6, 7),                                        # label off range
        (5, 0, 10, None, 1, 2, 3, 4, None, 6, 7),                                  # optional nulls stay
        (6, 1, None, 5, 1, 2, 3, 4, 5, 6, 7),                                      # missing resource
        (None, 1, 10, 5, 1, 2, 3, 4, 5, 6, 7),
    ]
    clean, quarantine = ae.validate_requests(spark.createDataFrame(rows, cols))
    assert sorted(r.request_id for r in clean.collect()) == [1, 5]
    reasons = sorted((r.request_id if r.request_id is not None else -1, r.reason) for r in quarantine.collect())
    assert reasons == [(-1, "missing request_id"), (2, "conflicting copies"), (2, "conflicting copies"),
                       (3, "invalid action"), (4, "invalid action"), (6, "missing resource")]


def test_unfinished_version_is_ignored(spark):
    root = tempfile.mkdtemp(prefix="publish-")
    path = os.path.join(root, "table")
    publish(spark.createDataFrame([(1,)], "x int"), path)
    # A run that died midway leaves a version folder without the commit marker.
    broken = os.path.join(path, "v=999999999999999-deadbeef")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-00000.parquet"), "wb") as fh:
        fh.write(b"not parquet")
    assert [r.x for r in read_published(spark, path).collect()] == [1]
    publish(spark.createDataFrame([(2,)], "x int"), path)
    assert [r.x for r in read_published(spark, path).collect()] == [2]
