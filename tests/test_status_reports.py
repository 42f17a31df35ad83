"""Status reports on hand-made edge cases and against reference SQL."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from tests.conftest import bag
from tidemark.plans import saved_reports, status
from tidemark.sources.tables import SCHEMAS

AS_OF = "2024-06-15"


def ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def edge(spark):
    objects = spark.createDataFrame([(i, 100 + i) for i in range(1, 8)], SCHEMAS["objects"])
    codes = spark.createDataFrame([(1, "active"), (2, "inactive"), (3, "suspended")], SCHEMAS["status_codes"])
    history = spark.createDataFrame(
        [
            (1, 1, 1, ts("2024-01-01"), ts("2024-03-01")),
            (2, 1, 2, ts("2024-03-01"), None),
            (3, 2, 2, ts("2024-02-01"), ts("2024-06-15")),
            (4, 3, 2, ts("2024-02-01"), ts("2024-06-14 23:59:59")),
            (5, 4, 1, ts("2024-01-01"), None),
            (6, 4, 2, ts("2024-09-01"), None),
            (7, 5, 1, ts("2024-04-01"), None),
            (8, 5, 3, ts("2024-04-01"), None),
            (9, 6, 1, ts("2024-01-01"), None),
            (10, 6, 9, ts("2024-05-01"), None),
            (11, 99, 2, ts("2024-01-01"), None),
        ],
        SCHEMAS["status_history"],
    )
    plans = spark.createDataFrame(
        [
            (1, 1, ts("2024-01-01"), None),
            (2, 2, ts("2024-01-01"), ts("2024-06-15")),
            (3, 3, ts("2024-01-01"), ts("2024-06-14 23:59:59")),
            (4, 4, ts("2024-09-01"), None),
            (5, 5, ts("2023-01-01"), ts("2023-12-31")),
            (6, 5, ts("2024-01-01"), ts("2024-12-31")),
            (7, 6, ts("2023-01-01"), ts("2023-12-31")),
        ],
        SCHEMAS["plans"],
    )
    return objects, history, codes, plans


def test_inactive_periods(edge):
    objects, history, _, _ = edge
    got = status.inactive_periods(objects, history, AS_OF).collect()
    assert bag(got) == bag(
        [(101, ts("2024-03-01"), None), (102, ts("2024-02-01"), ts("2024-06-15")), (104, ts("2024-09-01"), None)]
    )


def test_latest_status_keeps_ties_and_has_no_fallback(edge):
    objects, history, codes, _ = edge
    got = status.latest_status(objects, history, codes).collect()
    assert bag(got) == bag(
        [
            (101, "inactive", ts("2024-03-01")),
            (102, "inactive", ts("2024-02-01")),
            (103, "inactive", ts("2024-02-01")),
            (104, "inactive", ts("2024-09-01")),
            (105, "active", ts("2024-04-01")),
            (105, "suspended", ts("2024-04-01")),
        ]
    )


def test_current_and_previous_status(edge):
    objects, history, codes, _ = edge
    got = status.current_and_previous_status(objects, history, codes).collect()
    assert bag(got) == bag(
        [
            (101, "inactive", "active"),
            (102, None, "inactive"),
            (103, None, "inactive"),
            (104, "inactive", None),
            (105, "suspended", None),
            (106, "active", None),
            (107, None, None),
        ]
    )


def test_objects_without_valid_plan(edge):
    objects, _, _, plans = edge
    got = status.objects_without_valid_plan(objects, plans, AS_OF).collect()
    assert bag(got) == bag([(103,), (106,), (107,)])


def test_overview_is_consistent_with_parts(edge):
    objects, history, codes, plans = edge
    rows = {r.object_id: r for r in status.object_status_overview(objects, history, codes, plans, AS_OF).collect()}
    assert len(rows) == 7
    assert rows[1].status_rows == 2 and rows[1].inactive_now and rows[1].has_valid_plan
    assert not rows[3].inactive_now and not rows[3].has_valid_plan
    assert rows[7].status_rows == 0 and rows[7].current_status is None


def test_latest_status_rank_equals_max_and_join(spark, edge):
    objects, history, codes, _ = edge
    for name, df in {"objects": objects, "status_history": history, "status_codes": codes}.items():
        df.createOrReplaceTempView(name)
    by_join = spark.sql(
        "SELECT o.object_number, c.status_text, h.valid_from FROM status_history h "
        "JOIN objects o USING (object_id) JOIN status_codes c USING (status_code) "
        "JOIN (SELECT object_id, MAX(valid_from) m FROM status_history GROUP BY object_id) l "
        "ON h.object_id = l.object_id AND h.valid_from = l.m"
    )
    assert bag(by_join.collect()) == bag(status.latest_status(objects, history, codes).collect())


def test_objects_with_children_orders_and_fills(edge):
    objects, history, _, plans = edge
    rows = {r.object_id: r for r in status.objects_with_children(objects, history, plans).collect()}
    assert [s.status_id for s in rows[5].statuses] == [7, 8]
    assert [p.plan_id for p in rows[5].plans] == [5, 6]
    assert rows[7].statuses == [] and rows[7].plans == []
    assert sum(len(r.statuses) for r in rows.values()) == 10  # the orphan row appears nowhere


def test_saved_report_equals_dataframe_version(spark, edge):
    objects, history, codes, plans = edge
    tables = {"objects": objects, "status_history": history, "status_codes": codes, "plans": plans}
    pairs = {
        "inactive_objects": status.inactive_periods(objects, history, AS_OF),
        "latest_status": status.latest_status(objects, history, codes),
        "current_and_previous_status": status.current_and_previous_status(objects, history, codes),
        "objects_without_valid_plan": status.objects_without_valid_plan(objects, plans, AS_OF),
    }
    assert set(saved_reports.list_reports()) == set(pairs)
    for name, df in pairs.items():
        got = saved_reports.run_report(spark, name, tables, {"as_of": AS_OF})
        assert bag(got.collect()) == bag(df.collect()), name


def test_saved_report_unknown_name():
    with pytest.raises(KeyError):
        saved_reports.report_text("no_such_report")


CASES = [
    ("inactive_objects", lambda s, d: status.inactive_objects_from_tables(s, d, "2025-01-01"),
     status.INACTIVE_OBJECTS_SQL.format(as_of="2025-01-01")),
    ("inactive_without_valid_plan",
     lambda s, d: status.inactive_without_valid_plan_from_tables(s, d, "2025-01-01"),
     status.INACTIVE_WITHOUT_VALID_PLAN_SQL.format(as_of="2025-01-01")),
    ("latest_status_start", status.latest_status_start_from_tables, status.LATEST_STATUS_START_SQL),
    ("decoded_status_history", status.decoded_status_history_from_tables, status.DECODED_STATUS_HISTORY_SQL),
    ("latest_plan_per_object", status.latest_plan_per_object_from_tables, status.LATEST_PLAN_PER_OBJECT_SQL),
    ("inactive_objects_formatted",
     lambda s, d: saved_reports.inactive_objects_formatted_from_tables(s, d, "2025-01-01"),
     saved_reports.INACTIVE_OBJECTS_FORMATTED_SQL.format(as_of="2025-01-01")),
]


def duck(root):
    con = duckdb.connect()
    for t in ("objects", "status_history", "status_codes", "plans"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_against_reference_sql(spark, small_dirs, name, query, sql):
    for root in small_dirs:
        assert bag(query(spark, root).collect()) == bag(duck(root).execute(sql).fetchall()), root


def test_saved_reports_equal_their_dataframe_versions(spark, small_dirs):
    for root in small_dirs:
        for name, query in (
            ("latest_status", status.latest_status_from_tables),
            ("current_and_previous_status", status.current_and_previous_status_from_tables),
        ):
            report = saved_reports.run_report_from_tables(spark, root, name)
            assert bag(report.collect()) == bag(query(spark, root).collect()), (root, name)


def test_current_status_counts(spark):
    objects = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "object_id long, object_number long")
    codes = spark.createDataFrame([(1, "active"), (2, "inactive")], "status_code long, status_text string")
    history = spark.sql(
        "SELECT * FROM VALUES (1L, 1L, 1L, TIMESTAMP_NTZ'2024-01-01', CAST(NULL AS TIMESTAMP_NTZ)),"
        " (2L, 1L, 2L, TIMESTAMP_NTZ'2023-01-01', NULL), (3L, 2L, 1L, TIMESTAMP_NTZ'2023-01-01', NULL)"
        " AS t(status_id, object_id, status_code, valid_from, valid_to)"
    )
    assert bag(status.current_status_counts(objects, history, codes).collect()) == bag([("active", 2), (None, 1)])
