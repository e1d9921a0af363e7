"""Reports for conditions from a settings file, against the same steps in plain Python."""

import collections
import json
import re

import pytest

from compare import spark_rows
from shoplens.plans import requests
from shoplens.sources.tables import Tables

TASKS = {
    "young": {"startDate": "2026-04-08", "endAge": "40", "professionals": "engineer, teacher", "gender": "female", "targetPageFlow": "1,2,3,4"},
    "coast": {"endDate": "2026-04-10", "startAge": 30, "city": [1, 2, 3], "keywords": "", "targetPageFlow": [5, 6, 7, 1]},
}


@pytest.fixture(scope="module")
def database(spark, data_root):
    spark.sql("CREATE DATABASE IF NOT EXISTS shop_requests")
    for name in ("user_visit_action", "user_info"):
        spark.sql(f"DROP TABLE IF EXISTS shop_requests.{name}")
        spark.catalog.createTable(f"shop_requests.{name}", path=f"{data_root}/sf0.01/{name}.parquet", source="parquet")
    return Tables(spark, "shop_requests", catalog=True)


def settings(folder, tasks, name="settings.json"):
    with open(f"{folder}/{name}", "w") as out:
        json.dump(tasks, out, indent=1)
    return f"{folder}/{name}"


def plain(spark, data_root, keep_user, keep_action, flow):
    """(report, item) -> (value, rank) of one task."""
    users = {r.user_id for r in spark.read.parquet(f"{data_root}/sf0.01/user_info.parquet").collect() if keep_user(r)}
    rows = {r.action_id: r for r in spark.read.parquet(f"{data_root}/sf0.01/user_visit_action.parquet").collect()}
    rows = [r for r in rows.values() if r.user_id in users and keep_action(r)]
    counts, clicks, sessions = collections.defaultdict(lambda: [0, 0, 0]), collections.Counter(), collections.defaultdict(list)
    for r in rows:
        sessions[r.session_id].append((r.action_time, r.action_id, r.page_id))
        if r.click_category_id != -1:
            counts[r.click_category_id][0] += 1
            clicks[r.click_category_id, r.session_id] += 1
        else:
            kind, ids = (1, r.order_category_ids) if r.order_category_ids is not None else (2, r.pay_category_ids)
            for i in re.findall(r"(?:^|,)\s*([0-9]+)\s*(?=,|$)", ids or ""):
                counts[int(i)][kind] += 1
    found = {}
    top = sorted(counts, key=lambda c: (*[-n for n in counts[c]], c))[:10]
    for rank, c in enumerate(top, 1):
        found["top_categories", str(c)] = counts[c][0], rank
        own = sorted((-n, s) for (k, s), n in clicks.items() if k == c)[:10]
        found |= {("top_category_sessions", f"{c}:{s}"): (-n, i) for i, (n, s) in enumerate(own, 1)}
    jumps = collections.Counter((a[2], b[2]) for s in sessions.values() for a, b in zip(sorted(s), sorted(s)[1:]))
    return found | {("page_conversion", f"{a}-{b}"): (jumps[a, b], None) for a, b in zip(flow, flow[1:]) if jumps[a, b]}


def test_two_tasks(spark, data_root, scratch, database):
    got = requests.run_report_requests(spark, settings(scratch, TASKS), database, f"{scratch}/reports")
    text = lambda v: (v or "").strip().lower()
    want = {"young": plain(spark, data_root, lambda u: u.age is not None and u.age <= 40 and text(u.professional) in ("engineer", "teacher")
                           and text(u.gender) == "female", lambda r: r.date >= "2026-04-08", (1, 2, 3, 4)),
            "coast": plain(spark, data_root, lambda u: u.age is not None and u.age >= 30,
                           lambda r: r.date <= "2026-04-10" and r.city_id in (1, 2, 3), (5, 6, 7, 1))}
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows))
    assert {(t, *r) for t, found in want.items() for r in ((*k, *v) for k, v in found.items())} == set(rows)


def test_a_rerun_replaces_and_tasks_do_not_mix(spark, scratch, database):
    run = lambda tasks: spark_rows(requests.run_report_requests(spark, settings(scratch, tasks), database, f"{scratch}/reports"))
    first = run(TASKS)
    assert run(TASKS) == first
    changed = run(TASKS | {"coast": {"startAge": 60}})
    of = lambda rows, task: [r for r in rows if r[0] == task]
    assert of(changed, "young") == of(first, "young") and of(changed, "coast") != of(first, "coast")
    assert {r.task for r in spark.read.parquet(f"{scratch}/reports/top_categories").collect()} == set(TASKS)


def test_misspelt_conditions_are_refused():
    with pytest.raises(ValueError, match="startdate"):
        requests.conditions_of({"startdate": "2026-04-08"})
