from datetime import datetime

from urbanflow.feeds import EMERGENCY
from urbanflow.operators import incidents as inc


def _rows(spark):
    t = datetime
    # Made-up incident rows: (id, device, incident, time, location, type, status, text, stored)
    rows = [
        ("r1", "d", "A", t(2026, 3, 2, 1), None, "Fire", "Active", "", t(2026, 3, 2, 1)),
        ("r2", "d", "A", None, None, "Fire", "Resolved", "", t(2026, 3, 2, 9)),
        ("r3", "d", "A", t(2026, 3, 2, 2), None, "Fire", "Resolved", "", t(2026, 3, 2, 2)),
        ("r4", "d", "B", t(2026, 3, 3), None, "Flood", "Active", "", t(2026, 3, 3, 0, 5)),
        ("r5", "d", "B", t(2026, 3, 3), None, "Flood", "resolved", "", t(2026, 3, 3, 0, 9)),
        ("r6", "e", "C", t(2026, 3, 4), None, "Fire", "Resolved", "", t(2026, 3, 4)),
        ("r7", "e", "D", t(2026, 3, 5), None, "Fire", "active", "", t(2026, 3, 5)),
        ("r8", "e", None, t(2026, 3, 6), None, "Fire", "Active", "", t(2026, 3, 6)),
    ]
    return spark.createDataFrame(rows, EMERGENCY.stored_schema)


def test_latest_status_rules(spark):
    got = {r.incident_id: r for r in inc.summarize(_rows(spark)).collect()}
    assert set(got) == {"A", "B", "C", "D"}
    # NULL time ranks earliest, so r3 (02:00) is current for A
    assert (got["A"].status, got["A"].last_timestamp, got["A"].updates) == (
        "Resolved", datetime(2026, 3, 2, 2), 3)
    assert got["A"].opened_at == datetime(2026, 3, 2, 1)
    # equal times: the later store time wins
    assert got["B"].status == "resolved" and got["B"].updates == 2


def test_merging_rows_in_any_split_or_again_gives_the_same_table(spark):
    rows = _rows(spark)
    whole = sorted(map(tuple, inc.summarize(rows).collect()))
    a = inc.merge_rows(rows.where("id IN ('r1', 'r4', 'r7')"))
    b = inc.merge_rows(rows.where("id NOT IN ('r1', 'r4', 'r7')"))
    both = inc.merge_rows(b.unionByName(a))
    assert sorted(map(tuple, inc.summarize(both).collect())) == whole
    again = inc.merge_rows(both.unionByName(inc.merge_rows(rows)).unionByName(a))
    assert sorted(map(tuple, inc.summarize(again).collect())) == whole


def test_open_and_resolution(spark):
    rows = _rows(spark)
    open_ids = {r.incident_id for r in inc.open_incidents(inc.summarize(rows),
                                                          datetime(2026, 4, 1)).collect()}
    assert open_ids == set()  # 'active' is not Active; B's current row is 'resolved'
    res = {r.incident_id: r.resolution_s for r in inc.resolution_times(rows).collect()}
    assert res == {"A": 3600.0, "C": 0.0}
