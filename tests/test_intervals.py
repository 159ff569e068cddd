import random

from meridian.operators.dedup import merge_intervals
from meridian.plans import hazard


def brute_merge(intervals):
    out = []
    for s, e, a in sorted(intervals):
        if out and s <= out[-1][1]:
            out[-1][1] = max(out[-1][1], e)
            out[-1][2].add(a)
        else:
            out.append([s, e, {a}])
    return [(s, e, len(a)) for s, e, a in out]


def test_merge_intervals_matches_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for key in ("p", "q", "r"):
        for i in range(25):
            s = rng.randint(0, 200)
            rows.append((key, s, s + rng.randint(1, 30), f"a{rng.randint(0, 9)}"))
    rows.append(("p", 300, 310, "a1"))
    rows.append(("p", 310, 320, "a2"))  # touching intervals merge
    df = spark.createDataFrame(rows, "k string, s int, e int, a string")
    got = {}
    for r in merge_intervals(df, ["k"], "s", "e", "a").collect():
        got.setdefault(r.k, []).append((r.interval_start, r.interval_end, r["as"]))
    for key in ("p", "q", "r"):
        want = brute_merge([(s, e, a) for k, s, e, a in rows if k == key])
        assert sorted(got[key]) == want


def test_plant_timeline_laws(spark, data_root):
    import os
    rows = hazard.plant_alert_timeline(spark, os.path.join(data_root, "sf0.1")).collect()
    assert rows and all(r.interval_start < r.interval_end and r.alert_ids >= 1 for r in rows)
    by_plant = {}
    for r in rows:
        by_plant.setdefault((r.element_type, r.osmid), []).append((r.interval_start, r.interval_end))
    for spans in by_plant.values():
        spans.sort()
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
