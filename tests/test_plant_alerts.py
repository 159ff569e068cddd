from datetime import datetime

from meridian.plans.hazard import covered_times, governing_alerts


def test_each_code_has_one_governing_alert(spark):
    # Made-up alerts: the latest sent governs, then the smallest id; one without a time comes last.
    day = lambda d: datetime(2024, 11, d)
    codes = spark.createDataFrame(
        [("1", "b", "Flood", day(2), "x  y"), ("1", "a", "Storm", day(2), "u\nv"), ("1", "0", "Heat", day(1), "w"),
         ("2", "c", None, None, None), ("2", "d", "Snow", day(1), "z")],
        "code string, alert_id string, event string, sent timestamp, descr string")
    got = sorted((r.code, r.alert_id, r.event, r.descr) for r in governing_alerts(codes).collect())
    assert got == [("1", "a", "Storm", "u v"), ("2", "d", "Snow", "z")]


def test_plants_in_the_same_areas_share_their_intervals(spark):
    hour = lambda h: datetime(2024, 11, 1, h)
    pairs = spark.createDataFrame(
        [("way", 1, "A", "1"), ("way", 1, "A", "2"), ("way", 2, None, "2"), ("way", 2, None, "1"),
         ("node", 3, "C", "2"), ("node", 4, "D", "9")], "element_type string, osmid long, name string, code string")
    spans = spark.createDataFrame(
        [("1", "a", hour(1), hour(3)), ("2", "a", hour(1), hour(3)), ("2", "b", hour(3), hour(5)),
         ("1", "c", hour(8), hour(9))], "code string, alert_id string, start timestamp, end timestamp")
    got = {(r.osmid, r.name, r.interval_start.hour, r.interval_end.hour, r.alert_ids)
           for r in covered_times(pairs, spans).collect()}
    assert got == {(1, "A", 1, 5, 2), (1, "A", 8, 9, 1), (2, None, 1, 5, 2), (2, None, 8, 9, 1), (3, "C", 1, 5, 2)}
