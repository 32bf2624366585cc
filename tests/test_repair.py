import datetime as dt
from collections import defaultdict
from itertools import combinations_with_replacement

from hypothesis import given, settings
from hypothesis import strategies as st

from snapcast.operators.repair import nearest_rising, repaired_counts, repaired_series
from snapcast.plans.repair import repaired_country_series, repaired_location_counts
from snapcast.plans.series import cleaned_reports

FIELDS = "country string, state string, fips int, latitude double, longitude double, reportedDate date, confirmed int, deaths int"


def _by_trial(values):
    """All non-decreasing series over the given values are tried; of the best ones, the highest value at each place."""
    tried = [(sum(abs(a - b) for a, b in zip(s, values)), s) for s in combinations_with_replacement(sorted(set(values)), len(values))]
    least = min(cost for cost, _ in tried)
    return [max(place) for place in zip(*(s for cost, s in tried if cost == least))]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 6), min_size=1, max_size=7))
def test_the_repair_is_the_closest_rising_series(values):
    assert nearest_rising(values) == _by_trial(values)


def _reports(spark, rows):
    return spark.createDataFrame([(c, s, None, None, None, d and dt.date(2020, 7, d), n, k) for c, s, d, n, k in rows], FIELDS)


def test_errors_in_counts_are_repaired(spark):
    rows = [("Italy", "a", d, n, 0) for d, n in [(1, 4), (2, 90), (3, 6), (6, 7), (14, 9)]]
    rows += [("Italy", None, 1, 3, 0), ("Italy", None, 1, 3, 0), ("Italy", None, 1, 2, 1), ("Italy", "a", 7, None, 0), (None, "a", 1, 5, 0), ("Italy", "a", None, 5, 0)]
    counts = repaired_counts(_reports(spark, rows))
    got = {(r.state, r.reportedDate.day): (r.reported, r.repaired) for r in counts.collect()}
    assert got == {
        ("a", 1): (4, 4), ("a", 2): (90, 7), ("a", 3): (6, 7), ("a", 4): (None, 7), ("a", 5): (None, 7), ("a", 6): (7, 7), ("a", 14): (9, 9),
        (None, 1): (5, 5),
    }
    series = sorted(repaired_series(counts).collect(), key=lambda r: r.reportedDate)
    assert [r.day for r in series] == [1, 2, 3, 4, 5, 6, 14] and series[0].locations == 2


def test_no_reports_give_no_rows(spark):
    assert repaired_series(repaired_counts(_reports(spark, []))).count() == 0


def test_jobs_equal_a_plain_version(spark, tables_dir):
    places = defaultdict(lambda: defaultdict(int))
    for r in {tuple(r): r for r in cleaned_reports(spark, tables_dir).collect()}.values():
        if r.country is not None and r.confirmed is not None:
            places[r.country, r.state, r.fips, r.latitude, r.longitude][r.reportedDate] += r.confirmed
    expected, totals = set(), defaultdict(lambda: defaultdict(list))
    for place, reported in places.items():
        dates = sorted(reported)
        for date, after, count in zip(dates, [*dates[1:], None], nearest_rising([reported[d] for d in dates])):
            days = (after - date).days if after else 1
            for k in range(days if 2 <= days <= 7 else 1):
                day = date + dt.timedelta(k)
                expected.add((*place, day, None if k else reported[date], count))
                totals[place[0]][day].append(count)
    assert {tuple(r) for r in repaired_location_counts(spark, tables_dir).collect()} == expected

    series = set()
    for country, by_date in totals.items():
        dates, start, before = sorted(by_date), None, 0
        for date, count in zip(dates, nearest_rising([sum(by_date[d]) for d in dates])):
            if count >= 5:
                start = start or date
                series.add((country, date, len(by_date[date]), sum(by_date[date]), count, (date - start).days + 1, count - before))
                before = count
    rows = [tuple(r) for r in repaired_country_series(spark, tables_dir).collect()]
    assert len(rows) == len(series) and set(rows) == series
