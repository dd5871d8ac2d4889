"""Purged lines, field types, the feed beside the directory, and golden records, each against plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest
from kegstack.functions.text import normalize_name, phone_digits
from kegstack.plans import businesses, layers, listings


def test_golden_records(spark, sf001):
    s = layers.new_settings(spark, sf001, "golden")
    businesses.merge_businesses(spark, s)
    times = listings.run_times(spark, sf001)
    records = listings.latest_records(spark, sf001).filter("id IS NOT NULL").join(times, "run_id").select("*", normalize_name("name").alias("n"), phone_digits("phone").alias("p")).collect()
    home = {r.id: r.id for r in records}

    def root(i):
        while home[i] != i:
            i = home[i]
        return i

    first: dict = {}
    for r in records:
        place = (r.country, r.state_province, r.city)
        for key in (("n", r.n) if r.n else None, ("p", r.p) if r.p and len(r.p) >= 7 else None):
            if key and None not in place:
                a, b = sorted((root(r.id), root(first.setdefault((place, key), r.id))))
                home[b] = a
    groups = defaultdict(list)
    for r in records:
        groups[root(r.id)].append(r)
    got = {r.business_id: r for r in spark.table(f"{s.namespace}.business").collect()}
    assert set(got) == set(groups) and max(map(len, groups.values())) > 1
    for business, members in groups.items():
        members.sort(key=lambda r: r.id)
        members.sort(key=lambda r: r.run_at, reverse=True)
        mine = got[business]
        assert mine.ids == sorted(r.id for r in members)
        for c in ("name", "brewery_type", "phone", "website_url", "postal_code"):
            assert mine[c] == next((r[c] for r in members if r[c]), None)
        point = next(((r.longitude, r.latitude) for r in members if r.longitude is not None and r.latitude is not None), (None, None))
        assert repr((mine.longitude, mine.latitude)) == repr(point)
    members = {r.id: r.business_id for r in spark.table(f"{s.namespace}.business_crosswalk").collect()}
    assert members == {i: root(i) for i in home}
