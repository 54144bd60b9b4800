"""Property tests: random inputs against plain-Python versions of the same rules."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from sentimill.operators.merge import apply_changes, winning_changes

# Lines built from the characters that matter to CSV parsing.
line_text = st.text(alphabet=st.sampled_from(list('ab,"\r ')), max_size=12)
files = st.lists(st.lists(line_text, min_size=1, max_size=8), min_size=1, max_size=3)


def _brute_merge(base, changes):
    winners = {}
    for c in set(changes):
        key = (c[6], c[0])
        if c[1] not in winners or key > (winners[c[1]][6], winners[c[1]][0]):
            winners[c[1]] = c
    out = {}
    for rid, title, review, sentiment, rating in base:
        out[rid] = (rid, title, review, sentiment, rating, None)
    for rid, c in winners.items():
        if c[2] == "delete":
            out.pop(rid, None)
        else:
            title = out[rid][1] if rid in out else None
            out[rid] = (rid, title, c[3], c[4], c[5], c[0])
    return sorted(out.values())


change = st.tuples(
    st.integers(1, 30),  # change_id
    st.integers(1, 8),  # review_id
    st.sampled_from(["upsert", "delete"]),
    st.sampled_from([None, "", "text a", "text b"]),
    st.sampled_from([None, "positive", "negative"]),
    st.sampled_from([None, 1, 9]),
    st.integers(0, 3),  # changed_at day offset: ties are likely
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(change, max_size=15))
def test_merge_matches_reference(spark, raw):
    # Identical change ids are copies: keep the first drawn row for each id, then redeliver some.
    by_id = {}
    for c in raw:
        by_id.setdefault(c[0], c)
    changes = [(*c[:6], dt.datetime(2026, 1, 1) + dt.timedelta(days=c[6])) for c in by_id.values()]
    changes = changes + changes[:2]
    changes = [(cid, rid, op, None if op == "delete" else r, None if op == "delete" else s, None if op == "delete" else g, t)
               for cid, rid, op, r, s, g, t in changes]
    base = [(i, f"T{i % 2}", f"orig {i}", "positive", 5) for i in range(1, 6)]
    base_df = spark.createDataFrame(base, "review_id long, title_code string, review string, sentiment string, rating int")
    feed = spark.createDataFrame(
        [(cid, rid, op, r, s, g, t, t) for cid, rid, op, r, s, g, t in changes],
        "change_id long, review_id long, op string, review string, sentiment string, rating int, "
        "changed_at timestamp, arrived_at timestamp",
    )
    got = sorted(tuple(r) for r in apply_changes(base_df, winning_changes(feed)).collect())
    want = _brute_merge(base, [(c[0], c[1], c[2], c[3], c[4], c[5], c[6]) for c in changes])
    assert got == want
