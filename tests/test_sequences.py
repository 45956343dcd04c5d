"""Purchase sequences against a brute-force count over every candidate. All purchases are made up."""

import datetime as dt
import itertools
import random

from basketry.plans.sequences import purchase_sequences

SCHEMA = "ss_customer_sk long, ss_item_sk long, ss_sold_ts timestamp, ss_ticket_number long"


def holds(history, sequence):
    days = iter(history)
    return all(any(set(part) <= day for day in days) for part in sequence)


def brute_force(rows, least):
    """Grow sequences product by product, in a new set or in the last one, and count their histories afresh."""
    histories = {}
    for customer, item, ts, _ in rows:
        if customer is not None and item is not None:
            histories.setdefault(customer, {}).setdefault(ts.date(), set()).add(item)
    histories = [[days[d] for d in sorted(days)] for days in histories.values()]
    items = sorted(set(itertools.chain(*itertools.chain(*histories))))
    found, grown = {}, [()]
    while grown:
        wider = {s + ((i,),) for s in grown for i in items} | {s[:-1] + (s[-1] + (i,),) for s in grown if s for i in items if i > s[-1][-1]}
        counts = {s: sum(holds(h, s) for h in histories) for s in wider}
        grown = [s for s, n in counts.items() if n >= least]
        found |= {s: counts[s] for s in grown}
    return found


def found_by_job(frame, **settings):
    rows = purchase_sequences(frame, **settings).collect()
    out = {tuple(map(tuple, r["sequence"])): r["customers"] for r in rows}
    assert len(out) == len(rows)
    return out


def test_sequences_equal_brute_force(spark):
    draw = random.Random(3)
    start = dt.datetime(2026, 1, 1, 23, 30)
    rows = []
    for customer in range(60):
        for _ in range(draw.randint(1, 9)):
            when = start + dt.timedelta(hours=draw.randint(0, 150))
            rows.append((customer, draw.choice([1, 1, 2, 3, 10, 20]), when, draw.choice([None, 5])))
    # A long habit: the same product on twelve days, which three customers share.
    rows += [(c, 7, start + dt.timedelta(days=d), 1) for c in (100, 101, 102) for d in range(12)]
    rows += rows[:50] + [(None, 1, start, 1), (4, None, start, 1), (None, None, start, None)]
    expected = brute_force(rows, 4)
    assert found_by_job(spark.createDataFrame(rows, SCHEMA).repartition(4)) == expected
    assert any(len(part) > 1 for s in expected for part in s) and max(map(len, expected)) > 2


def test_sequences_longer_than_ten_sets(spark):
    rows = [(c, 7, dt.datetime(2026, 1, 1 + d), 1) for c in range(3) for d in range(12)]
    assert found_by_job(spark.createDataFrame(rows, SCHEMA)) == {((7,),) * n: 3 for n in range(1, 13)}


def test_no_known_customer(spark):
    assert found_by_job(spark.createDataFrame([(None, 1, dt.datetime(2026, 1, 1), 1)], SCHEMA)) == {}
