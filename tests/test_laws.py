"""Laws of restatement handling on generated fund lines (made up for the
test): row order, replayed files and extra lower versions never change the
current state or the NAV."""

import datetime as dt
import random

import pytest

from lookthrough.plans import facts, nav, staging
from lookthrough.sources import loaded_lines
from tests.rows import BASE_TIME, fund_lines

TYPES = ["Valuation", "Call", "Distribution", "Commitment"]


def generate(seed: int, n: int = 60):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        rows.append(
            dict(
                fund=rnd.choice(["F1", "F2", None]),
                type=rnd.choice(TYPES),
                date=dt.date(2021, rnd.randint(1, 6), rnd.choice([1, 15, 28])),
                index=rnd.choice([1, 1, 2, 7, None]),
                amount=rnd.choice([None, 0, 100, -30, 55.5]),
                at=BASE_TIME + dt.timedelta(days=rnd.randint(0, 3)),
                file=f"landing/feed/fund_data/f{rnd.randint(0, 4)}.csv",
                line=i + 1,
            )
        )
    return rows


def state(spark, rows):
    stg = staging.stage_funds(loaded_lines(fund_lines(spark, rows)))
    cur = sorted(map(tuple, facts.current_fund_transactions(stg).select("fund_name", "transaction_type", "transaction_date", "source_file", "line_no").collect()), key=str)
    navs = sorted(map(tuple, nav.fund_nav(facts.current_fund_transactions(stg)).collect()), key=str)
    return cur, navs


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_order_replays_and_lower_versions_do_not_matter(spark, seed):
    rows = generate(seed)
    base = state(spark, rows)
    shuffled = rows[:]
    random.Random(seed + 100).shuffle(shuffled)
    assert state(spark, shuffled) == base
    replayed = rows + [r for r in rows if r["file"].endswith("f1.csv")]
    assert state(spark, replayed) == base
    lower = [
        dict(r, index=0.5, line=1000 + i, file="landing/feed/fund_data/late.csv")
        for i, r in enumerate(rows)
        if r["index"] is not None and r["fund"] is not None
    ]
    cur, navs = state(spark, rows + lower)
    assert navs == base[1]
    assert cur == base[0]
