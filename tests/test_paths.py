"""Markov credit against paths followed one by one, and hand-computed conversion paths."""

import datetime as dt
import random
from collections import Counter

import pytest

from clickmart.operators import paths
from clickmart.rules import DEFAULT_RULES
from clickmart.sources.schemas import LEADS, SESSIONS

DAY = dt.datetime(2025, 3, 1)


def visit(visitor, hours, source, medium="cpc"):
    return (visitor, None if hours is None else DAY + dt.timedelta(hours=hours), "/", source, medium, "c", None)


def lead(visitor, hours, amount=100, reason=DEFAULT_RULES.success_reason, lead_id=None):
    return (visitor, lead_id or f"{visitor}-{hours}", DAY + dt.timedelta(hours=hours), amount, reason, 1, "base")


def brute_force(visits, leads):
    """Follow each visitor's path, then let all paths flow through the chain until they end."""
    moves, buyers = Counter(), 0
    for visitor in {v[0] for v in visits}:
        clicks = sorted({(v[1], v[3] is None, v[3] or "") for v in visits
                         if v[0] == visitor and v[1] and v[4] not in (None, "organic")})
        if not clicks:
            continue
        sold = [x[2] for x in leads if x[0] == visitor and x[4] == DEFAULT_RULES.success_reason and x[2] >= clicks[0][0]]
        path = ["start"]
        for when, unknown, source in clicks:
            state = (unknown, source)
            if (not sold or when <= min(sold)) and path[-1] != state:
                path.append(state)
        buyers += bool(sold)
        path.append("sale" if sold else "none")
        moves.update(zip(path, path[1:]))
    sources = {s for pair in moves for s in pair} - {"start", "sale", "none"}

    def chance(without=None):
        at, sold = Counter({"start": 1.0}), 0.0
        for _ in range(3000):
            following = Counter()
            for state, p in at.items():
                out = {b: n for (a, b), n in moves.items() if a == state}
                for target, n in out.items():
                    if target == "sale":
                        sold += p * n / sum(out.values())
                    elif target not in ("none", without):
                        following[target] += p * n / sum(out.values())
            at = following
        return sold
    whole = chance()
    effects = {s: 1 - chance(s) / whole for s in sources} if buyers else dict.fromkeys(sources)
    total = sum(effects.values()) if buyers else None
    return {(None if s[0] else s[1]): (e, buyers * e / total if buyers else None) for s, e in effects.items()}


@pytest.mark.parametrize("seed", range(3))
def test_markov_credit_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    visits = [visit(f"v{rng.randrange(12)}", rng.choice([None, *range(60)]) if rng.random() < 0.3 else rng.randrange(60) / 4,
                    rng.choice(["vk", "Vk", "yandex", None, ""]), rng.choice(["cpc", "cpc", "email", "organic", None])) for _ in range(70)]
    leads = [lead(f"v{rng.randrange(14)}", rng.randrange(50), reason=rng.choice([None, DEFAULT_RULES.success_reason])) for _ in range(14)]
    leads.append((None, "x", DAY, 1, DEFAULT_RULES.success_reason, 142, None))
    found = paths.markov_channel_attribution(
        spark.createDataFrame(visits + visits[:9], SESSIONS), spark.createDataFrame(leads + leads[:2], LEADS)).collect()
    expected = brute_force(visits, leads)
    assert {r.utm_source for r in found} == expected.keys() and len(found) == len(expected)
    for r in found:
        assert (r.removal_effect, r.credited_sales) == pytest.approx(expected[r.utm_source], abs=2e-6)


def test_markov_credit_without_sales_or_visits(spark):
    none = spark.createDataFrame([], LEADS)
    rows = paths.markov_channel_attribution(spark.createDataFrame([visit("a", 1, "vk")], SESSIONS), none).collect()
    assert [tuple(r) for r in rows] == [("vk", None, None)]
    assert paths.markov_channel_attribution(spark.createDataFrame([], SESSIONS), none).count() == 0


def test_credited_sales_add_up_to_the_buyers(spark, data_root):
    t = [spark.read.parquet(str(data_root / "sf0.01" / f"{name}.parquet")) for name in ("sessions", "leads")]
    buyers = paths.path_moves(*t).where("target = 'sale'").agg({"n": "sum"}).first()[0]
    credited = [r.credited_sales for r in paths.markov_channel_attribution(*t).collect()]
    assert buyers > 0 and sum(credited) == pytest.approx(buyers, abs=1e-4)


def test_conversion_paths_by_hand(spark):
    visits = [visit("a", 5, "vk"), visit("a", 1, "yandex", "organic"), visit("a", 7, "yandex"), visit("a", 50, "late"),
              visit("b", 1, None), visit("b", 1, "vk"), visit("b", None, "untimed"), visit("d", 1, "dzen")]
    leads = [lead("a", 10, 30), lead("a", 20, None), lead("b", 1, 5), lead("c", 3, 7), lead("d", 2, reason="lost"), lead(None, 2)]
    found = paths.conversion_paths(spark.createDataFrame(visits * 2, SESSIONS), spark.createDataFrame(leads, LEADS)).collect()
    assert {tuple(r.path): tuple(r)[1:] for r in found} == {
        ("yandex", "vk"): (2, 1, 30), ("vk", None): (1, 1, 5), (): (1, 1, 7)}
