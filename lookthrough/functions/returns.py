"""Internal rate of return of dated cashflows."""

from __future__ import annotations

import math

import numpy as np

LOWEST_RATE, HIGHEST_RATE = -0.99, 100.0
DAYS_PER_YEAR = 365


def _root(worth, low: float, high: float, sign: float) -> float:
    """The zero of a sum that has ``sign`` at one point and the other sign at a higher one: Newton's steps, halving where they leave the interval."""
    x = (low + high) / 2
    for _ in range(200):
        gain, loss, gain_falls, loss_falls = worth(x)
        at, by = gain - loss, loss_falls - gain_falls
        if at == 0 or high - low < 1e-15 * max(1.0, abs(x)):
            break
        low, high = (x, high) if at * sign > 0 else (low, x)
        further = x - at / by if by else low
        if abs(further - x) < 1e-15 * max(1.0, abs(x)):
            break
        x = further if low < further < high else (low + high) / 2
        if x in (low, high):
            break
    return x


def internal_rate_of_return(days: np.ndarray, flows: np.ndarray) -> float | None:
    """The yearly rate nearest 0 at which the flows' present value is 0; None if no rate or every rate does that.

    ``days`` are distinct.  Rates from ``LOWEST_RATE`` to ``HIGHEST_RATE``
    count.  With x = log(1 + rate), what the positive flows are worth falls as
    x grows, and so does what the negative ones are worth.  Their values at
    both ends therefore bound the sum in between, and likewise its slope.
    Intervals that may hold several zeros are halved until they can't, so no
    zero is missed.
    """
    days, flows = days[flows != 0], flows[flows != 0].astype(float)
    if not len(flows) or (flows > 0).all() or (flows < 0).all():
        return None
    years = (days - days.min()) / DAYS_PER_YEAR
    sides = np.array([np.maximum(flows, 0), np.maximum(-flows, 0)])
    sums = np.concatenate([sides, sides * years])

    def worth(x: float) -> list[float]:
        """Worth of the positive and the negative flows, and how fast each falls."""
        return (sums @ np.exp(-x * years)).tolist()

    ends = [(x, worth(x)) for x in (math.log1p(LOWEST_RATE), 0.0, math.log1p(HIGHEST_RATE))]
    found = [x for x, at in ends if at[0] == at[1]]
    waiting = [(a, b, at_a, at_b) for (a, at_a), (b, at_b) in zip(ends, ends[1:])]
    while waiting:
        low, high, at_low, at_high = waiting.pop()
        if at_high[0] > at_low[1] or at_low[0] < at_high[1]:
            continue
        one_way = at_high[2] > at_low[3] or at_low[2] < at_high[3]
        if one_way or high - low < 1e-12:
            first, last = at_low[0] - at_low[1], at_high[0] - at_high[1]
            if first * last < 0:
                found.append(_root(worth, low, high, math.copysign(1, first)))
            elif not one_way and abs(first) <= 1e-12 * at_low[0]:
                found.append(low)  # the sum touches 0 without crossing it
            continue
        middle = (low + high) / 2
        at_middle = worth(middle)
        if at_middle[0] == at_middle[1]:
            found.append(middle)
        waiting += [(low, middle, at_low, at_middle), (middle, high, at_middle, at_high)]
    return min((math.expm1(x) for x in found), key=abs, default=None)
