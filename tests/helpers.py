"""Row comparison helpers for tests."""

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def as_bag(rows):
    return Counter(tuple(norm(v) for v in row) for row in rows)


def assert_same_rows(got, expected):
    g, e = as_bag(got), as_bag(expected)
    missing = e - g
    extra = g - e
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
