"""Row comparison helpers: results compared as bags, floats to 9 significant digits."""

from __future__ import annotations

import datetime
import math


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def bag(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def rows_of(df):
    return bag([tuple(r) for r in df.collect()])
