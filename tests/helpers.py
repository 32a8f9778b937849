import datetime
import math
from collections import Counter


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    return v


def bag(rows):
    """Order-insensitive multiset of normalised rows."""
    return Counter(tuple(norm(x) for x in r) for r in rows)


def rows(df):
    return [tuple(r) for r in df.collect()]
