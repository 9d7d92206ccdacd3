import datetime
import math
from collections import Counter


def _norm(value):
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if hasattr(value, "as_integer_ratio") and not isinstance(value, (int, float)):
        return float(f"{float(value):.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalize(rows):
    return [tuple(_norm(v) for v in row) for row in rows]


def assert_same_rows(spark_df, duck_rows, ordered=False):
    got = normalize([tuple(r) for r in spark_df.collect()])
    want = normalize(duck_rows)
    if ordered:
        assert got == want
    else:
        missing = Counter(want) - Counter(got)
        extra = Counter(got) - Counter(want)
        assert not missing and not extra, (
            f"{len(got)} rows vs {len(want)}; missing {list(missing.items())[:5]}, "
            f"extra {list(extra.items())[:5]}")
