"""Comparison helpers for the tests."""


def frames_equal(actual, expected, keys, tol=1e-9):
    """Compare two pandas frames row by row after sorting on ``keys``."""
    import pandas as pd
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = actual.sort_values(keys).reset_index(drop=True)
    b = expected.sort_values(keys).reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], b[c]
        if x.dtype.kind == "f" or y.dtype.kind == "f":
            xx, yy = pd.to_numeric(x), pd.to_numeric(y)
            bad = ((xx - yy).abs() > tol * (1 + yy.abs())) | (xx.isna() != yy.isna())
        elif str(x.dtype).startswith("datetime") or str(y.dtype).startswith("datetime"):
            bad = pd.to_datetime(x, utc=True) != pd.to_datetime(y, utc=True)
        else:
            bad = x.astype(str) != y.astype(str)
        assert not bad.any(), f"column {c}: {int(bad.sum())} rows differ\n{a[bad].head()}\n{b[bad].head()}"
