"""Comparing result frames regardless of row order."""

from __future__ import annotations

import math

import pandas as pd


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            s = df[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
    return df


def _null(v) -> bool:
    return v is None or bool(pd.isna(v))


def same_rows(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-6) -> tuple[bool, str]:
    """Equal columns and equal multisets of rows; floats compared with ``rel``."""
    if list(got.columns) != list(want.columns):
        return False, f"columns {list(got.columns)} vs {list(want.columns)}"
    if len(got) != len(want):
        return False, f"rows {len(got)} vs {len(want)}"
    a, b = _norm(got), _norm(want)
    cols = list(a.columns)
    a = a.sort_values(cols, na_position="first").reset_index(drop=True)
    b = b.sort_values(cols, na_position="first").reset_index(drop=True)
    for c in cols:
        for i, (x, y) in enumerate(zip(a[c].tolist(), b[c].tolist())):
            if _null(x) or _null(y):
                if _null(x) != _null(y):
                    return False, f"{c} row {i}: {x!r} vs {y!r}"
                continue
            if isinstance(x, float) or isinstance(y, float):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9):
                    return False, f"{c} row {i}: {x!r} vs {y!r}"
            elif x != y:
                return False, f"{c} row {i}: {x!r} vs {y!r}"
    return True, "ok"
