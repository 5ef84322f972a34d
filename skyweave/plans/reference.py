"""Reference SQL: plain DuckDB statements of what the survey queries return.

They run over the parquet tables registered as views under their table
names and are used by the tests to check the Spark plans.  The shared core
(``survey_core.sql``) restates matching, calibration and episodes by brute
force; each query module holds its own final SELECT beside its code.
"""

from __future__ import annotations

from pathlib import Path

from skyweave import settings
from skyweave.operators.index import block_factors

_HERE = Path(__file__).parent


def core_ctes(radius: float = settings.MATCH_RADIUS_PX, grid=settings.FLUX_GRID,
              k: float = settings.VARIABILITY_K, n_blocks: int = settings.N_BLOCKS,
              max_err: float = settings.CALIBRATOR_MAX_MAG_ERR) -> str:
    """The shared CTE list (without the leading WITH)."""
    small, large = block_factors(n_blocks)
    text = (_HERE / "survey_core.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    return body.format(radius_sq=repr(float(radius) * float(radius)), gx=grid[0], gy=grid[1],
                       k=repr(float(k)), max_err=repr(float(max_err)), bsmall=small, blarge=large)


def with_core(tail: str, **params) -> str:
    """``WITH <core>, <tail>`` where ``tail`` may add CTEs before its SELECT."""
    return "WITH RECURSIVE " + core_ctes(**params) + tail


def bound_sql(col: str, a, b, closed: bool = True) -> str:
    """SQL text of a time filter; null bounds are unbounded."""
    parts = []
    if a is not None:
        parts.append(f"{col} {'>=' if closed else '>'} {a}")
    if b is not None:
        parts.append(f"{col} {'<=' if closed else '<'} {b}")
    return " AND ".join(parts) if parts else "TRUE"
