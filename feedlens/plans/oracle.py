"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

The statements live beside the operators as ``operators/sql/<job>.sql``
and read the input tables as views named after them.  Their placeholders
are filled from the same run parameters the jobs default to, so each
statement states what the job returns for its default run.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from ..functions.periods import floor_bucket, to_date, to_datetime
from .params import DEFAULTS, clock_times

SQL_DIR = Path(__file__).resolve().parent.parent / "operators" / "sql"


def _ts(value: dt.datetime) -> str:
    return value.strftime("%Y-%m-%d %H:%M:%S")


def sql_params(params: dict | None = None) -> dict[str, str]:
    p = clock_times() | DEFAULTS
    p.update(params or {})
    as_of = to_datetime(p["as_of"])
    d = as_of.date()
    midnight = dt.datetime(d.year, d.month, d.day)
    return {
        "as_of": _ts(as_of),
        "y_day": (d - dt.timedelta(days=1)).isoformat(),
        "y_lo": _ts(midnight - dt.timedelta(days=1)),
        "y_hi": _ts(midnight),
        "w7_lo": _ts(midnight - dt.timedelta(days=7)),
        "w15_lo": _ts(midnight - dt.timedelta(days=15)),
        "b_lo": _ts(midnight - dt.timedelta(days=1)),
        "b_hi": _ts(floor_bucket(as_of)),
        "start": _ts(to_datetime(p["start"])),
        "end": _ts(to_datetime(p["end"])),
        "end_day": to_date(p["end"]).isoformat(),
        "first_day": to_date(p["first_day"]).isoformat(),
        "last_day": to_date(p["last_day"]).isoformat(),
        "user_ids": ", ".join(map(str, p["user_ids"])),
        "last_day_next": (to_date(p["last_day"]) + dt.timedelta(days=1)).isoformat(),
    }


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def oracle_sql_for(name: str, params: dict | None = None) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return text.format(**sql_params(params))


def oracle_queries(params: dict | None = None) -> dict[str, str]:
    return {name: oracle_sql_for(name, params) for name in sql_names()}
