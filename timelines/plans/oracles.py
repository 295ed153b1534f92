"""Reference SQL for the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes the result of the job of the same name
over the source tables registered as views under their table names.  The
files are an independent statement of each job's meaning, used by the tests.
Some continue the statement of the cohort from one of its steps.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")

#: Where in the cohort's statement each of these continues.
_CONTINUES = {"next_day_events": "ends AS (", "pooled_item_agreement": "pv AS (",
              "stay_length_by_outcome": "SELECT * FROM c6"}


def _load() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(_SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(_SQL_DIR, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    for name, step in _CONTINUES.items():
        out[name] = out["build_cohort"].split(f"\n{step}")[0] + "\n" + out[name]
    return out


ORACLE_SQL: dict[str, str] = _load()
