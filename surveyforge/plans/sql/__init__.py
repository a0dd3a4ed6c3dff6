"""Reference SQL, one file per job, stating in plain DuckDB/ANSI SQL what the job returns.

The files read the survey tables as views named ``survey_answers``,
``survey_questions``, ``token_vocab`` and ``batch_scores``. Tests run them in
DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent


def load(name: str) -> str:
    """The SQL of ``name``, with ``@other@`` replaced by the subquery of file ``other``."""
    text = (HERE / f"{name}.sql").read_text()
    return re.sub(r"@(\w+)@", lambda m: "(" + load(m.group(1)).strip().rstrip(";") + ")", text)


def available() -> list[str]:
    """Names of the jobs with reference SQL; files starting with '_' are shared parts."""
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("_"))
