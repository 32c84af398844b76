"""DuckDB statements of what queries return, for checking the Spark jobs.

Each ``sql/<query>.sql`` file is one SELECT over views named after the
survey tables (``responses_2015``, ``responses_2023``, ``route_network``,
``data_dictionary``).  They are written independently of the Spark code so
that agreement between the two is evidence, not repetition.  ``{{name}}``
stands for the statement of another query.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Query name → DuckDB SQL text."""
    texts = {p.stem: p.read_text() for p in sorted(SQL_FOLDER.glob("*.sql"))}

    def whole(name: str) -> str:
        return re.sub(r"\{\{(\w+)\}\}", lambda used: whole(used[1]), texts[name].rstrip().rstrip(";")) + "\n"

    return {name: whole(name) for name in texts}
