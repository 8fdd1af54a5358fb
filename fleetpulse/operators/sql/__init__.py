"""Plain-SQL statements of what some operators compute.

Each ``.sql`` file states one result over tables registered as views under
their own names (``wait_stats``, ``file_io_stats``, ...) in straightforward SQL
(self-joins, correlated steps), independent of the DataFrame formulation, so
tests can check the operators against it with another engine.
``{name}`` inside a file inlines another file; ``{benign_wait_types}`` is the
quoted benign wait-type list and ``{counter_path_pairs}`` the quoted
``object\\counter`` pairs of the selected counter paths.
"""

from __future__ import annotations

import re
from pathlib import Path

from fleetpulse.functions.constants import BENIGN_WAIT_TYPES, COUNTER_PATHS

_DIR = Path(__file__).parent


def _counter_path_pairs() -> str:
    pairs = []
    for p in COUNTER_PATHS:
        body, counter = p.lstrip("\\").rsplit("\\", 1)
        pairs.append(f"'{body.split('(', 1)[0].lower()}\\{counter.lower()}'")
    return ", ".join(pairs)


def _constants() -> dict[str, str]:
    return {"benign_wait_types": ", ".join(f"'{w}'" for w in BENIGN_WAIT_TYPES),
            "counter_path_pairs": _counter_path_pairs()}


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def load_sql(name: str) -> str:
    """The SQL text of ``name``, with references expanded."""
    text = (_DIR / f"{name}.sql").read_text()
    consts = _constants()

    def expand(m: re.Match) -> str:
        key = m.group(1)
        if key in consts:
            return consts[key]
        return load_sql(key)

    return re.sub(r"\{([a-z_0-9]+)\}", expand, text)
