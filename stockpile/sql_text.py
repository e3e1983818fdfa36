"""Access to the SQL files that state some query results independently.

A few queries have a plain SQL statement of their result over the landed
tables (registered as views under their table names), kept as ``.sql`` files
beside the query's code. Tests run them in an embedded SQL engine and compare
with the Spark query.
"""

from __future__ import annotations

import re
from importlib import resources


def read_sql(relative_path: str) -> str:
    """Text of ``<package>/<relative_path>``, e.g. ``plans/consumer_lag.sql``."""
    return resources.files("stockpile").joinpath(relative_path).read_text(encoding="utf-8")


# Named building blocks a statement may reference, in dependency order.
BLOCKS = (
    ("decoded_topic", "operators/decoded_stock_topic.sql"),
    ("validated", "operators/validated_records.sql"),
    ("merged_channels", "operators/merged_channel_log.sql"),
    ("recovered_stock", "operators/sql/recovered_state.sql"),
    ("first_events", "operators/sql/deduped_fold_events.sql"),
    ("recent_sales", "plans/sql/recent_sales.sql"),
    ("transfer_legs", "plans/sql/transfer_legs.sql"),
    ("fold_events", "operators/sql/fold_events.sql"),
    ("fold_steps", "plans/sql/fold_steps.sql"),
    ("changelog", "plans/sql/changelog.sql"),
    ("stock_levels", "plans/sql/stock_levels.sql"),
)


def compose(relative_path: str, **blocks: str) -> str:
    """One standalone statement: the file's SELECT preceded by the blocks it uses.

    A block is a named subquery over the landed tables, listed in ``BLOCKS``; ``blocks`` replaces a
    block's file, e.g. ``fold_events="operators/sql/deduped_fold_events.sql"``.
    """
    body = read_sql(relative_path)
    sources = {name: blocks.get(name, path) for name, path in BLOCKS}
    needed: set[str] = set()
    pending = [body]
    while pending:
        text = pending.pop()
        for name, path in sources.items():
            if name not in needed and re.search(rf"\b{name}\b", _strip_comments(text)):
                needed.add(name)
                pending.append(read_sql(path))
    ctes = [f"{name} AS (\n{read_sql(sources[name])}\n)" for name, _ in BLOCKS if name in needed]
    if not ctes:
        return body
    code = _strip_comments(body).lstrip()
    if re.match(r"(?i)with\s", code):
        # The statement has its own WITH clause: the blocks come first in it.
        return "WITH " + ",\n".join(ctes) + ",\n" + code[4:].lstrip()
    return "WITH " + ",\n".join(ctes) + "\n" + body


def _strip_comments(text: str) -> str:
    return "\n".join(line.split("--", 1)[0] for line in text.splitlines())
