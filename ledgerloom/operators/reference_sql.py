"""Reference SQL for the warehouse queries, written independently of the DataFrame code.

Each query has a ``sql/<query>.sql`` file holding a plain SELECT over the raw
extract tables (registered under their table names) and the shared staged
tables and marts in ``sql/base/``.  :func:`reference_sql` assembles the
``WITH`` clause the query needs.  The SQL states what a query returns in a
second, independent form, and the tests compare the Spark result with it.
Marts are stated without their build timestamp.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

# Shared building blocks, in dependency order.
BASE_TABLES: tuple[str, ...] = (
    "stg_account_account",
    "stg_account_move",
    "stg_account_move_line",
    "stg_sale_order",
    "stg_sale_order_line",
    "stg_stock_move",
    "stg_res_partner",
    "stg_product_product",
    "stg_res_company",
    "dim_account",
    "fct_general_ledger",
    "fct_trial_balance",
    "fct_sales_orders",
    "dim_customers",
    "bridge_sales_to_gl",
    "fct_stock_movements",
    "bridge_stock_to_gl",
)


@cache
def _read(relative: str) -> str:
    return resources.files("ledgerloom.operators").joinpath("sql", relative).read_text()


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def _references(sql: str) -> set[str]:
    words = set(re.findall(r"[A-Za-z_][A-Za-z0-9_]*", _strip_comments(sql)))
    return {b for b in BASE_TABLES if b in words}


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    root = resources.files("ledgerloom.operators").joinpath("sql")
    return sorted(p.name[:-4] for p in root.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The complete reference query ``name`` with the CTEs it needs."""
    body = _read(f"{name}.sql")
    needed: set[str] = set()
    pending = _references(body)
    while pending:
        item = pending.pop()
        if item in needed:
            continue
        needed.add(item)
        pending |= _references(_read(f"base/{item}.sql")) - needed
    ctes = [f"{b} AS (\n{_strip_comments(_read(f'base/{b}.sql')).strip()}\n)" for b in BASE_TABLES if b in needed]
    text = _strip_comments(body).strip()
    if not ctes:
        return text + "\n"
    own = re.match(r"(?is)^with\s+(recursive\s+)?", text)
    if own:
        # the query's own CTEs follow the shared ones in one WITH clause
        head = "WITH RECURSIVE " if own.group(1) else "WITH "
        return head + ",\n".join(ctes) + ",\n" + text[own.end():] + "\n"
    return "WITH " + ",\n".join(ctes) + "\n" + text + "\n"
