"""DuckDB statements that state what the warehouse jobs return.

Each ``<name>.sql`` file computes one result directly from the raw tables
(registered as views under their own names).  A first line
``-- uses: a, b`` names other files whose results it reads; they are
prepended as common table expressions.  The statements restate the rules in
plain SQL, independently of the Spark code, and the tests compare both.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent

# Results without a fixed value: their load time (dwh_create_date) or an
# estimate, so they are compared in the tests with those columns set aside.
TIMESTAMPED = {
    "silver_crm_cust_info": "cleansed_customers",
    "silver_crm_cust_info_as_written": "cleansed_customers_as_written",
    "silver_crm_prd_info": "cleansed_products",
    "silver_crm_sales_details": "cleansed_sales",
    "silver_crm_sales_details_as_written": "cleansed_sales_as_written",
    "silver_erp_cust_az12": "cleansed_demographics",
    "silver_erp_cust_az12_as_written": "cleansed_demographics_as_written",
    "silver_erp_loc_a101": "cleansed_locations",
    "silver_erp_px_cat_g1v2": "cleansed_categories",
}

HELPERS = {"extract_fields", "extract_checks"} | set(TIMESTAMPED.values())


def _read(name: str) -> tuple[list[str], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    uses: list[str] = []
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- uses:"):
        uses = [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return uses, text


def _order(name: str, seen: list[str]) -> None:
    uses, _ = _read(name)
    for dep in uses:
        if dep not in seen:
            _order(dep, seen)
    if name not in seen:
        seen.append(name)


def statement(name: str) -> str:
    """The full DuckDB statement of ``name`` with its dependencies inlined."""
    order: list[str] = []
    _order(name, order)
    deps = order[:-1]
    _, body = _read(name)
    lines = [line for line in body.splitlines() if not line.startswith("--")]
    body = "\n".join(lines).strip()
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_strip(d)}\n)" for d in deps)
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def _strip(name: str) -> str:
    _, body = _read(name)
    inner = "\n".join(line for line in body.splitlines() if not line.startswith("--")).strip()
    if inner.upper().startswith("WITH "):
        return f"SELECT * FROM ({inner})"
    return inner


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def oracle_queries() -> dict[str, str]:
    """Statements for every job whose result is fixed by its inputs."""
    return {n: statement(n) for n in names() if n not in HELPERS}


def timestamped_queries() -> dict[str, str]:
    """Statements for the cleansing jobs, without their load-time column."""
    return {job: statement(helper) for job, helper in TIMESTAMPED.items()}
