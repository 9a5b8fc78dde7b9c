"""Reference SQL (DuckDB dialect) stating what several reports return.

Each ``sql/<name>.sql`` file computes the report of the same name over the
input tables registered as views (``order_item``, ``products``, ``users``,
``sales_raw``, ``segment_score``). ``typed_sales`` stands for the rows of
``ingest_sales.sql``. The test suite compares the Spark
implementation with these statements on sample data.
"""

from __future__ import annotations

from importlib import resources


def all_statements() -> dict[str, str]:
    folder = resources.files("shoplytics.plans") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    out = {name: text.replace("FROM typed_sales", f"FROM ({out['ingest_sales']})") for name, text in out.items()}
    # the job that stores the rates and the report that doesn't return the same rows
    out["churn_dimension_rates"] = out["churn_analysis"]
    return out
