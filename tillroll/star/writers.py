"""Writers that add each star table to a draft, along with any missing-data report."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillroll.functions.rules import all_not_null
from tillroll.quality.star_checks import require_parents
from tillroll.schemas import STAR_TABLES, Star, require_schema
from tillroll.session import run_concurrently
from tillroll.sources.store import Draft, publishing
from tillroll.star import normalise

CUSTOMERS_WITHOUT_COUNTRY = "customers_without_country"
UNDATED_INVOICES = "undated_invoices"


def _require_star_schema(name: str, df: DataFrame) -> DataFrame:
    return require_schema(name, df, STAR_TABLES[name].schema)


def write_products(draft: Draft, staging: DataFrame) -> None:
    """Replace the product dimension."""
    draft.replace(
        "products", _require_star_schema("products", normalise.products(staging))
    )


def write_customers(draft: Draft, staging: DataFrame) -> None:
    """Replace the customer dimension. Customers with a null country are kept and also reported."""
    customers_df = draft.replace(
        "customers", _require_star_schema("customers", normalise.customers(staging))
    )
    draft.replace(
        CUSTOMERS_WITHOUT_COUNTRY,
        customers_df.filter(~all_not_null("country")).select("customer_id"),
    )


def write_invoices(draft: Draft, staging: DataFrame) -> None:
    """Replace the invoices table, routing invoices with no parseable date to undated_invoices."""
    headers_df = _require_star_schema("invoices", normalise.invoice_headers(staging))
    has_date = all_not_null("invoice_date")
    draft.drop("invoices", UNDATED_INVOICES)
    draft.append_split(
        headers_df,
        {
            "invoices": (has_date, headers_df.columns),
            UNDATED_INVOICES: (~has_date, ["invoice_no", "customer_id"]),
        },
    )


def write_invoice_lines(draft: Draft, staging: DataFrame) -> None:
    """Replace the fact table. The draft must already contain invoices from the same staging data."""
    lines_df = normalise.invoice_lines(staging, draft.read(UNDATED_INVOICES))
    draft.replace("invoice_lines", _require_star_schema("invoice_lines", lines_df))


def write_quarantine(draft: Draft, staging: DataFrame) -> None:
    """Replace the quarantine table with rows whose values don't fit the star schema's types."""
    draft.replace("quarantine", normalise.get_quarantined_rows(staging))


WRITERS: dict[str, Callable[[Draft, DataFrame], None]] = {
    "products": write_products,
    "customers": write_customers,
    "invoices": write_invoices,
    "invoice_lines": write_invoice_lines,
    "quarantine": write_quarantine,
}


def rebuild_table(staging: DataFrame, location: str, name: str) -> DataFrame:
    """Rebuild one of products, customers or invoices, and return the written table."""
    with publishing(staging.sparkSession, location) as draft:
        WRITERS[name](draft, staging)
    return draft.read(name)


def rebuild_facts(staging: DataFrame, location: str) -> Star:
    """Rebuild the fact table together with the invoices and products it references."""

    def write_invoices_and_lines() -> None:
        write_invoices(draft, staging)
        write_invoice_lines(draft, staging)

    with publishing(staging.sparkSession, location) as draft:
        run_concurrently(
            draft.spark,
            write_invoices_and_lines,
            lambda: write_products(draft, staging),
        )
        star = Star(draft.read)
        require_parents(star, "invoice_lines")
    return star
