"""Assemble paginated listing responses into one listing per account and run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode, size, when

from lapledger.limits import PAGE_SIZE
from lapledger.operators.joins import lookup_join
from lapledger.operators.ranking import last_per_key
from lapledger.schemas import CALL_ORDER
from lapledger.scratch import materialize

RUN_KEY = ("account_id", "run_id")
PAGE_KEY = (*RUN_KEY, "page_no")


def find_last_pages(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Find the page where each run's pagination ends, given valid pages and their ``length``.

    ``last_page`` is the first page that has fewer than ``page_size`` items (``complete``) or no next page (incomplete).
    Runs without page 1 are omitted.
    """
    page_no = col("page_no")
    available_pages = (
        pages.where(page_no >= 1)
        .groupBy(*PAGE_KEY)
        .agg((F.min("length") < page_size).alias("short"))
    )
    next_pages = available_pages.select(
        *RUN_KEY, (page_no - 1).alias("page_no"), lit(True).alias("followed")
    )
    is_terminal_page = col("short") | col("followed").isNull()
    return (
        available_pages.join(next_pages, list(PAGE_KEY), "left")
        .groupBy(*RUN_KEY)
        .agg(
            F.min(page_no).alias("first_page"),
            F.min(when(is_terminal_page, page_no)).alias("last_page"),
            F.min(when(col("short"), page_no)).alias("first_short_page"),
        )
        .where(col("first_page") == 1)
        .select(
            *RUN_KEY,
            "last_page",
            col("last_page").eqNullSafe(col("first_short_page")).alias("complete")
        )
    )


def read_paged(
    listings: DataFrame, page_size: int = PAGE_SIZE, max_pages: int | None = None
) -> DataFrame:
    """Return the activity ids listed by each run, up to the first partial or missing page.

    Each page uses its latest valid response. A failed page truncates only its own listing.
    ``complete`` is false for listings truncated by a failed page or by ``max_pages``.
    """
    if max_pages is not None:
        listings = listings.where(col("page_no") <= max_pages)
    page_responses = listings.select(
        *PAGE_KEY, *CALL_ORDER, col("payload.id").alias("ids")
    )
    pages = materialize(
        last_per_key(page_responses, PAGE_KEY, CALL_ORDER).withColumn(
            "length", size("ids")
        )
    )
    return (
        lookup_join(pages, find_last_pages(pages, page_size), RUN_KEY)
        .where(col("page_no").between(1, col("last_page")))
        .select(*PAGE_KEY, "complete", posexplode("ids").alias("index", "activity_id"))
        .where(col("activity_id").isNotNull())
        .select(
            *PAGE_KEY, (col("index") + 1).alias("position"), "activity_id", "complete"
        )
    )
