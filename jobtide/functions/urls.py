"""Request URLs for the job board API."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, date_add, format_string, lit, url_encode

# The job board's vacancy endpoint and the number of results requested per search page.
BASE_URL = "https://api.jobs.example/vacancies"
PAGE_SIZE = 100


def search_url(
    keyword: Column, day: Column, page: Column, base_url: str = BASE_URL
) -> Column:
    """Build the URL for one page of a single day's search results.

    The keyword is form-encoded so that values like ``C#`` or ``R&D`` cannot alter the request.
    """
    return format_string(
        "%s?text=%s&date_from=%s&date_to=%s&page=%s&per_page=%s",
        lit(base_url),
        url_encode(keyword),
        day.cast("string"),
        date_add(day, 1).cast("string"),
        page,
        lit(PAGE_SIZE),
    )


def detail_url(vacancy_id: Column, base_url: str = BASE_URL) -> Column:
    """Build the URL for a vacancy's full record."""
    return concat(lit(f"{base_url}/"), vacancy_id.cast("string"))
