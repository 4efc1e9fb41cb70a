"""Landed list responses as items in crawl order.

A crawl requests each list page by page; an item's place in the crawl is
its page number, then its index in the page.  ``flatten_pages`` numbers the
items of each requested list in that order (``seq``, from 1) without sending
a whole list through one task (see ``operators.sequence``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.sequence import sequence_number

# The request a list response belongs to, per landed table.
LIST_KEYS = {
    "member_list": ["_org", "_run"],
    "repository_list": ["_org", "_run"],
    "team_list": ["_org", "_run", "_repo"],
    "pull_list": ["_org", "_run", "_repo"],
    "review_list": ["_org", "_run", "_repo", "_pull_number"],
    "comment_list": ["_org", "_run", "_repo", "_pull_number"],
}

def flatten_pages(items: DataFrame, list_keys) -> DataFrame:
    """Add ``seq``: each item's 1-based place within its list (``list_keys``),
    by page, then position in the page, then id.  Repeated rows are kept and
    take consecutive places."""
    return sequence_number(items, list(list_keys), F.col("_page"), ["_pos", "id"])
