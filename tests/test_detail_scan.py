"""Reports on PR details read only the fields that they need."""

import re

import pytest

from reviewlake.jobs import activity, cleaning, crawl


@pytest.mark.parametrize("job", [crawl.attach_detail, cleaning.clean_pull_diff, activity.pull_size_buckets,
                                 activity.lines_changed_per_contributor])
def test_detail_scan_skips_listed_fields(spark, roots, job):
    spark.conf.set("spark.sql.maxMetadataStringLength", 100_000)
    spark.conf.set("spark.sql.debug.maxToStringFields", 1_000)
    plan = job(spark, roots["sf0.001"])._jdf.queryExecution().toString()
    scans = [found for found in re.findall(r"ReadSchema: struct<.*", plan) if "additions:" in found]
    assert scans
    for read in scans:
        assert not re.search(r"\b(title|head|base|assignees|requested_reviewers|diff_url):", read), read
