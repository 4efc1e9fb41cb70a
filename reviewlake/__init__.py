"""reviewlake: code-review activity analytics on Spark.

Landed API responses of a code-hosting service (organization members,
repositories, teams, pull requests, their detail responses, reviews and
review comments) are scoped to the private repositories of each crawl,
cleaned of unwanted fields by rule, upserted by id into six stored tables,
and summarised per contributor, repository and organization.

Everything is plain DataFrame-to-DataFrame code: Catalyst plans the scans,
joins and aggregations, and nothing passes through the Spark driver.
"""

__version__ = "0.1.0"
