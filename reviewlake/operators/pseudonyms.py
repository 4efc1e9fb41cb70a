"""Activity that can be shared without naming anyone."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.search import TEXT

SOMEONE = "someone"


def pseudonym(account: Column, secret: str) -> Column:
    """HMAC-SHA256 of an account's id: equal for equal ids and secrets, and not
    to be worked out without the secret.  The secret is in the query's plan, so
    keep event logs of such queries to yourself."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(account.cast("string"), "UTF-8")), 256))), 256)


def without_mentions(texts: DataFrame, logins: DataFrame) -> DataFrame:
    """``texts`` (``kind``, ``_org``, ``id``, ``text``) with every "@" and login
    of ``logins``, in any case, replaced by "@someone".  The longest login that
    no letter, digit, "-" or "_" follows counts.

    What follows each "@" is cut where a login may end, and joined with the
    logins, so neither side has to fit a task."""
    names = logins.where(F.length("login") > 0).select(F.lower("login").alias("name")).distinct()
    longest = logins.agg(F.max(F.length("login"))).first()[0] or 0
    # One more character shows whether the login ends there.
    after = F.regexp_extract_all("text", F.lit(f"(?s)@(?=(.{{0,{longest + 1}}}))"), F.lit(1))
    ends = F.filter(F.sequence(F.lit(1), F.greatest(F.length("after"), F.lit(1))), lambda n: (n <= longest) & ~F.substr(
        F.col("after"), n + 1, F.lit(1)).rlike(r"[\p{L}\p{Nd}_-]"))
    found = (texts.where(F.contains("text", F.lit("@"))).select(*TEXT, F.posexplode(after).alias("at", "after"))
             .select(*TEXT, "at", "after", F.explode(ends).alias("n"))
             .select(*TEXT, "at", "n", F.lower(F.left("after", F.col("n"))).alias("name"))
             .join(names, "name", "left_semi").groupBy(*TEXT, "at").agg(F.max("n").alias("n"))
             .groupBy(*TEXT).agg(F.map_from_entries(F.collect_list(F.struct("at", "n"))).alias("mentions")))
    pieces = F.split("text", "@")
    # Piece i follows the "@" number i - 1.
    changed = F.array_join(F.transform(pieces, lambda piece, i: F.when(
        (i > 0) & F.map_contains_key("mentions", i - 1),
        F.concat(F.lit(SOMEONE), F.substr(piece, F.element_at("mentions", i - 1) + 1))).otherwise(piece)), "@")
    return texts.join(found, TEXT, "left").withColumn(
        "text", F.when(F.col("mentions").isNotNull(), changed).otherwise(F.col("text"))).drop("mentions")
