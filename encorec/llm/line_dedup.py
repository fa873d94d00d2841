"""Remove boilerplate lines of web pages by their frequency within a site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """The lower-case host of a URL without port and user; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def text_lines(html: Column) -> Column:
    """The visible lines of a page: block tags end a line, other tags vanish, blank lines go."""
    seen = F.regexp_replace(F.coalesce(html, F.lit("")), r"(?is)<(script|style|head)\b.*?</\1\s*>|<!--.*?-->", "")
    broken = F.regexp_replace(seen, r"(?i)</?(?:p|div|li|ul|ol|br|h[1-6]|tr|td|nav|article|section|footer|header|body)\b[^>]*>", "\n")
    plain = F.regexp_replace(broken, r"<[^>]*>", "")
    return F.filter(F.transform(F.split(plain, r"\s*\n\s*"), lambda x: F.trim(x)), lambda x: x != "")


# Parts into which the pages of every host are dealt when its boilerplate is looked up.
PARTS = 32


def drop_site_lines(pages: DataFrame, ratio: float = 0.04, least_pages: int = 3) -> DataFrame:
    """Per page: page_id, host, the text without boilerplate lines, and how many lines it had and lost.

    ``pages`` has page_id, host and an array ``lines``. A line is boilerplate if more than ``ratio``
    of its host's pages hold it, and ``least_pages`` of them at least. A line counts once per page.
    Pages without a host form one host of their own. Repeated rows count each; null lines read as none.

    With ``ratio`` given, a host has at most as many boilerplate lines as a page has on average, divided
    by ``ratio``, however large it is. That list is copied to every part of the host's pages, so one large
    host is spread over many tasks.
    """
    known = pages.select("page_id", F.coalesce("host", F.lit("")).alias("host"),
                         F.coalesce("lines", F.array().cast("array<string>")).alias("lines"))
    counts = (known.select("host", F.explode(F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x)))).alias("line"))
              .groupBy("host", "line").agg(F.count(F.lit(1)).alias("held")).filter(F.col("held") >= least_pages))
    sizes = known.groupBy("host").agg(F.count(F.lit(1)).alias("size"))
    common = (counts.join(sizes, "host").filter(F.col("held") > ratio * F.col("size"))
              .groupBy("host").agg(F.collect_set("line").alias("common"))
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))))
    kept = F.filter("lines", lambda x: ~F.coalesce(F.array_contains("common", F.xxhash64(x)), F.lit(False)))
    dealt = known.withColumn("part", F.pmod(F.xxhash64("page_id", F.size("lines")), F.lit(PARTS)).cast("int"))
    return (dealt.join(common, ["host", "part"], "left").withColumn("kept", kept)
            .select("page_id", "host", F.array_join("kept", "\n").alias("text"), F.size("lines").alias("lines"),
                    (F.size("lines") - F.size("kept")).alias("dropped")))
