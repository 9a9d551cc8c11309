"""Pages of one client that serve the same topic, told by the keywords and search queries they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentscope.operators.components import connected_components
from contentscope.operators.warehouse import PAGE_KEYS


def page_topics(content: DataFrame, queries: DataFrame, most_pages: int = 20) -> DataFrame:
    """Each page that shares a topic with another one, with the topic's size and its leading page.

    Two pages are linked by a keyword or query that at most ``most_pages`` of the
    client's pages have; a commoner one says little about a topic and would
    chain unrelated pages together. The pages of a keyword or query are all
    linked to the first of them, which connects the same pages as linking each pair.
    ``content`` has one row per page, ``queries`` one per page and query.
    """
    pages = content.select(*PAGE_KEYS)
    asked = queries.join(pages, [*PAGE_KEYS])
    terms = (content.select(*PAGE_KEYS, F.lit("keyword").alias("kind"), F.col("keyword_hash_id").alias("term"))
             .unionByName(asked.select(*PAGE_KEYS, F.lit("query").alias("kind"), F.col("query_hash_id").alias("term")))
             .where("term is not null"))
    key = ["client_hash_id", "kind", "term"]
    shared = (terms.groupBy(*key).agg(F.count("*").alias("n"), F.min("content_hash_id").alias("first"))
              .where(F.col("n").between(2, most_pages)))
    links = terms.join(shared, key).select(F.col("content_hash_id").alias("a"), F.col("first").alias("b"))
    topics = connected_components(links).select(F.col("node").alias("content_hash_id"), F.col("component").alias("topic_id"))

    impressions = asked.groupBy("content_hash_id").agg(F.sum("impressions_90d").alias("impressions"))
    members = (topics.join(pages, "content_hash_id").join(impressions, "content_hash_id", "left")
               .fillna(0, ["impressions"]))
    first = F.min(F.struct((-F.col("impressions")).alias("impressions"), "content_hash_id"))["content_hash_id"]
    sizes = members.groupBy("topic_id").agg(F.count("*").alias("topic_pages"), first.alias("leading"))
    return members.join(sizes, "topic_id").select(
        *PAGE_KEYS, "topic_id", "topic_pages", "impressions", (F.col("content_hash_id") == F.col("leading")).alias("is_leading"))
