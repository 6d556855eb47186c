"""Extract the main text of web pages using per-host consensus.

Scoring a page in isolation is unreliable: a long teaser can outscore a short article. However, a host's pages share
a few templates. Each page therefore votes for the path of its top-scoring container, and votes are aggregated per
host. Text is extracted from the page's best container on its top-ranked consensus path, plus any continuations.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from apolaris.llm.batches import iter_slices_by_size
from apolaris.llm.markup import parse_page
from apolaris.llm.tables import read_table, materialise_and_release_shuffles
from apolaris.operators.evaluation import with_columns_once
from apolaris.operators.joins import lookup_join, salted_join

BYTES_PER_BATCH = 2**21
PARSED_PAGE_SCHEMA = """
    declared_language string,
    blocks array<struct<text string, furniture_depth int>>,
    containers array<struct<
        path long, score double, is_part boolean, first_block int, end_block int, furniture_depth int, series int
    >>
"""


def extract_host(url: Column | str) -> Column:
    """Return a URL's lowercase host without user info, port or trailing dot, or null if it has no host."""
    host = F.regexp_extract(
        F.lower(url), r"^\s*(?:[a-z][a-z0-9+.-]*+:)?//(?:[^/?#@]*+@)?([^/?#:\s]++)", 1
    )
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Return each page's ``page_id``, ``url``, ``host``, parsed fields and ``own_path`` (its best container's path)."""
    valid_pages = pages.where(F.col("page_id").isNotNull())
    html_pages = valid_pages.select(
        "page_id", "url", F.make_valid_utf8("html").alias("html")
    )
    parsed_type = StructType.fromDDL(PARSED_PAGE_SCHEMA)
    arrow_type = to_arrow_type(parsed_type)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices_by_size(batch["html"], BYTES_PER_BATCH):
                parsed = pa.array(
                    [parse_page(html) for html in batch["html"][row_slice].to_pylist()],
                    arrow_type,
                )
                yield batch[row_slice].drop_columns("html").append_column(
                    "outline", parsed
                )

    parsed_pages = html_pages.mapInArrow(
        parse_batches, html_pages.drop("html").schema.add("outline", parsed_type)
    )
    scored_paths = F.transform(
        "containers",
        lambda c: F.struct(c["score"].alias("score"), c["path"].alias("path")),
    )
    best = F.array_max(scored_paths)
    return parsed_pages.select(
        "page_id", "url", extract_host("url").alias("host"), "outline.*"
    ).withColumn("own_path", F.when(best["score"] > 0, best["path"]))


def find_consensus_paths(
    parsed_pages: DataFrame, least_votes: int, least_share: float
) -> DataFrame:
    """Return each ``host`` with its ``winners``: the paths that reach both the minimum vote count and vote share.

    The share threshold bounds the number of paths. They are ordered by win rate among the pages that contain them.
    A path that holds the content in one template but is only a wrapper or teaser in another therefore ranks below
    the other template's content path, even if it has more votes.
    """
    if not 0 < least_share <= 1:
        raise ValueError("least_share must be above 0 and at most 1")
    is_vote = F.col("path") == F.col("own_path")
    path_votes = materialise_and_release_shuffles(
        parsed_pages.where(F.col("host").isNotNull() & F.col("own_path").isNotNull())
        .select(
            "host",
            "own_path",
            F.explode(F.array_distinct("containers.path")).alias("path"),
        )
        .groupBy("host", "path")
        .agg(
            F.count_if(is_vote).alias("votes"),
            F.avg(is_vote.cast("int")).alias("win_rate"),
        )
        .where(F.col("votes") > 0)
    )
    host_totals = path_votes.groupBy("host").agg(F.sum("votes").alias("turnout"))
    has_enough_votes = F.col("votes") >= F.greatest(
        F.lit(least_votes), F.col("turnout") * least_share
    )
    ranked_paths = F.sort_array(
        F.collect_list(F.struct("win_rate", "votes", "path")), asc=False
    )
    return (
        salted_join(path_votes, host_totals, ["host"], where=has_enough_votes)
        .groupBy("host")
        .agg(ranked_paths["path"].alias("winners"))
    )


def extract_articles(
    pages: DataFrame, least_votes: int = 3, least_share: float = 0.1
) -> DataFrame:
    """Extract each page's main ``text`` and its length ``n_chars``, with blocks separated by a blank line.

    Also returns ``page_id``, ``url``, ``declared_language`` and ``by_consensus``. The latter is false when a page has
    no host or none of its host's consensus paths, and so falls back to its own best container. HTML that is null or
    has no text yields an empty string. Duplicate rows each cast a vote and are all returned.
    """
    parsed_pages = materialise_and_release_shuffles(parse_pages(pages))
    with_consensus = lookup_join(
        parsed_pages,
        find_consensus_paths(parsed_pages, least_votes, least_share),
        ["host"],
        "left",
    )
    consensus_path = F.get(F.array_intersect("winners", "containers.path"), 0)
    selected = with_columns_once(
        with_consensus,
        path=F.coalesce(consensus_path, "own_path"),
        by_consensus=consensus_path.isNotNull(),
    )
    selected = with_columns_once(
        selected, on_path=F.filter("containers", lambda c: c["path"] == F.col("path"))
    )
    selected = with_columns_once(selected, best=F.array_max("on_path"))
    boilerplate_depth = F.col("best.furniture_depth")

    def is_article_container(container: Column) -> Column:
        is_continuation = (container["series"] == F.col("best.series")) | container[
            "is_part"
        ]
        return is_continuation & (container["furniture_depth"] == boilerplate_depth)

    def get_block_texts(container: Column) -> Column:
        blocks = F.slice(
            "blocks",
            container["first_block"] + 1,
            container["end_block"] - container["first_block"],
        )
        return F.filter(
            blocks, lambda block: block["furniture_depth"] == boilerplate_depth
        )["text"]

    block_texts = F.flatten(
        F.transform(F.filter("on_path", is_article_container), get_block_texts)
    )
    extracted = with_columns_once(selected, text=F.array_join(block_texts, "\n\n"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "declared_language", "by_consensus"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_articles(read_table(spark, data_dir, "pages"))
