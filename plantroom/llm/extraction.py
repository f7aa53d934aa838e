"""Main text extraction from web pages using per-host consensus on container paths.

Scoring a single page is unreliable: a long, unmarked sidebar can outscore a short article. Pages on a host
share a template, so each votes for its best container's path and the consensus paths are used for all of them.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantroom.llm.html_page import Page
from plantroom.llm.runtime import (
    unique_column_name,
    stored,
    make_text_udf,
    sanitize_text,
)
from plantroom.operators.relational import lookup


def find_consensus_paths(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.2
) -> DataFrame:
    """For each ``host`` in ``pages (url, html)``, return the ``paths`` meeting both vote thresholds, most votes first.

    A host can have several templates, but at most ``1 / min_share`` consensus paths. Ties are broken by
    path name. Pages without a host or without prose do not vote.
    """

    def find_best_paths(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [Page(html).best_path() for html in html_batch.to_pylist()], pa.string()
        )

    path = make_text_udf(pages.sparkSession, find_best_paths, "string")(
        sanitize_text("html")
    )
    votes = stored(
        pages.select(_extract_host().alias("host"), path.alias("path"))
        .groupBy("host", "path")
        .count()
    ).dropna()
    host_totals = stored(votes.groupBy("host").agg(F.sum("count").alias("turnout")))
    consensus_paths = lookup(votes, host_totals, ["host"]).filter(
        f"count >= {min_votes} AND count >= {min_share} * turnout"
    )
    return consensus_paths.groupBy("host").agg(
        F.expr("sort_array(collect_list(struct(-count, path))).path AS paths")
    )


def extract_text(
    pages: DataFrame, consensus_paths: DataFrame | None = None
) -> DataFrame:
    """Set ``text`` to the article's blocks in document order, with HTML entities decoded and whitespace collapsed.

    Each page uses the first matching consensus path for its host, falling back to its own best container.
    ``consensus_paths`` defaults to ``find_consensus_paths(pages)``. Null HTML or HTML without prose yields
    an empty string, and a page with a null or unparseable URL is scored on its own. Duplicate rows and other
    columns are preserved, and empty input returns no rows.
    """

    def extract_batch(html_batch: pa.Array, paths_batch: pa.Array) -> pa.Array:
        return pa.array(
            map(_extract_main_text, html_batch.to_pylist(), paths_batch.to_pylist()),
            pa.string(),
        )

    host_col = unique_column_name(pages, "host")
    paths_col = unique_column_name(pages, "paths")
    consensus_paths = (
        find_consensus_paths(pages) if consensus_paths is None else consensus_paths
    )
    pages_with_paths = lookup(
        pages.withColumn(host_col, _extract_host()),
        stored(consensus_paths.toDF(host_col, paths_col)),
        [host_col],
        "left",
    )
    text = make_text_udf(pages.sparkSession, extract_batch, "string")(
        sanitize_text("html"), F.col(paths_col)
    )
    return pages_with_paths.withColumn("text", text).drop(host_col, paths_col)


def _extract_main_text(html: str, paths: list[str] | None) -> str:
    page = Page(html)
    for path in paths or ():
        if (text := page.text_at(path)) is not None:
            return text
    return page.text_at(page.best_path()) or ""


def _extract_host() -> Column:
    hostname = F.regexp_extract(
        F.lower("url"),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]+)",
        1,
    )
    return F.nullif(hostname, F.lit(""))
