"""Removing the lines that a site repeats on many of its pages, in built-in functions only.

A line is boilerplate on a host if the share of the host's pages that contain it exceeds a ratio. The same line
may be content on another host. Lines are compared without the white space around them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    xxhash64,
)

from panelcast.llm.expressions import sorted_contains
from panelcast.llm.tables import materialize_result, unique_column_name, stored
from panelcast.operators.lookup import Lookup

BOILERPLATE_RATIO = 0.05

# A larger table of hosts and the hashes of their boilerplate is joined by a salted shuffle.
BROADCAST_BYTES = 32 << 20


def remove_boilerplate(
    documents: DataFrame,
    host: Column | str = "source",
    ratio: float = BOILERPLATE_RATIO,
) -> DataFrame:
    """Drop boilerplate lines from ``text``, and add ``n_lines``, counted beforehand, and ``n_dropped_lines``.

    A line that only one page has is not repeated, so it stays whatever its share. For web pages, pass the host
    as ``try_parse_url(url, 'HOST')``.

    Every row is kept, with an empty text if it had nothing but boilerplate. Blank lines stay. A null text stays
    null, has no lines and is not counted as a page. Copies of a page count once, so that a mirrored article is
    not taken for boilerplate, and so does a line that a page repeats. Pages with a null host form one host.
    """
    site, known, lines, kept = (
        unique_column_name(documents, name)
        for name in ("site", "boilerplate", "lines", "kept")
    )
    # As a struct, a null host equals itself in a join.
    own_site = struct((col(host) if isinstance(host, str) else host).alias("host"))
    pages = documents.select(own_site.alias("site"), "text").dropna(subset="text")
    by_site = materialize_result(
        lambda: _find_boilerplate_by_site(pages, ratio), "boilerplate"
    ).toDF(site, known)
    sited = documents.withColumn(site, own_site)
    row_bytes = (
        8 * size(known).cast("bigint") + octet_length(col(site).cast("string")) + 64
    )
    if (by_site.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES:
        joined = sited.join(broadcast(by_site), site, "left")
    else:
        joined = Lookup(by_site).attach(sited, [site])

    content = F.filter(
        lines, lambda line: ~sorted_contains(col(known), _line_hash(line))
    )
    filtered = joined.withColumn(lines, split("text", "\n")).withColumn(kept, content)
    n_lines, n_kept = (
        coalesce(array_size(name), lit(0)).cast("bigint") for name in (lines, kept)
    )
    results = {
        "text": array_join(kept, "\n"),
        "n_lines": n_lines,
        "n_dropped_lines": n_lines - n_kept,
    }
    return filtered.withColumns(results).drop(site, known, lines, kept)


def _line_hash(line: Column) -> Column:
    return xxhash64(trim(line, lit(" \t\r")))


def _find_boilerplate_by_site(pages: DataFrame, ratio: float) -> DataFrame:
    """Each site's boilerplate as one sorted array of hashes.

    However many pages a site has, at most its mean number of lines per page divided by ``ratio`` can qualify.
    """
    # The blank line is never boilerplate. Counting it once on every page gives the page total in the same pass.
    blank = _line_hash(lit(""))
    on_page = array_union(transform(split("text", "\n"), _line_hash), array(blank))
    distinct = pages.select(
        "site", xxhash64("text").alias("page"), on_page.alias("lines")
    ).distinct()
    counts = (
        distinct.select("site", explode("lines").alias("line"))
        .groupBy("site", "line")
        .count()
    )
    counts = stored(counts.filter(col("count") > 1), "line-counts")
    totals = counts.filter(col("line") == blank).select(
        "site", col("count").alias("n_pages")
    )
    lines = counts.filter(col("line") != blank).join(totals, "site")
    frequent = stored(
        lines.filter(col("count") / col("n_pages") > ratio), "frequent-lines"
    )
    return frequent.groupBy("site").agg(sort_array(collect_list("line")).alias("lines"))
