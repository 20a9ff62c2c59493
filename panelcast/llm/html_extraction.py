"""Extract the main text of web pages by classifying flat text blocks with a decision tree.

The features are the word count and link density of a block, its adjacent blocks and its wider context, plus a few
tag flags. There are no hand-written rules for locating the article and no lists of CSS class names. Each page's
blocks stay in a single array column, so extraction needs no shuffle.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    arrow_udf,
    coalesce,
    col,
    get,
    inline,
    length,
    lit,
    make_valid_utf8,
    split,
    struct,
    xxhash64,
)

from panelcast.llm.decision_tree import Split, classify, fit_tree
from panelcast.llm.expressions import let
from panelcast.llm.html_blocks import Block, split_blocks
from panelcast.llm.html_examples import generate_example_pages

MAX_TRAINING_PAGES = 3000
BLOCK_SEPARATOR = "\n\n"

_FIGURES = Block._fields[1:]


def extract_text_blocks(html: Column) -> Column:
    """Split a page into an array of block structs; see ``html_blocks.Block``."""
    block_type = pa.struct(
        [("text", pa.string()), *((name, pa.float64()) for name in _FIGURES)]
    )

    @arrow_udf(
        f"array<struct<text string, {', '.join(f'{name} double' for name in _FIGURES)}>>"
    )
    def split_blocks_udf(pages: pa.Array) -> pa.Array:
        return pa.array(
            (split_blocks(page.as_py()) for page in pages), pa.list_(block_type)
        )

    return split_blocks_udf(make_valid_utf8(html))


def _features(blocks: Column, number: Column) -> dict[str, Column]:
    """Build the features of the block at index ``number``. A missing neighbour has zero words and link density."""
    features = {name: get(blocks, number)[name] for name in _FIGURES}
    for side, offset in (("previous", -1), ("next", 1)):
        for name in ("words", "link_density"):
            features[f"{side}_{name}"] = coalesce(
                get(blocks, number + offset)[name], lit(0.0)
            )
    return features


@dataclass(frozen=True)
class MainTextExtractor:
    """A decision tree that separates article blocks from boilerplate such as menus, notices, ads and comments."""

    tree: Split | bool

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_pages: int = MAX_TRAINING_PAGES,
        max_depth: int = 16,
        min_gain: float = 0.00003,
    ) -> "MainTextExtractor":
        """Train on pages with an ``html`` column and the expected ``text``.

        At most ``max_pages`` are sampled by hash. A split must correct roughly a ``min_gain`` fraction of their blocks.
        Rows with a null in either column are ignored, and a tree trained on no data rejects every block.
        """
        pages = (
            labelled_df.select("html", "text")
            .dropna()
            .orderBy(xxhash64("html", "text"))
            .limit(max_pages)
        )

        def build_example(block: Column, number: Column) -> Column:
            is_main = array_contains(split("text", BLOCK_SEPARATOR), block["text"])
            features = (
                value.alias(name)
                for name, value in _features(col("blocks"), number).items()
            )
            return struct(is_main.alias("is_main"), *features)

        blocks_df = pages.withColumn("blocks", extract_text_blocks(col("html")))
        table = blocks_df.select(inline(F.transform("blocks", build_example))).toArrow()
        columns = {name: table[name].to_numpy() for name in table.column_names}
        labels = columns.pop("is_main")
        return cls(fit_tree(columns, labels, max_depth, min_gain * len(labels)))

    @classmethod
    def from_examples(cls, spark: SparkSession) -> "MainTextExtractor":
        """Train on the library's built-in labelled pages."""
        html, text = zip(*generate_example_pages())
        return cls.fit(spark.createDataFrame(pa.table({"html": html, "text": text})))

    def transform(self, pages: DataFrame) -> DataFrame:
        """Add ``text`` (the main-content blocks of the full ``html``, separated by blank lines) and ``n_chars``.

        Rows are processed independently, so duplicate rows and nulls in other columns have no effect. The text is
        empty if the HTML is null, empty or has no main-content block.
        """

        def select_main_text(blocks: Column) -> Column:
            return F.filter(
                blocks, lambda _, number: classify(self.tree, _features(blocks, number))
            )["text"]

        text = array_join(
            let(extract_text_blocks(col("html")), select_main_text), BLOCK_SEPARATOR
        )
        return pages.withColumn("text", text).withColumn(
            "n_chars", length("text").cast("bigint")
        )
