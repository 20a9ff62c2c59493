"""Document fingerprints as Merkle trees over paragraphs and sections, in built-in functions only.

A paragraph is a line. A section ends after a blank line, and after one in eight other paragraphs, chosen by their
hash. The borders depend on content alone, so an insertion changes its own section and shifts no other. Every node
is a SHA-256 digest: two texts have the same root exactly if they are equal.

A null text is empty, and an empty text has one empty paragraph. These are expressions on one row, so other rows
and columns never matter, and their cost is near linear in the length of the text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from panelcast.llm.expressions import let, sorted_contains


def with_fingerprints(documents: DataFrame) -> DataFrame:
    """Add each document's ``tree`` and its root, the ``fingerprint``."""
    return documents.withColumn("tree", merkle_tree(col("text"))).withColumn(
        "fingerprint", col("tree.root")
    )


def merkle_tree(text: Column) -> Column:
    """A struct of ``root`` and ``sections``.

    A section has a ``hash`` and ``paragraphs``; a paragraph has a ``hash``, its ``number`` in the text from 0,
    and ``n_chars``.
    """
    lines = split(coalesce(text, lit("")), "\n")
    sections = let(transform(lines, _paragraph), _build_sections)
    return let(
        sections,
        lambda nodes: struct(
            _parent_hash("root", nodes).alias("root"), nodes.alias("sections")
        ),
    )


def _paragraph(line: Column, number: Column) -> Column:
    return struct(
        sha2(line, 256).alias("hash"),
        number.alias("number"),
        length(line).alias("n_chars"),
    )


def _build_sections(paragraphs: Column) -> Column:
    def ends_section(paragraph: Column) -> Column:
        return (
            (paragraph["n_chars"] == 0)
            | (paragraph["hash"] < "2")
            | (paragraph["number"] == size(paragraphs) - 1)
        )

    def section(previous_last: Column, last: Column) -> Column:
        # Inside a lambda, ``slice`` would copy the whole array for every section.
        children = transform(
            sequence(previous_last + 1, last), lambda number: get(paragraphs, number)
        )
        return struct(
            _parent_hash("section", children).alias("hash"),
            children.alias("paragraphs"),
        )

    def cut_after(lasts: Column) -> Column:
        return transform(
            lasts, lambda last, n: section(coalesce(get(lasts, n - 1), lit(-1)), last)
        )

    return let(F.filter(paragraphs, ends_section)["number"], cut_after)


def _parent_hash(level: str, children: Column) -> Column:
    return sha2(concat_ws(":", lit(level), children["hash"]), 256)


def changed_paragraphs(tree: Column, other: Column) -> Column:
    """The paragraphs of ``tree`` that ``other`` lacks, in order.

    Only its branches that differ are opened: none under equal roots, and otherwise the sections that ``other``
    lacks. Call it both ways round to see what an edit removed and what it added.
    """
    suspects = _flatten_paragraphs(_except_by_hash(tree["sections"], other["sections"]))
    changed = _except_by_hash(suspects, _flatten_paragraphs(other["sections"]))
    return when(tree["root"] == other["root"], array()).otherwise(changed)


def _flatten_paragraphs(sections: Column) -> Column:
    return flatten(sections["paragraphs"])


def _except_by_hash(nodes: Column, others: Column) -> Column:
    hashes = sort_array(others["hash"])
    return let(
        hashes,
        lambda known: F.filter(
            nodes, lambda node: ~sorted_contains(known, node["hash"])
        ),
    )


def tree_similarity(tree: Column, other: Column) -> Column:
    """The share of both texts' characters that lie outside changed paragraphs, from 0 to 1."""
    changed = _count_characters(changed_paragraphs(tree, other)) + _count_characters(
        changed_paragraphs(other, tree)
    )
    total = sum(
        _count_characters(_flatten_paragraphs(side["sections"]))
        for side in (tree, other)
    )
    return 1 - changed / total


def _count_characters(paragraphs: Column) -> Column:
    """Each paragraph counts with its line break, so a blank one has some weight too."""
    return aggregate(
        paragraphs,
        lit(0).cast("bigint"),
        lambda total, paragraph: total + paragraph["n_chars"] + 1,
    )
