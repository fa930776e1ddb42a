"""Main-text extraction from web pages using shallow text block features (Kohlschütter et al., 2010)."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from orderloom.llm.batches import map_batches
from orderloom.llm.columns import let, null_to_empty
from orderloom.llm.decision_tree import Tree, fit_tree, predict
from orderloom.llm.html_blocks import BLOCK_TYPE, extract_text_blocks

_OWN_FEATURES = ("furniture", "article", "core", "heading", "words", "link_density")
_NEIGHBOUR_FEATURES = ("words", "link_density")


def train_block_tree(
    labelled_df: DataFrame,
    max_blocks: int = 100_000,
    max_depth: int = 10,
    min_leaf: int = 3,
) -> Tree:
    """Train a block classifier on pages with ``html`` and ``main_text`` (one block per line).

    Uses a hash-based sample of at most ``max_blocks`` blocks. Pages with a null ``main_text`` are
    ignored. If there are no labelled blocks, the tree keeps every block.
    """
    pages = labelled_df.where(F.col("main_text").isNotNull()).select(
        _parse_blocks().alias("blocks"),
        F.split("main_text", "\n").alias("lines"),
        F.xxhash64("html").alias("page"),
    )

    def build_example(block: Column, position: Column) -> Column:
        features = [
            value.alias(name)
            for name, value in _block_features(F.col("blocks"), position).items()
        ]
        is_main = F.array_contains("lines", block["text"])
        return F.struct(
            F.xxhash64("page", position).alias("draw"),
            is_main.alias("is_main"),
            *features,
        )

    examples = (
        pages.select(F.inline(F.transform("blocks", build_example)))
        .orderBy("draw")
        .limit(max_blocks)
        .toArrow()
    )
    features = {
        name: examples[name].to_numpy()
        for name in examples.column_names
        if name not in ("draw", "is_main")
    }
    return fit_tree(features, examples["is_main"].to_numpy(), max_depth, min_leaf)


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Add a ``text`` column with the ``html`` blocks classified as main text, one per line in page order.

    Character references are decoded and whitespace within a block is collapsed. Each page is parsed
    in full and independently, without a shuffle. Null, empty or textless HTML yields an empty string.
    """

    def join_main_blocks(blocks: Column) -> Column:
        main_blocks = F.filter(
            blocks, lambda _, position: predict(tree, _block_features(blocks, position))
        )
        return F.array_join(main_blocks["text"], "\n")

    return pages.withColumn("text", let(_parse_blocks(), join_main_blocks))


def _parse_blocks() -> Column:
    block_list_type = pa.list_(to_arrow_type(DataType.fromDDL(BLOCK_TYPE)))

    def parse_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_text_blocks(page) for page in pages.to_pylist()], block_list_type
        )

    return map_batches(null_to_empty("html"), parse_batch, f"array<{BLOCK_TYPE}>")


def _block_features(blocks: Column, position: Column) -> dict[str, Column]:
    """Return the features of a block and its neighbours, using zero for missing neighbours at page boundaries."""
    features = {name: blocks[position][name] for name in _OWN_FEATURES}
    for side, offset in (("previous", -1), ("next", 1)):
        neighbour = F.get(blocks, position + offset)
        features |= {
            f"{side}_{name}": F.coalesce(neighbour[name], F.lit(0))
            for name in _NEIGHBOUR_FEATURES
        }
    return features
