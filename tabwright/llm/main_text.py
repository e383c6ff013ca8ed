"""Extract the main text of web pages with a decision tree over flat text blocks.

As in Kohlschütter et al. (2010), a block is classified by its own word count and link density and
those of its two neighbours. Other features indicate whether the markup places the block in an article
or in page chrome, such as menus, adverts and comments. The fitted tree compiles to a plain SQL
expression, so extraction takes one scan and no shuffle.

Null pages and pages with no main text yield an empty string. Pages are never truncated.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    exists,
    get,
    inline,
    lit,
    struct,
    transform,
    when,
)

from tabwright.llm.html_blocks import extract_text_blocks
from tabwright.llm.html_examples import labelled_pages
from tabwright.session import cached

FEATURES = (
    *(
        "words",
        "link_density",
        "heading",
        "in_article",
        "in_chrome",
        "page_has_article",
    ),
    *("previous_words", "previous_link_density", "next_words", "next_link_density"),
)

# A leaf is True for main text. A split node is (feature, threshold, left, right), where values
# less than or equal to the threshold go left.
Tree = bool | tuple[str, float, "Tree", "Tree"]


@dataclass(frozen=True)
class MainTextExtractor:
    """A fitted decision tree that separates a page's main text from boilerplate."""

    tree: Tree

    @classmethod
    def fit(
        cls, pages: DataFrame, max_depth: int = 8, min_blocks_per_leaf: int = 4
    ) -> Self:
        """Train on the columns ``html`` and ``main_blocks`` (the texts of the blocks to keep).

        Pages with null ``main_blocks`` are skipped. With no training blocks, all text is kept.
        """
        blocks = inline(_add_block_features(extract_text_blocks("html")))
        examples = pages.filter("main_blocks IS NOT NULL").select("main_blocks", blocks)
        is_main = array_contains("main_blocks", col("text")).eqNullSafe(True)
        features = array_to_vector(array(*FEATURES)).alias("features")
        classifier = DecisionTreeClassifier(
            maxDepth=max_depth,
            minInstancesPerNode=min_blocks_per_leaf,
            maxBins=64,
            seed=0,
        )
        with cached(
            examples.select(features, is_main.cast("double").alias("label"))
        ) as training_data:
            if training_data.count() == 0:
                return cls(True)
            return cls(
                _convert_mllib_tree(classifier.fit(training_data)._java_obj.rootNode())
            )

    @classmethod
    def from_examples(cls, spark: SparkSession) -> Self:
        """Train on the labelled pages bundled with the library."""
        return cls.fit(labelled_pages(spark).coalesce(1))

    def main_text(self, html: Column | str) -> Column:
        """Return each page's main text blocks in page order, joined by a single space."""
        main_blocks = F.filter(
            _add_block_features(extract_text_blocks(html)),
            lambda block: _tree_to_column(self.tree, block),
        )
        return array_join(main_blocks["text"], " ")


def _add_block_features(blocks: Column) -> Column:
    """Add page-level and neighbour features to each block, using 0 for a missing neighbour."""

    def with_context(page: Column) -> Column:
        def add_features(block: Column, index: Column) -> Column:
            for side, offset in (("previous", -1), ("next", 1)):
                for name in ("words", "link_density"):
                    value = coalesce(get(page["blocks"], index + offset)[name], lit(0))
                    block = block.withField(f"{side}_{name}", value)
            return block.withField("page_has_article", page["has_article"].cast("int"))

        return transform(page["blocks"], add_features)

    def to_page_struct(page_blocks: Column) -> Column:
        has_article = exists(
            page_blocks, lambda block: block["in_article"] > block["in_chrome"]
        )
        return struct(page_blocks.alias("blocks"), has_article.alias("has_article"))

    # Transform a single-element array so page-level features are computed only once.
    return transform(transform(array(blocks), to_page_struct), with_context)[0]


def _convert_mllib_tree(node) -> Tree:
    if node.numDescendants() == 0:
        return node.prediction() == 1
    split = node.split()
    left = _convert_mllib_tree(node.leftChild())
    right = _convert_mllib_tree(node.rightChild())
    return FEATURES[split.featureIndex()], split.threshold(), left, right


def _tree_to_column(tree: Tree, block: Column) -> Column:
    if isinstance(tree, bool):
        return lit(tree)
    feature, threshold, left, right = tree
    goes_left = block[feature] <= threshold
    return when(goes_left, _tree_to_column(left, block)).otherwise(
        _tree_to_column(right, block)
    )
