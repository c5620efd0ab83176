"""Extract the main text of web pages by classifying their blocks.

Python is only used to flatten a page into blocks. Spark computes each block's features (its own and its neighbors'
word counts and link densities, and the enclosing element type) and filters the blocks with a decision tree. See
Kohlschütter et al., "Boilerplate Detection using Shallow Text Features" (2010).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wardlight.functions.quoting import quote_identifier
from wardlight.llm.batches import map_slices
from wardlight.llm.corpus import repartition_if_small, sanitize_text
from wardlight.llm.decision_tree import Tree, fit_tree, tree_to_sql
from wardlight.llm.html_blocks import Block, page_blocks
from wardlight.llm.html_examples import parse_labelled_pages

BLOCKS_ARROW_TYPE = pa.list_(
    pa.struct(
        zip(
            Block._fields,
            [pa.string(), pa.int32(), pa.float64(), pa.int32(), *[pa.bool_()] * 3],
        )
    )
)

# Feature expressions for the block at index ``at`` of ``blocks``. Neighbors in page chrome (menus, footers) count as 0.
FEATURES = (
    "int(block.in_furniture)",
    "int(block.depth < article_depth)",
    "int(article_depth > 0)",
    "block.link_density",
    "block.words",
    *(
        f"IF(NOT get(blocks, {neighbor}).in_furniture, get(blocks, {neighbor}).{metric}, 0)"
        for neighbor in ("at - 1", "at + 1")
        for metric in ("link_density", "words")
    ),
    "int(block.is_heading)",
)


def _contains_article_sql(depth: int) -> str:
    """Build a SQL predicate: the markup at this depth contains the page's title or over 25% of its non-link words."""
    is_inside = f"NOT block.in_furniture AND block.depth >= {depth}"
    non_link_words = "IF(block.in_furniture, 0, block.words * (1 - block.link_density))"
    weighted_sum = f"aggregate(blocks, 0D, (balance, block) -> balance + {non_link_words} * IF({is_inside}, 3, -1))"
    return (
        f"exists(blocks, block -> block.is_title AND {is_inside}) OR {weighted_sum} > 0"
    )


ARTICLE_DEPTH = f"CASE WHEN {_contains_article_sql(2)} THEN 2 WHEN {_contains_article_sql(1)} THEN 1 ELSE 0 END"


def flatten_pages(
    pages: DataFrame,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Parse HTML into blocks, returning one ``page_id, url, blocks`` row per input row."""

    def flatten_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        blocks = pa.array(
            list(map(page_blocks, batch["html"].to_pylist())), BLOCKS_ARROW_TYPE
        )
        return batch.drop_columns("html").append_column("blocks", blocks)

    source = pages.select(
        F.col(quote_identifier(id_column)).cast("long").alias("page_id"),
        F.col(quote_identifier(url_column)).cast("string").alias("url"),
        sanitize_text(html_column).alias("html"),
    )
    schema = f"page_id long, url string, blocks {from_arrow_type(BLOCKS_ARROW_TYPE).simpleString()}"
    return map_slices(
        repartition_if_small(source), flatten_batch, schema, sized_by="html"
    )


def fit_block_tree(
    labelled_pages: DataFrame, *, max_blocks: int = 100_000, max_depth: int = 8
) -> Tree:
    """Fit a decision tree on pages with a ``blocks`` array and a parallel ``is_main_text`` label array.

    At most ``max_blocks`` blocks are sampled by hash and collected to the driver. Blocks with a null label are skipped.
    """
    features_sql = f"transform(blocks, (block, at) -> CAST(array({', '.join(FEATURES)}) AS array<double>))"
    blocks = (
        labelled_pages.selectExpr(
            "blocks", "is_main_text", f"{ARTICLE_DEPTH} AS article_depth"
        )
        .selectExpr(
            "xxhash64(blocks) AS page",
            "is_main_text",
            f"posexplode({features_sql}) AS (at, features)",
        )
        .selectExpr(
            "xxhash64(page, at) AS draw", "features", "get(is_main_text, at) AS label"
        )
    )
    rows = blocks.where("label IS NOT NULL").orderBy("draw").take(max_blocks)
    return fit_tree(
        np.array([row.features for row in rows]),
        np.array([row.label for row in rows], bool),
        max_depth,
    )


def example_pages(spark: SparkSession) -> DataFrame:
    """Return the built-in training data in the schema that :func:`fit_block_tree` expects."""
    blocks, labels = zip(*parse_labelled_pages())
    return spark.createDataFrame(
        pa.table(
            {"blocks": pa.array(blocks, BLOCKS_ARROW_TYPE), "is_main_text": labels}
        )
    )


def extract_main_text(
    pages: DataFrame, tree: Tree | None = None, **columns: str
) -> DataFrame:
    """Return one ``page_id, url, text`` row per input row, with the main-text blocks joined by newlines.

    ``tree`` defaults to one fitted on :func:`example_pages`, and ``columns`` are passed to :func:`flatten_pages`.
    Pages are parsed in full, however long or malformed, and are not shuffled. A page that is null, empty or all
    boilerplate yields an empty string. Null and duplicate ids and URLs are passed through unchanged.
    """
    tree = fit_block_tree(example_pages(pages.sparkSession)) if tree is None else tree
    main_blocks_sql = f"filter(blocks, (block, at) -> {tree_to_sql(tree, FEATURES)})"
    # Bind the article depth through a lambda so it is evaluated once per page rather than once per block.
    text_sql = f"transform(array({ARTICLE_DEPTH}), article_depth -> array_join({main_blocks_sql}.text, '\\n'))[0]"
    return flatten_pages(pages, **columns).selectExpr(
        "page_id", "url", f"{text_sql} AS text"
    )
