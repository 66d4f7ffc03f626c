"""Train the block classifier and apply it to pages without a shuffle."""

import csv
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from importlib import resources
from itertools import groupby

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    get,
    inline,
    length,
    lit,
    struct,
    transform,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from speechlog.llm.extraction.blocks import BLOCK_SCHEMA, UNMARKED, extract_blocks
from speechlog.llm.words import apply_text_udf

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "heading",
    "place",
)

_LABELLED_FIELDS = ("words", "link_words", "heading", "place", "content")


@dataclass(frozen=True)
class Split:
    """An internal decision tree node. Leaves are booleans, where True means content."""

    feature: str
    threshold: float
    up_to: "Split | bool"
    above: "Split | bool"


def load_labelled_pages(spark: SparkSession) -> DataFrame:
    """Load hand-labelled ``blocks`` for typical page layouts, one row per page.

    Each page is also included without its markup hints so the tree learns to handle ``div`` soup.
    """
    with (resources.files(__package__) / "labelled_blocks.csv").open(
        encoding="utf-8"
    ) as file:
        pages = [
            [{name: int(block[name]) for name in _LABELLED_FIELDS} for block in blocks]
            for _, blocks in groupby(
                csv.DictReader(file), key=lambda block: block["page"]
            )
        ]
    unmarked_pages = [[block | {"place": UNMARKED} for block in page] for page in pages]
    fields = ", ".join(f"{name}: int" for name in _LABELLED_FIELDS)
    table = pa.table({"blocks": pages + unmarked_pages})
    return spark.createDataFrame(table, f"blocks array<struct<{fields}>>").coalesce(1)


def fit_block_classifier(
    pages: DataFrame, marked_depth: int = 3, unmarked_depth: int = 5
) -> Split:
    """Fit a decision tree on ``blocks`` from `extract_blocks`, labelled with ``content`` (1 or 0).

    Blocks with and without markup hints get separate subtrees. If trained together, the stricter
    thresholds needed without hints would also drop short paragraphs from marked articles.
    """

    def build_example(block: Column, index: Column) -> Column:
        features = (value.alias(name) for name, value in _block_features(index).items())
        return struct(block["content"].alias("label"), *features)

    examples = pages.select(inline(transform("blocks", build_example)))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        examples
    )

    def fit_subtree(condition: Column, max_depth: int) -> Split | bool:
        classifier = DecisionTreeClassifier(maxDepth=max_depth, maxBins=128, seed=0)
        model = classifier.fit(vectors.filter(condition))
        return _parse_tree(iter(model.toDebugString.splitlines()[1:]))

    marked_tree = fit_subtree(col("place") != UNMARKED, marked_depth)
    unmarked_tree = fit_subtree(col("place") == UNMARKED, unmarked_depth)
    return Split(
        "place",
        UNMARKED - 0.5,
        marked_tree,
        Split("place", UNMARKED + 0.5, unmarked_tree, marked_tree),
    )


def extract_main_text(
    pages: DataFrame,
    tree: Split | bool,
    passthrough_cols: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Extract the main ``text`` and its length ``n_chars`` from each page's full ``html``.

    The text contains the content blocks in order, one per line, with character references decoded
    and whitespace collapsed. It is empty if the page is null or has no content.
    Rows are processed independently, so duplicates and null ids each produce a row, and empty
    input returns an empty result. Only input columns listed in ``passthrough_cols`` are kept.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(f"array<{BLOCK_SCHEMA}>"))

    def parse_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_blocks(html) for html in html_batch.to_pylist()], arrow_type
        )

    content = F.filter(
        "blocks", lambda _, index: _verdict(tree, _block_features(index))
    )
    blocks = apply_text_udf(parse_batch, f"array<{BLOCK_SCHEMA}>", "html")
    return (
        pages.select(struct(*passthrough_cols).alias("row"), blocks.alias("blocks"))
        .select("row.*", array_join(content["text"], "\n").alias("text"))
        .withColumn("n_chars", length("text").cast("long"))
    )


def _block_features(index: Column) -> dict[str, Column]:
    """Compute `FEATURES` for the block at ``index``. Missing neighbours count as empty blocks."""
    features = {}
    for prefix, offset in (("", 0), ("previous_", -1), ("next_", 1)):
        block = get("blocks", index + offset)
        features[f"{prefix}words"] = block["words"]
        features[f"{prefix}link_density"] = try_divide(
            block["link_words"], block["words"]
        )
    features |= {name: get("blocks", index)[name] for name in ("heading", "place")}
    return {
        name: coalesce(features[name].cast("double"), lit(0.0)) for name in FEATURES
    }


def _parse_tree(lines: Iterator[str]) -> Split | bool:
    """Parse one subtree from the lines of a fitted model's ``toDebugString``."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return float(line.removeprefix("Predict:")) == 1
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_subtree = _parse_tree(lines)
    next(lines)
    return Split(
        FEATURES[int(feature)], float(threshold), left_subtree, _parse_tree(lines)
    )


def _verdict(tree: Split | bool, features: dict[str, Column]) -> Column:
    """Compile the tree to a column expression so blocks can be classified without exploding them."""
    if isinstance(tree, bool):
        return lit(tree)
    left_branch = when(
        features[tree.feature] <= tree.threshold, _verdict(tree.up_to, features)
    )
    return left_branch.otherwise(_verdict(tree.above, features))
