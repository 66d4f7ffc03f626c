"""Finding short benchmark items inside long documents, with built-in functions only.

The *containment* of an item in a document is the share of the item's distinct word shingles that
the document has too. Resemblance would hide a short item in a long text, so, as in LSH Ensemble
(Zhu et al., 2016), the MinHash index is partitioned by size and tuned for each partition:

- Items whose sizes lie within a factor of two share a partition. Its signature length follows from
  its largest item: more bottom-k MinHash values than a contained item could be missing.
- A document's signature is every hash up to the highest that any partition uses. It thus grows
  with the document, and an item is as visible in a book as in a paragraph.
- A pair with enough equal values is verified on the shingles themselves.

Signatures are long enough that no contained item can be missed, so the result is exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    floor,
    get,
    least,
    lit,
    log2,
    lower,
    max_by,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from speechlog.functions.numeric import floor_div
from speechlog.plans.broadcasting import broadcast_if_small
from speechlog.sources.workspace import IntermediateTables, materialize

MIN_OVERLAP_PERCENT = 80
SHINGLE_WORDS = 5

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Values beyond the necessary ones, so that one stock phrase does not make a candidate.
_EXTRA_SIGNATURE_HASHES = 3


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    percent: int = MIN_OVERLAP_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Every ``doc_id`` and ``item_id`` where the document has ``percent`` of the item or more.

    Also gives the item's ``item_shingles``, how many are ``shared_shingles``, and their ratio as
    ``containment``. Words are runs of letters and digits in lower case, so that punctuation and
    layout do not hide an item. An item of fewer than ``shingle_words`` words must occur whole.

    Null and wordless texts match nothing, and an empty table gives an empty result. Repeated rows
    count once; an id with several texts is judged by its best match; null ids are reported as such.
    Other columns are ignored.
    """
    matches = _find_matches(documents, benchmark, percent, shingle_words)
    figures = struct("item_shingles", "shared_shingles", "containment")
    best = max_by(figures, struct("containment", "item_shingles")).alias("best")
    return (
        matches.groupBy("doc_id", "item_id")
        .agg(best)
        .select("doc_id", "item_id", "best.*")
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    percent: int = MIN_OVERLAP_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """The rows, with all their columns, whose own text contains no item.

    See `find_contamination`. Clean rows stay even if they are repeated or have no id or text.
    """
    tainted = _find_matches(documents, benchmark, percent, shingle_words).select(
        "document"
    )
    rows = documents.select(
        _document_join_key().alias("document"), struct("*").alias("row")
    )
    return rows.join(broadcast_if_small(tainted), "document", "left_anti").select(
        "row.*"
    )


def _document_join_key() -> Column:
    """A join key for a document that also works for null and repeated ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, percent: int, shingle_words: int
) -> DataFrame:
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError("percent must be from 1 to 100, and shingle_words positive")
    texts = documents.select(_document_join_key().alias("document"), "text")
    with IntermediateTables() as tables:
        items = tables.write(
            _prepare_benchmark_items(benchmark, percent, shingle_words)
        )
        index = tables.write(_build_signature_index(items))
        # One row for each shingle width, of which there are at most `shingle_words`.
        ceilings = dict(index.groupBy("width").agg(F.max("hash")).collect()) or {
            shingle_words: 0
        }
        candidates = tables.write(_find_candidates(texts, index, ceilings))
        return materialize(_verify_candidates(texts, candidates, items, list(ceilings)))


def _with_words(texts: DataFrame) -> DataFrame:
    words = regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)
    # Made by a generator, the array is computed once per row instead of wherever it is used.
    return texts.select("*", explode(array(words)).alias("words")).drop("text")


def _shingle_starts(width: Column | int) -> Column:
    """Where windows of ``width`` words begin, counted from 0."""
    last = size("words") - width
    return when(last >= 0, sequence(lit(0), last)).otherwise(array())


def _shingle_hashes(width: int) -> Column:
    """The hash of each window. It is seeded with the width, which keeps partitions apart."""

    def window_hash(start: Column) -> Column:
        return xxhash64(
            lit(width), *(get("words", start + step) for step in range(width))
        )

    return transform(_shingle_starts(width), window_hash)


def _shingles(width: Column | int) -> Column:
    return transform(
        _shingle_starts(width),
        lambda at: array_join(F.slice("words", at + 1, width), " "),
    )


def _prepare_benchmark_items(
    benchmark: DataFrame, percent: int, shingle_words: int
) -> DataFrame:
    """Each numbered ``item`` with its shingles, their hashes, and how many may be ``missing``."""
    width = least(size("words"), lit(shingle_words))
    hashes = coalesce(
        *(when(width == n, _shingle_hashes(n)) for n in range(1, shingle_words + 1))
    )
    return (
        _with_words(benchmark.select("item_id", "text").distinct())
        .filter(size("words") > 0)
        .select(
            monotonically_increasing_id().alias("item"),
            "item_id",
            width.alias("width"),
            array_distinct(_shingles(width)).alias("wanted"),
            sort_array(array_distinct(hashes)).alias("hashes"),
        )
        .withColumn(
            "missing", floor_div(size("wanted").cast("long") * (100 - percent), 100)
        )
    )


def _build_signature_index(items: DataFrame) -> DataFrame:
    """The index: each ``hash`` of each item's signature, with the matches that the item needs."""
    sized = items.withColumn("partition", floor(log2(size("wanted"))))
    lengths = sized.groupBy("partition").agg(
        (F.max("missing") + _EXTRA_SIGNATURE_HASHES).alias("length")
    )
    return (
        # Sizes are 32-bit numbers, so there are at most 31 partitions.
        sized.join(broadcast(lengths), "partition")
        .withColumn("signature", F.slice("hashes", 1, col("length").cast("int")))
        .select(
            "item",
            "width",
            (size("signature") - col("missing")).alias("needed"),
            explode("signature").alias("hash"),
        )
    )


def _find_candidates(
    texts: DataFrame, index: DataFrame, ceilings: dict[int, int]
) -> DataFrame:
    """Each ``document`` and ``item`` whose signatures agree in enough values."""

    def signature(width: int) -> Column:
        return F.filter(_shingle_hashes(width), lambda value: value <= ceilings[width])

    values = explode(concat(*map(signature, ceilings))).alias("hash")
    return (
        _with_words(texts)
        .select("document", values)
        .join(broadcast_if_small(index.drop("width")), "hash")
        .groupBy("document", "item", "needed")
        .agg(count_distinct("hash").alias("equal"))
        .filter(col("equal") >= col("needed"))
        .select("document", "item")
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, items: DataFrame, widths: list[int]
) -> DataFrame:
    """The candidates that hold up when their shingles are compared as text."""
    wanted = items.select("item", explode("wanted").alias("shingle"))
    suspects = broadcast_if_small(candidates.select("document"))
    shingles = array_distinct(concat(*map(_shingles, widths)))
    sizes = items.select(
        "item", "item_id", "missing", size("wanted").cast("long").alias("size")
    )
    return (
        _with_words(texts.join(suspects, "document", "left_semi"))
        .select("document", explode(shingles).alias("shingle"))
        .join(broadcast_if_small(wanted.select("shingle")), "shingle", "left_semi")
        .join(candidates.join(wanted, "item"), ["document", "shingle"])
        .groupBy("document", "item")
        .agg(count_distinct("shingle").alias("shared"))
        .join(sizes, "item")
        .filter(col("shared") >= col("size") - col("missing"))
        .select(
            "document",
            "document.doc_id",
            "item_id",
            col("size").alias("item_shingles"),
            col("shared").alias("shared_shingles"),
            (col("shared") / col("size")).alias("containment"),
        )
    )
