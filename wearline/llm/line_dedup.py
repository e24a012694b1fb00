"""Near-duplicate line removal by edit distance, using a deletion-neighbourhood join.

Two lines within k edits can be aligned so that they match at all but k *edit positions*. At each
edit position, a line has either one character or a *gap*. Deleting those positions yields the same
*variant* for both lines. Conversely, lines that share a variant with the same edit positions are
within k edits. Each line therefore only needs to be compared with the earliest line for each of its
variants, which avoids an all-pairs comparison within a group.

A line of n characters has about n^k variants, far too many to shuffle for a whole corpus. Edit
positions are therefore refined in three stages: one of k + 1 segments of the line, then a block,
then a single position. A coarse variant is refined only if another line shares it. This pruning
loses no matches, because lines that share a variant also share its coarser variants. Most lines are
pruned after the first stage, having emitted only four hashes when k is 1.
"""

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    ceil,
    col,
    collect_list,
    count,
    explode,
    ifnull,
    isnull,
    least,
    length,
    levenshtein,
    lit,
    posexplode,
    sequence,
    sha2,
    split,
    sqrt,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from wearline.functions.arrays import bind
from wearline.llm.tables import (
    join_annotations,
    add_document_key,
    checkpoint_table,
    unpack_row,
)
from wearline.operators.skew import lookup_join

# A line's position in the corpus: its document key and line number.
_POSITION_COLUMNS = ["key", "number"]

_NOT_BLANK = r"(?U)\S"


def dedup_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove every line that is within ``max_edits`` of an earlier line in the corpus.

    An edit inserts, deletes or replaces one character. Lines are split on line feeds and ordered by
    document id, then line number; see ``tables.add_document_key`` for null and duplicate ids. An
    earlier line counts as a match even if it is itself removed, so only one of a set of duplicate
    rows keeps its lines. Blank lines are always kept, and null and empty texts are unchanged. Lines
    may have any length.

    Returns all input rows and columns, with the deduplicated ``text`` and ``n_lines_removed``.
    Empty input produces an empty result.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    docs = add_document_key(docs)
    duplicates = _exact_duplicate_lines(docs)
    if max_edits:
        duplicates = duplicates.union(
            _near_duplicate_lines(docs, duplicates, max_edits)
        )

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), array_size(lines) - 1), col("numbers")
        )
        return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

    duplicates_by_doc = duplicates.groupBy("key").agg(
        collect_list("number").alias("numbers")
    )
    return unpack_row(
        join_annotations(docs.select("key", "row"), duplicates_by_doc, "key"),
        text=when(isnull("numbers"), col("row.text")).otherwise(
            bind(split("row.text", "\n"), rebuild_text)
        ),
        n_lines_removed=ifnull(array_size("numbers"), lit(0)),
    )


def is_emptied() -> Column:
    """Return whether ``dedup_lines`` removed all of a document's non-blank lines."""
    return (col("n_lines_removed") > 0) & ~col("text").rlike(_NOT_BLANK)


def _non_blank_lines(docs: DataFrame) -> DataFrame:
    lines = docs.select("key", posexplode(split("text", "\n")).alias("number", "line"))
    return lines.filter(col("line").rlike(_NOT_BLANK))


def _exact_duplicate_lines(docs: DataFrame) -> DataFrame:
    """Return the positions of lines identical to an earlier line (variants with zero edits)."""
    digest = unhex(substring(sha2("line", 256), 1, 32))
    digests = checkpoint_table(
        _non_blank_lines(docs).select(*_POSITION_COLUMNS, digest.alias("variant"))
    )
    return checkpoint_table(_with_earliest_match(digests).select(*_POSITION_COLUMNS))


def _near_duplicate_lines(
    docs: DataFrame, exact_duplicates: DataFrame, max_edits: int
) -> DataFrame:
    """Return the positions of the remaining lines within ``max_edits`` of an earlier line."""
    coarse_variants = _refine_variants(
        _initial_variants(_non_blank_lines(docs), max_edits),
        max_edits,
        lambda width: width / (max_edits + 1),
    )
    coarse_variants = checkpoint_table(
        _filter_shared_variants(coarse_variants.drop("rest")).join(
            exact_duplicates, _POSITION_COLUMNS, "left_anti"
        )
    )

    candidate_docs = join_annotations(
        docs.select("key", "text"), coarse_variants.select("key"), "key", "left_semi"
    )
    lines = checkpoint_table(
        _non_blank_lines(candidate_docs).join(
            coarse_variants.select(*_POSITION_COLUMNS), _POSITION_COLUMNS, "left_semi"
        )
    )
    coarse_variants = (
        coarse_variants.join(lines, _POSITION_COLUMNS)
        .withColumn("rest", _middle_substring("line"))
        .drop("line")
    )
    block_variants = _filter_shared_variants(
        _refine_variants(coarse_variants, max_edits, sqrt)
    )
    variants = _refine_variants(block_variants, max_edits, lambda _: lit(1))

    earliest_lines = lines.toDF("earliest_key", "earliest_number", "earliest_line")
    candidate_pairs = checkpoint_table(
        _with_earliest_match(
            checkpoint_table(
                variants.select(*_POSITION_COLUMNS, "variant", "before", "after")
            )
        )
        .dropDuplicates([*_POSITION_COLUMNS, "earliest_key", "earliest_number"])
        .join(lines, _POSITION_COLUMNS)
    )
    line_pairs = lookup_join(
        candidate_pairs, earliest_lines, ["earliest_key", "earliest_number"], "inner"
    )
    verified_pairs = line_pairs.filter(
        _is_within_edit_distance("line", "earliest_line", max_edits)
    )
    return checkpoint_table(verified_pairs.select(*_POSITION_COLUMNS).distinct())


def _initial_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Expand each line into every combination of gaps, leaving edit positions unconstrained.

    ``rest`` is the text from the first edit range to the last; ``before`` and ``after`` are the
    lengths of the prefix and suffix around it. Edit i lies in the range ``start_i`` to ``stop_i``,
    in alignment positions relative to ``rest``.
    """
    variants = lines.select(
        *_POSITION_COLUMNS,
        xxhash64("line").alias("line_hash"),
        col("line").alias("rest"),
    )
    variants = variants.withColumn("columns", length("rest"))
    for i in range(max_edits):
        variants = variants.withColumn(f"gap_{i}", explode(lit([0, 1])))
        variants = variants.withColumn("columns", col("columns") + col(f"gap_{i}"))
    return variants.withColumns(
        {"variant": xxhash64("columns"), "before": lit(0), "after": lit(0)}
        | {f"start_{i}": lit(0) for i in range(max_edits)}
        | {f"stop_{i}": col("columns") for i in range(max_edits)}
    ).drop("columns")


def _refine_variants(
    variants: DataFrame, max_edits: int, block_width_fn: Callable[[Column], Column]
) -> DataFrame:
    """Split each edit range into smaller blocks and emit a variant for each valid combination."""
    start, stop, gap = (
        [col(f"{name}_{i}") for i in range(max_edits)]
        for name in ("start", "stop", "gap")
    )
    variants = variants.withColumn("size", length("rest"))
    for i in range(max_edits):
        width = ceil(block_width_fn(stop[i] - start[i])).cast("int")
        variants = variants.withColumn(
            "block", explode(sequence(start[i], stop[i] - 1, width))
        )
        variants = variants.withColumns(
            {
                f"start_{i}": col("block"),
                f"stop_{i}": least(col("block") + width, stop[i]),
            }
        )
    for left, right in combinations(range(max_edits), 2):
        edits_fit = stop[right] - start[left] > right - left
        variants = variants.filter((start[left] <= start[right]) & edits_fit)

    rest = col("rest")
    end_offsets = [stop[i] - sum(gap[: i + 1]) for i in range(max_edits)]
    unedited_segments = [
        F.left(rest, start[0]),
        *[
            substr(rest, end_offsets[i] + 1, start[i + 1] - stop[i])
            for i in range(max_edits - 1)
        ],
        substr(rest, end_offsets[-1] + 1),
    ]
    return variants.withColumns(
        {
            "variant": xxhash64("variant", *start, *unedited_segments),
            "rest": substr(rest, start[0] + 1, end_offsets[-1] - start[0]),
            "before": col("before") + start[0],
            "after": col("after") + col("size") - end_offsets[-1],
        }
        | {f"start_{i}": start[i] - start[0] for i in range(max_edits)}
        | {f"stop_{i}": stop[i] - start[0] for i in range(max_edits)}
    ).drop("size", "block")


def _filter_shared_variants(variants: DataFrame) -> DataFrame:
    """Keep rows whose variant is shared by at least two distinct lines."""
    variants = checkpoint_table(variants)
    has_distinct_lines = (F.min("line_hash") != F.max("line_hash")).alias("differ")
    shared_variants = (
        variants.groupBy("variant")
        .agg(has_distinct_lines)
        .filter("differ")
        .select("variant")
    )
    return lookup_join(variants, shared_variants, ["variant"], "left_semi")


def _with_earliest_match(variants: DataFrame) -> DataFrame:
    """Keep rows sharing a variant with an earlier line and add the earliest match's position."""
    earliest = (
        variants.groupBy("variant")
        .agg(F.min(struct(*_POSITION_COLUMNS)).alias("place"), count("*").alias("rows"))
        .filter("rows > 1")
        .select(
            "variant",
            *[
                col("place")[name].alias(f"earliest_{name}")
                for name in _POSITION_COLUMNS
            ],
        )
    )
    joined = lookup_join(variants, earliest, ["variant"], "inner")
    return joined.filter("key != earliest_key OR number != earliest_number")


def _middle_substring(line_col: str) -> Column:
    return substr(
        line_col, col("before") + 1, length(line_col) - col("before") - col("after")
    )


def _is_within_edit_distance(line_col: str, other_col: str, max_edits: int) -> Column:
    """Check the edit distance, skipping the common prefix and suffix to keep long lines cheap."""
    return (
        (F.left(line_col, "before") == F.left(other_col, "before"))
        & (F.right(line_col, "after") == F.right(other_col, "after"))
        & (
            levenshtein(
                _middle_substring(line_col), _middle_substring(other_col), max_edits
            )
            >= 0
        )
    )
