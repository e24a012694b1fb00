"""Exact Jaccard similarity self-join on word shingles, using prefix trees.

1. Identical sets are deduplicated, and each set is encoded as its shared tokens, rarest first (see
   ``shingles``). Sets that overlap too little with the whole corpus to match are filtered out.
2. Sets that match each other and are indistinguishable to all other sets, such as pages generated
   from one template, are collapsed into one *equivalence class*.
3. The first common token of two matching classes lies in the *prefix* of both: the tokens with
   enough remaining weight to meet the threshold. A token's *leader* is the smallest class id with
   that token in its prefix, and a class joins the leader's group for each of its prefix tokens.
   Near duplicates have few leaders, which limits replication in the shuffle. A pair is counted only
   in the group that owns its first common token.
4. In large groups, an overlap bound identifies cliques of near duplicates that all match each other
   (see ``cliques``). These pairs are counted in linear time, without pairwise comparison.
5. Large groups are partitioned into slices. Each pair of slices forms a tile, unless both belong to
   the same clique. Each small group is a single tile. Tiles are joined by ``set_trie``.
6. Tiles and cliques produce link counts and spanning trees, which are merged into connected
   components.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    greatest,
    ifnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from wearline.llm.cliques import clique_links, find_cliques
from wearline.llm.components import connected_components
from wearline.llm.exchange import shuffle_partitions
from wearline.llm.set_trie import join_tile
from wearline.llm.shingles import fingerprint_shingle_sets, find_shared_tokens
from wearline.llm.tables import (
    join_annotations,
    join_skewed_annotations,
    add_document_key,
    checkpoint_table,
    unpack_row,
)
from wearline.operators.skew import join_null_safe, lookup_join
from wearline.sources.files import create_empty_df

SLICE_TOKENS = 65_536

# Minimum cost of a class in tokens, which also bounds the number of classes per slice.
_LEAST_TOKENS = 128

_LINKS = "class_id long, n_links long, root long"
_UNCUT = {"slices": 1, "part_slices": 1, "start": 0}


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    words: int = 5,
    slice_tokens: int = SLICE_TOKENS,
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and A to Z are lowercased. A document's set contains the
    distinct shingles of ``words`` words in its full text; a shorter text is a single shingle. Null
    or blank text has an empty set and matches nothing. The threshold is inclusive and compared
    exactly, as a fraction. Duplicate rows link to each other.

    Returns, for each input row, ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    its connected component, including its own; null only if all those ids are null) and ``n_links``
    (the number of other rows it links to directly). Empty input produces an empty result.
    """
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    if not 0 < min_similarity <= 1 or words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and words at least 1"
        )

    fingerprints = checkpoint_table(fingerprint_shingle_sets(docs, words))
    sets = checkpoint_table(
        fingerprints.filter("n_shingles > 0")
        .groupBy("set_key", "n_shingles")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
    )
    shingle_count = sets.agg(F.sum("n_shingles")).first()[0] or 0
    candidates = checkpoint_table(
        _candidate_sets(
            sets, find_shared_tokens(docs, words, shingle_count), min_similarity
        )
    )
    classes = checkpoint_table(_build_equivalence_classes(candidates))
    links = checkpoint_table(_join_groups(classes, min_similarity, slice_tokens))

    candidate_results = lookup_join(
        candidates.select("set_key", "class_key"),
        _class_results(classes, links),
        ["class_key"],
    )
    set_results = join_annotations(sets, candidate_results, "set_key").select(
        "set_key",
        ifnull("component_id", "first_id").alias("component_id"),
        ifnull("n_links", col("copies") - 1).alias("n_links"),
    )
    return join_skewed_annotations(
        fingerprints, set_results, ["set_key"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        ifnull("component_id", "doc_id").alias("component_id"),
        ifnull("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, words: int = 5
) -> DataFrame:
    """Keep the first row by id in each ``jaccard_join`` component, preserving all columns."""
    docs = add_document_key(docs)
    components = jaccard_join(
        docs.select(col("key").alias("doc_id"), "text"), threshold, words
    )
    duplicate_keys = checkpoint_table(
        components.filter("doc_id != component_id").select(col("doc_id").alias("key"))
    )
    return unpack_row(
        join_annotations(docs.select("key", "row"), duplicate_keys, "key", "left_anti")
    )


def _meets_threshold(overlap: Column, union: Column, threshold: Fraction) -> Column:
    return overlap * threshold.denominator >= union * threshold.numerator


def _candidate_sets(
    sets: DataFrame, tokens: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the sets that could meet the threshold.

    Adds the ordered ``tokens``, their ``weights``, the ``prefix`` length and a ``class_key``.
    """
    suffix_window = Window.partitionBy("set_key").orderBy(desc("token"))
    token_lists = (
        tokens.repartition("set_key")
        .groupBy("set_key", "token")
        .agg(F.sum("weight").cast("int").alias("weight"))
        .withColumn("remaining", F.sum("weight").over(suffix_window))
        .groupBy("set_key")
        .agg(
            sort_array(collect_list(struct("token", "weight", "remaining"))).alias(
                "list"
            )
        )
    )
    size = col("n_shingles")
    shared_weight = col("list")[0]["remaining"]
    prefix = F.filter(
        "list.remaining", lambda remaining: _meets_threshold(remaining, size, threshold)
    )
    signature = unhex(sha2(to_json(struct(size, "list.token")), 256))
    is_collapsible = _meets_threshold(
        shared_weight, 2 * size - shared_weight, threshold
    )
    return (
        join_annotations(token_lists, sets, "set_key", "inner")
        .filter(_meets_threshold(shared_weight, size, threshold))
        .select(
            *sets.columns,
            col("list.token").alias("tokens"),
            col("list.weight").alias("weights"),
            array_size(prefix).alias("prefix"),
            when(is_collapsible, signature)
            .otherwise(col("set_key"))
            .alias("class_key"),
        )
    )


def _build_equivalence_classes(candidates: DataFrame) -> DataFrame:
    return (
        candidates.groupBy("class_key", "n_shingles")
        .agg(
            *[first(name).alias(name) for name in ("tokens", "weights", "prefix")],
            F.min("first_id").alias("first_id"),
            F.sum("copies").alias("copies"),
        )
        .withColumn("class_id", monotonically_increasing_id())
    )


def _group_memberships(classes: DataFrame) -> DataFrame:
    """Return one row per (class, leader), with the class's prefix tokens owned by that leader."""
    prefix = F.slice("tokens", 1, "prefix")
    cost = greatest(array_size("tokens"), lit(_LEAST_TOKENS))
    prefix_tokens = classes.select(
        "class_id", cost.alias("cost"), explode(prefix).alias("token")
    )
    leaders = (
        prefix_tokens.groupBy("token")
        .agg(F.min("class_id").alias("leader"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    return (
        lookup_join(prefix_tokens, leaders.drop("holders"), ["token"], "inner")
        .groupBy("class_id", "cost", "leader")
        .agg(collect_list("token").alias("owned"))
    )


def _join_groups(
    classes: DataFrame, threshold: Fraction, slice_tokens: int
) -> DataFrame:
    """Return ``class_id``, ``n_links`` and a connected ``root`` per class in each tile or clique."""
    memberships = checkpoint_table(_group_memberships(classes))
    large_groups = _large_groups(memberships, slice_tokens)
    if large_groups.isEmpty():
        unsliced = memberships.withColumns(
            {name: lit(value) for name, value in _UNCUT.items()}
        )
        sliced = unsliced.withColumns(
            dict.fromkeys(("clique", "part"), lit(None).cast("long"))
        )
        intra_clique_links = create_empty_df(classes.sparkSession, _LINKS)
    else:
        large_group_classes = join_annotations(
            classes, _largest_groups(memberships, large_groups), "class_id", "inner"
        )
        cliques = checkpoint_table(find_cliques(large_group_classes, threshold))
        memberships = checkpoint_table(
            join_annotations(memberships, cliques.drop("copies"), "class_id")
        )
        sliced = _assign_slices(memberships, slice_tokens)
        intra_clique_links = clique_links(cliques)

    tile_keys = ["leader", "low", "high"]
    member_cols = [
        "slice",
        "class_id",
        "clique",
        "n_shingles",
        "copies",
        "tokens",
        "weights",
        "owned",
    ]
    return (
        _replicate_to_tiles(join_annotations(classes, sliced, "class_id", "inner"))
        .select(*tile_keys, *member_cols)
        .repartition(shuffle_partitions(classes.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(lambda members: join_tile(members, threshold), _LINKS)
        .unionByName(intra_clique_links)
    )


def _large_groups(memberships: DataFrame, slice_tokens: int) -> DataFrame:
    """Return the ``leader`` and ``group_size`` of each group too large for a single slice."""
    return (
        memberships.groupBy("leader")
        .agg(F.sum("cost").alias("group_cost"), count("*").alias("group_size"))
        .filter(col("group_cost") > slice_tokens)
    )


def _largest_groups(memberships: DataFrame, large: DataFrame) -> DataFrame:
    """Return the largest ``group`` and its ``group_size`` for each class in a large group."""
    return (
        lookup_join(
            memberships.select("class_id", "leader"), large, ["leader"], "inner"
        )
        .groupBy("class_id")
        .agg(F.max(struct("group_size", col("leader").alias("group"))).alias("largest"))
        .select("class_id", "largest.*")
    )


def _assign_slices(memberships: DataFrame, slice_tokens: int) -> DataFrame:
    """Add the group's slice count (``slices``) and the slice range of each member's ``part``.

    A clique larger than one slice gets its own part; all other members go in the null part. Each
    part spans ``part_slices`` slices, beginning at ``start``.
    """
    clique_costs = (
        memberships.groupBy("leader", "clique")
        .agg(F.sum("cost").alias("cost"), count("*").alias("classes"))
        .withColumn("part", when(col("cost") > slice_tokens, col("clique")))
    )
    slice_count = least(ceil(F.sum("cost") / slice_tokens), F.sum("classes"))
    group_window = Window.partitionBy("leader")
    end_offset = F.sum("part_slices").over(group_window.orderBy("part"))
    parts = (
        clique_costs.groupBy("leader", "part")
        .agg(slice_count.alias("part_slices"))
        .withColumn("start", end_offset - col("part_slices"))
        .withColumn("slices", F.sum("part_slices").over(group_window))
        .filter("slices > 1")
    )
    layout = join_null_safe(
        clique_costs.drop("cost", "classes"), parts, ["leader", "part"], "inner"
    )
    return lookup_join(memberships, layout, ["leader", "clique"]).fillna(_UNCUT)


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every tile of its ``slice``, skipping same-clique slice pairs."""
    start = col("start")
    other_slice = col("other")
    num_skipped = when(isnull("part"), 0).otherwise(col("part_slices"))
    return (
        members.filter(col("slices") > num_skipped)
        .withColumn("slice", start + pmod(xxhash64("class_id"), "part_slices"))
        .withColumn("other", explode(sequence(lit(0), col("slices") - num_skipped - 1)))
        .withColumn(
            "other",
            when(other_slice < start, other_slice).otherwise(other_slice + num_skipped),
        )
        .withColumns(
            {"low": least("slice", "other"), "high": greatest("slice", "other")}
        )
    )


def _class_results(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the ``component_id`` and ``n_links`` of the documents in each ``class_key``."""
    roots = connected_components(links.select("class_id", "root")).toDF(
        "class_id", "root"
    )
    link_counts = links.groupBy("class_id").agg(F.sum("n_links").alias("outward"))
    classes_with_roots = checkpoint_table(
        classes.join(roots, "class_id", "left")
        .join(link_counts, "class_id", "left")
        .select(
            "class_key",
            "first_id",
            ifnull("root", "class_id").alias("root"),
            (col("copies") - 1 + ifnull("outward", lit(0))).alias("n_links"),
        )
    )
    component_ids = classes_with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup_join(classes_with_roots, component_ids, ["root"]).select(
        "class_key", "component_id", "n_links"
    )
