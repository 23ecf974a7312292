"""An exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Similar sets are grouped, and each group's token union is stored. A set can match a member of a group only if
it overlaps that union sufficiently, so all other groups can be pruned. See Li, Yu and Koudas, "LES3:
learning-based exact set similarity search" (2021). The Spark implementation has five steps:

1. Deduplicate identical sets, and filter out sets with too many signatures or tokens that occur in no other set.
2. Give each remaining set a representative token (its anchor) as a blocking key, and split blocks into bounded groups.
3. Generate candidate group pairs by prefix filtering on the rarest tokens of each group's members.
4. Bound each member's similarity by its overlap with the other group's union, and verify only those that qualify.
5. Emit a spanning forest of each task's matches instead of all pairs, and cluster with connected components.

No step introduces false negatives, except through 64-bit hash collisions.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from herdline.llm.columns import PassthroughColumns, column
from herdline.llm.shingles import compute_shingle_sets
from herdline.operators.components import connected_components, find_component_roots
from herdline.runtime.hints import broadcast_if_small, materialize_for_join
from herdline.runtime.session import default_setting, limited_setting
from herdline.runtime.tasks import runs_in_tasks
from herdline.runtime.workspace import materialize_with_row_ids, materialize_as_parquet

# Fixed overhead added to each set's token count, which bounds the number of small sets in a group.
_SET_WEIGHT = 128
# Fraction of tokens the token prefilter samples, on top of the fraction that a match may be missing.
_SCREEN_MARGIN = 0.17
# At or above this threshold, a set has fewer signatures than the token prefilter samples tokens. Below it, each
# signature covers progressively fewer shingles.
_PARTS_FROM = Fraction(6, 7)
# A task keeps all its input signatures in memory while counting them, at many times their on-disk size.
_PARTS_TASK_BYTES = 8 * 2**20
# With up to this many groups per anchor, an all-pairs comparison is cheaper than a second pass.
_FEW_GROUPS = 16
# Number of tokens compared per matrix multiplication.
_SLAB = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "the width must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold are compared with integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10**6)


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
    id_column: str = "doc_id",
    text: str = "text",
    group_tokens: int = 2**17,
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id``, the smallest id in its near-duplicate cluster.

    ``count_links`` adds ``n_links``, the number of other rows that the row matches directly. This requires comparing
    all pairs of groups in a near-duplicate cluster, in blocks distributed across executors. Without it, groups
    already known to be connected are skipped, and runtime is linear in the cluster's size.

    Shingles come from ``compute_shingle_sets``, over the full text. A text that is null or has no words matches
    nothing. Every row is a separate document: duplicate rows match each other, but rows that only share an id do not.
    A null id is never chosen to label a cluster. Other columns are ignored, and empty input gives an empty result.
    ``group_tokens`` is the target weight of a group; it bounds task memory and does not affect the result.
    """
    texts = docs.select(column(id_column).alias("id"), column(text).alias("text"))
    if similarity.ratio >= _PARTS_FROM:
        doc_sets = _materialize_signatures(texts, similarity)
        sets = _deduplicate_sets(doc_sets, "row", "max_private")
        filtered_sets = _prefilter_by_signatures(doc_sets, sets)
    else:
        doc_sets = materialize_as_parquet(
            compute_shingle_sets(texts, similarity.width, ["id"], share=0).drop(
                "tokens"
            )
        )
        sets = _deduplicate_sets(doc_sets)
        filtered_sets = _prefilter_by_tokens(texts, sets, similarity)
    candidates = _materialize_candidates(texts, filtered_sets, similarity)
    forest = _build_spanning_forest(
        _anchored(candidates, similarity.ratio),
        similarity.ratio,
        group_tokens,
        count_links,
    )

    match_counts = forest.groupBy("set").agg(F.sum("partners").alias("partners"))
    matched = (
        candidates.select("set", "fingerprint", "first_id")
        .join(_label_components(forest), "set")
        .join(match_counts, "set")
    )
    matched = materialize_as_parquet(matched)
    cluster_ids = materialize_for_join(
        matched.groupBy("component").agg(F.min("first_id").alias("class_id"))
    )
    cluster_lookup = materialize_for_join(
        sets.join(
            matched.join(cluster_ids, "component").select(
                "fingerprint", "class_id", "partners"
            ),
            "fingerprint",
            "left",
        )
        .select(
            "fingerprint",
            coalesce("class_id", "first_id").alias("class_id"),
            (col("copies") - 1 + zeroifnull("partners")).alias("links"),
        )
        .filter(col("links") > 0)
    )
    return doc_sets.join(cluster_lookup, "fingerprint", "left").select(
        col("id").alias(id_column),
        col("size").alias("n_shingles"),
        coalesce("class_id", "id").alias("component_id"),
        *([zeroifnull("links").alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate cluster, preserving all columns.

    Ties on id are broken by a content hash, and exact duplicate rows are reduced to one copy.
    Texts without words form singleton clusters, so they are all kept.
    """
    passthrough = PassthroughColumns(docs, None, ())
    other_cols = struct(*(column(name) for name in docs.columns if name != text)).cast(
        "string"
    )
    doc_id = column(id_column)
    key = struct(
        doc_id.isNull().alias("last"),
        doc_id.alias("id"),
        xxhash64(column(text), other_cols).alias("lot"),
    )
    keyed_df = docs.select(*passthrough.hidden, key.alias("key"))

    clusters = cluster_near_duplicates(
        keyed_df, similarity, id_column="key", text=passthrough.alias_of(text)
    )
    key_counts = clusters.groupBy(
        "key", (col("key") == col("component_id")).alias("stays")
    ).count()
    duplicate_keys = materialize_as_parquet(
        key_counts.filter(~col("stays") | (col("count") > 1))
    )
    # Exact duplicate rows are much rarer than near-duplicates. Sizing their join separately usually avoids a second
    # shuffle of the texts.
    deduped_df = keyed_df.join(
        materialize_for_join(duplicate_keys.filter("stays")), "key", "left_semi"
    ).dropDuplicates(["key"])
    return (
        keyed_df.join(broadcast_if_small(duplicate_keys), "key", "left_anti")
        .unionByName(deduped_df)
        .select(*passthrough.restored)
    )


def _min_token_count(share: Fraction, size: Column) -> Column:
    """Return ``ceil(share * size)``, the minimum number of tokens covering that fraction of a set."""
    return call_function(
        "div", size * share.numerator + (share.denominator - 1), lit(share.denominator)
    )


def _materialize_signatures(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Materialize each text's signatures (``parts``) and ``row`` id in small row groups, a task's minimum read unit."""
    doc_sets = compute_shingle_sets(
        texts, similarity.width, ["id"], share=0, parts_for=similarity.ratio
    )
    with default_setting(
        texts.sparkSession, "parquet.block.size", str(_PARTS_TASK_BYTES // 4)
    ):
        return materialize_with_row_ids(doc_sets.drop("tokens"))


def _deduplicate_sets(doc_sets: DataFrame, *min_cols: str) -> DataFrame:
    """Materialize one row per distinct non-empty set, with ``first_id``, ``copies`` and the minima of ``min_cols``."""
    return materialize_as_parquet(
        doc_sets.filter(col("size") > 0)
        .groupBy("fingerprint", "size")
        .agg(
            F.min("id").alias("first_id"),
            count("*").alias("copies"),
            *(F.min(name).alias(name) for name in min_cols),
        )
    )


def _prefilter_by_signatures(doc_sets: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the distinct sets that have few enough unique signatures (``parts``) to possibly match another set.

    As a corpus grows, more of a text's shingles also occur in other texts. A signature combines several shingles from
    across the text, so it remains unique unless another text is very similar.
    """
    signature_counts = (
        doc_sets.select("row", explode("parts").alias("part"))
        .groupBy("part")
        .agg(F.min("row").alias("row"), count("*").alias("copies"))
    )
    # A signature is unique to the set in its first row if its count equals that set's number of copies.
    unique_counts = signature_counts.groupBy("row", "copies").agg(
        count("*").alias("private")
    )
    with (
        limited_setting(
            doc_sets.sparkSession,
            "spark.sql.files.maxPartitionBytes",
            _PARTS_TASK_BYTES,
        ),
        limited_setting(
            doc_sets.sparkSession,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            _PARTS_TASK_BYTES,
        ),
    ):
        return materialize_for_join(
            sets.join(unique_counts, ["row", "copies"], "left")
            .filter(zeroifnull("private") <= col("max_private"))
            .select("fingerprint", "first_id", "copies")
        )


def _prefilter_by_tokens(
    texts: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct sets that have few enough unique tokens to possibly match another set.

    A token that is unique to one set cannot contribute to any overlap. Sampling part of the hash range is usually
    enough to prove that a set has too many such tokens; when the sample is inconclusive, the set is kept.
    """
    sample_fraction = min(1.0, 1 - similarity.threshold + _SCREEN_MARGIN)
    set_hash = xxhash64("fingerprint").alias("owner")
    unique_counts = (
        compute_shingle_sets(texts, similarity.width, [], sample_fraction)
        .select(set_hash, "tokens")
        .select("owner", explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .filter(col("owner") == col("last_owner"))
        .groupBy("owner")
        .agg(count("*").alias("private"))
    )
    return materialize_for_join(
        sets.select("*", set_hash)
        .join(unique_counts, "owner", "left")
        .filter(
            col("size") - zeroifnull("private")
            >= _min_token_count(similarity.ratio, col("size"))
        )
        .select("fingerprint", "first_id", "copies")
    )


def _materialize_candidates(
    texts: DataFrame, filtered_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Materialize the sets that passed the prefilter, with their ``tokens`` and a numeric ``set`` id."""
    candidate_texts = texts.join(
        filtered_sets, col("id").eqNullSafe(col("first_id")), "left_semi"
    )
    candidate_sets = compute_shingle_sets(
        candidate_texts, similarity.width, []
    ).dropDuplicates(["fingerprint"])
    return materialize_with_row_ids(
        candidate_sets.join(filtered_sets, "fingerprint"), "set"
    )


def _anchored(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the sets with enough shared tokens, keeping only those ``tokens`` (rarest first) and adding an ``anchor``.

    The anchor is a blocking key: the smallest token whose frequency is close to the set's median. Near-duplicates
    tend to share it, because that frequency range excludes both their individual edits and corpus-wide boilerplate.
    """
    tokens = sets.select("set", explode("tokens").alias("token"))
    # No broadcast hint: this table grows with the corpus and is much larger in memory than on disk.
    shared_tokens = materialize_as_parquet(
        tokens.groupBy("token")
        .agg(count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    median = col("median")
    near_median = F.filter(
        "ranked", lambda entry: entry.holders.between(median / 2, median * 2)
    )
    return materialize_as_parquet(
        tokens.join(shared_tokens, "token")
        .groupBy("set")
        .agg(sort_array(collect_list(struct("holders", "token"))).alias("ranked"))
        .join(sets.select("set", "size", "copies"), "set")
        .filter(F.size("ranked") >= _min_token_count(ratio, col("size")))
        .withColumn("median", get("ranked", (F.size("ranked") / 2).cast("int")).holders)
        .select(
            "set",
            "size",
            "copies",
            col("ranked.token").alias("tokens"),
            array_min(near_median.token).alias("anchor"),
            (F.size("ranked") + _SET_WEIGHT).alias("weight"),
        )
    )


def _build_spanning_forest(
    sets: DataFrame, ratio: Fraction, group_tokens: int, count_links: bool
) -> DataFrame:
    """Return edges ``(set, root, partners)`` connecting all matching sets. ``partners`` is exact only with ``count_links``.

    Without ``count_links``, if any anchor has many groups, a first pass picks one leader group per anchor. Other groups
    are compared only with their leader, and leaders with each other. Large components from that pass are labeled in
    the ``camp`` column, and the second pass skips comparisons within the same labeled component.
    """
    unlabeled_sets = sets.withColumn("camp", lit(None).cast("long"))
    groups = _build_set_groups(unlabeled_sets, group_tokens)
    if count_links or groups.filter(col("shards") > _FEW_GROUPS).isEmpty():
        return _open(
            groups, _find_candidate_group_pairs(groups, ratio), ratio, group_tokens
        )

    with_leader = groups.join(
        materialize_for_join(
            groups.groupBy("anchor").agg(F.min("group").alias("host"))
        ),
        "anchor",
    )
    is_leader = col("group") == col("host")
    routes = (
        with_leader.filter(~is_leader)
        .select("group", "weight", "host")
        .union(_find_candidate_group_pairs(with_leader.filter(is_leader), ratio))
    )
    first_pass_edges = _open(groups, routes, ratio, group_tokens)
    labeled_sets = sets.join(_label_components(first_pass_edges), "set", "left")
    large_components = (
        labeled_sets.groupBy("component")
        .agg(F.sum("weight").alias("total"))
        .filter(col("total") > group_tokens / 2)
    )
    large_components = materialize_for_join(
        large_components.select("component", col("component").alias("camp"))
    )
    groups = _build_set_groups(
        labeled_sets.join(large_components, "component", "left"), group_tokens
    )
    return first_pass_edges.union(
        _open(groups, _find_candidate_group_pairs(groups, ratio), ratio, group_tokens)
    )


def _label_components(forest: DataFrame) -> DataFrame:
    edges = forest.filter(col("set") != col("root")).select(
        col("root").alias("a"), col("set").alias("b")
    )
    return connected_components(edges).withColumnRenamed("node", "set")


def _build_set_groups(sets: DataFrame, group_tokens: int) -> DataFrame:
    """Materialize the token-group matrix: one row per group with its ``members`` and their sorted token ``union``."""
    sets = sets.withColumn("family", xxhash64("anchor", "camp"))
    shard_counts = sets.groupBy("family").agg(
        least(ceil(F.sum("weight") / group_tokens), count("*")).alias("shards")
    )
    member = struct("set", "size", "copies", "tokens")
    return materialize_as_parquet(
        sets.join(
            materialize_for_join(shard_counts.filter(col("shards") > 1)),
            "family",
            "left",
        )
        .fillna(1, "shards")
        .groupBy(
            xxhash64("family", pmod(xxhash64("set"), "shards")).alias("group"),
            "anchor",
            "camp",
            "shards",
        )
        .agg(collect_list(member).alias("members"), F.sum("weight").alias("weight"))
        .withColumn("union", sort_array(array_distinct(flatten("members.tokens"))))
    )


def _find_candidate_group_pairs(groups: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the group pairs that may contain a match: the smaller ``group``, its ``weight``, and the larger ``host``.

    Uses prefix filtering: two sets with ``n`` common tokens still share one after dropping the ``n - 1`` most frequent
    of each. For a match, ``n`` is at least ``ratio`` of the larger set and an even greater fraction of the smaller.
    """

    def build_prefix_index(min_overlap: Fraction, name: str) -> DataFrame:
        def get_prefix(member: Column) -> Column:
            prefix_len = greatest(
                F.size(member.tokens)
                - _min_token_count(min_overlap, member["size"])
                + 1,
                lit(0),
            )
            return F.slice(member.tokens, 1, prefix_len.cast("int"))

        tokens = array_distinct(flatten(transform("members", get_prefix)))
        side = coalesce("camp", "group").alias(f"{name}_side")
        return groups.select(
            explode(tokens).alias("token"), side, struct("weight", "group").alias(name)
        )

    larger = build_prefix_index(ratio, "larger")
    smaller = build_prefix_index(2 * ratio / (1 + ratio), "smaller")
    probe_group = least("larger", "smaller")
    host_group = greatest("larger", "smaller")
    return (
        # Join at the component level before expanding to groups, so pairs within a known component are never generated.
        larger.join(smaller.select("token", "smaller_side").distinct(), "token")
        .filter(col("larger_side") != col("smaller_side"))
        .join(smaller, ["token", "smaller_side"])
        .select(
            probe_group["group"].alias("group"),
            probe_group["weight"].alias("weight"),
            host_group["group"].alias("host"),
        )
        .distinct()
    )


def _open(
    groups: DataFrame, routes: DataFrame, ratio: Fraction, group_tokens: int
) -> DataFrame:
    """Compare each host group with the groups routed to it, and with itself unless it is in a known component.

    Skewed hosts are replicated across salt values (``lane``) to spread the load.
    """
    routes = materialize_as_parquet(routes)
    salt_counts = routes.groupBy("host").agg(
        ceil(F.sum("weight") / group_tokens).alias("lanes")
    )
    skewed_hosts = materialize_for_join(salt_counts.filter(col("lanes") > 1))
    hosts = (
        groups.withColumnRenamed("group", "host")
        .join(skewed_hosts, "host", "left")
        .withColumn("lane", explode(sequence(lit(0), coalesce("lanes", lit(1)) - 1)))
        .select(
            "host",
            "lane",
            "union",
            "members",
            (col("camp").isNull() & (col("lane") == 0)).alias("inward"),
        )
    )
    probes = (
        routes.join(skewed_hosts, "host", "left")
        .join(groups.select("group", "members"), "group")
        .select("host", pmod("group", coalesce("lanes", lit(1))), "members")
        .toDF("host", "lane", "members")
    )

    def compare_cogroup(host: pa.Table, visitors: pa.Table) -> pa.Table:
        return _compare_groups(host, visitors, ratio)

    cogrouped = hosts.groupBy("host", "lane").cogroup(probes.groupBy("host", "lane"))
    return materialize_as_parquet(
        cogrouped.applyInArrow(
            compare_cogroup, "set bigint, root bigint, partners bigint"
        )
    )


class _IncidenceMatrix:
    """A sparse set-by-token matrix over a group's token union, in coordinate (COO) format as ``(rows, places)``."""

    def __init__(self, members: pa.StructArray, union: np.ndarray) -> None:
        self.sets, self.sizes, self.copies = (
            members.field(name).to_numpy() for name in ("set", "size", "copies")
        )
        tokens = members.field("tokens").flatten().to_numpy()
        cols = np.searchsorted(union, tokens)
        in_union = union.take(cols, mode="clip") == tokens
        self.rows = pc.list_parent_indices(members.field("tokens")).to_numpy()[in_union]
        self.places = cols[in_union]

    def slab(self, start_col: int, width: int) -> np.ndarray:
        """Return ``width`` columns starting at ``start_col`` as a dense matrix."""
        matrix = np.zeros((len(self.sets), width), np.float32)
        in_range = (self.places >= start_col) & (self.places < start_col + width)
        matrix[self.rows[in_range], self.places[in_range] - start_col] = 1
        return matrix


@runs_in_tasks
def _compare_groups(host: pa.Table, visitors: pa.Table, ratio: Fraction) -> pa.Table:
    union = host["union"][0].values.to_numpy()
    members = _IncidenceMatrix(host["members"][0].values, union)
    probes = [_IncidenceMatrix(group.values, union) for group in visitors["members"]]
    results = [np.empty((3, 0), np.int64)]
    for queries in [members, *probes] if host["inward"][0].as_py() else probes:
        query_idx, member_idx = _links(queries, members, len(union), ratio)
        sets, edges = np.unique(
            np.stack([queries.sets[query_idx], members.sets[member_idx]]),
            return_inverse=True,
        )
        match_counts = np.zeros(len(sets), np.int64)
        np.add.at(
            match_counts,
            edges,
            np.stack([members.copies[member_idx], queries.copies[query_idx]]),
        )
        results.append(
            np.stack([sets, sets[find_component_roots(len(sets), edges)], match_counts])
        )
    return pa.table(list(np.hstack(results)), ["set", "root", "partners"])


def _links(
    queries: _IncidenceMatrix,
    members: _IncidenceMatrix,
    union_size: int,
    ratio: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of matching query-member pairs, pruning queries with too few tokens in the group's union."""
    max_overlap = np.bincount(queries.rows, minlength=len(queries.sets))
    min_union = queries.sizes + np.maximum(members.sizes.min() - max_overlap, 0)
    candidates = np.flatnonzero(
        max_overlap * ratio.denominator >= min_union * ratio.numerator
    )
    overlap = np.zeros((len(candidates), len(members.sets)), np.int64)
    for start_col in range(0, union_size if len(candidates) else 0, _SLAB):
        width = min(_SLAB, union_size - start_col)
        overlap += (
            queries.slab(start_col, width)[candidates]
            @ members.slab(start_col, width).T
        ).astype(np.int64)
    pair_union = queries.sizes[candidates, None] + members.sizes - overlap
    query_idx, member_idx = np.nonzero(
        overlap * ratio.denominator >= pair_union * ratio.numerator
    )
    unique_pairs = (
        candidates[query_idx] < member_idx if queries is members else slice(None)
    )
    return candidates[query_idx][unique_pairs], member_idx[unique_pairs]
