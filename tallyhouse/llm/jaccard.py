"""An exact Jaccard self-join on word shingles, using the size-aware method of Deng, Tao and Li (SIGMOD 2018).

1. Prune documents with too many unshared shingles to match any other, and deduplicate identical
   sets.
2. Sort each set by ascending shingle frequency. Similar sets overlap enough that their first common
   shingle falls in a short *prefix* of both, and their second at most one position past that prefix.
3. Generate candidates. A *small* set enumerates the two-element subsets of its prefix and is paired
   with small sets that share a subset. A *large* set scans the inverted lists of its prefix instead.
   The size boundary between the two is chosen to minimize the estimated cost.
4. Verify every candidate pair on the full sets (`list_scans`). Nothing is capped or sampled.
"""

from __future__ import annotations

from fractions import Fraction
from functools import cached_property
from itertools import accumulate

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import exprs
from tallyhouse.llm import list_scans
from tallyhouse.llm.components import find_connected_components
from tallyhouse.llm.runtime import store
from tallyhouse.llm.shingles import count_shared_shingles, build_shingle_sets
from tallyhouse.operators.skew import broadcast_if_small
from tallyhouse.sources.scratch import short_lived_tables

SHINGLE_WIDTH = 5
JACCARD_THRESHOLD = 0.8
# Larger sets always scan inverted lists, which bounds the size of the row holding a set's subsets.
MAX_SMALL_SET_SIZE = 256


def find_near_duplicate_groups(
    docs_df: DataFrame, width: int = SHINGLE_WIDTH, threshold: float = JACCARD_THRESHOLD
) -> DataFrame:
    """Materialize `JaccardJoin.components` as a scratch table and drop the join's intermediate tables."""
    with short_lived_tables(docs_df.sparkSession) as persist_result:
        return persist_result(JaccardJoin(docs_df, width, threshold).components())


def drop_near_duplicates(
    docs_df: DataFrame, width: int = SHINGLE_WIDTH, threshold: float = JACCARD_THRESHOLD
) -> DataFrame:
    """Return the rows of `docs_df`, with all columns, whose id is null or the smallest in its near-duplicate group."""
    duplicate_ids_df = (
        find_near_duplicate_groups(docs_df, width, threshold)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return docs_df.join(
        broadcast_if_small(duplicate_ids_df),
        docs_df["doc_id"] == duplicate_ids_df["doc_id"],
        "anti",
    )


class JaccardJoin:
    """A self-join of `docs_df` (`doc_id`, `text`) that finds pairs whose shingle sets meet a similarity threshold.

    A text with fewer than `width` words is a single shingle. A null text, or one with no words, has
    an empty set and matches nothing. Rows with a null id are ignored. If several rows share an id,
    one with the most shingles represents the document.

    Args:
        width: Number of words per shingle.
        threshold: Minimum Jaccard similarity (intersection over union), compared exactly as a decimal.
        boundary: Maximum size of a small set. Chosen by estimated cost if omitted.
        block_shingles: Number of shingles per block within a neighbourhood.
    """

    def __init__(
        self,
        docs_df: DataFrame,
        width: int = SHINGLE_WIDTH,
        threshold: float = JACCARD_THRESHOLD,
        *,
        boundary: int | None = None,
        block_shingles: int = list_scans.BLOCK_SHINGLES,
    ) -> None:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and at most 1"
            )
        self.width = width
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.block_shingles = block_shingles
        self._given_boundary = boundary
        valid_df = docs_df.filter("doc_id IS NOT NULL")
        self._texts = valid_df.selectExpr(
            "bigint(doc_id) AS doc_id", "binary(ifnull(text, '')) AS text"
        )

    def components(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id` (the smallest id in its connected component) per document."""
        roots_df = find_connected_components(
            list_scans.find_spanning_edges(
                self._members, self.threshold, self.block_shingles
            )
        )
        doc_roots_df = self.membership.join(
            roots_df.toDF("set_id", "root"), "set_id", "left"
        )
        return self._sizes.join(doc_roots_df, "doc_id", "left").selectExpr(
            "doc_id", "n_shingles", "coalesce(root, set_id, doc_id) AS component_id"
        )

    def links(self) -> DataFrame:
        """Return all similar pairs of distinct sets: `set_id`, `other_id`, `intersection` and `union`. See `membership`."""
        return list_scans.find_similar_pairs(
            self._members, self.threshold, self.block_shingles
        )

    @cached_property
    def membership(self) -> DataFrame:
        """A mapping from each candidate document's `doc_id` to `set_id`, the smallest id with an identical set."""
        return self._chosen.join(self._set_ids, "digest").select("doc_id", "set_id")

    @cached_property
    def boundary(self) -> int:
        """The maximum small-set size, chosen to minimize the total cost of subset enumeration and list scans.

        A set costs one unit per signature it emits and one per entry in that signature's posting list.
        Posting list lengths for subsets are estimated assuming the two shingles are independent.
        """
        if self._given_boundary is not None:
            return self._given_boundary
        subset_cost_expr = f"scanned * (scanned + 1) / 2 * (1 + centrality * centrality / {max(1, self._sizes.count())})"
        costs_by_size = sorted(
            self._ordered.filter(f"size <= {MAX_SMALL_SET_SIZE}")
            .groupBy("size")
            .agg(
                *exprs(
                    f"sum({subset_cost_expr} - scanned * (1 + centrality)) AS surcharge"
                )
            )
            .collect()
        )
        cumulative_costs = accumulate(
            (row.surcharge for row in costs_by_size), initial=0
        )
        return min(zip(cumulative_costs, [0, *(row.size for row in costs_by_size)]))[1]

    @cached_property
    def _sizes(self) -> DataFrame:
        return store(count_shared_shingles(self._texts, self.width))

    @cached_property
    def _sets(self) -> DataFrame:
        candidates_df = self._sizes.filter(
            f"n_shingles > 0 AND n_shared >= {_ceil_fraction('n_shingles', self.threshold)}"
        )
        texts_df = self._texts.join(
            broadcast_if_small(candidates_df.select("doc_id")), "doc_id", "semi"
        )
        return store(build_shingle_sets(texts_df, self.width))

    @cached_property
    def _chosen(self) -> DataFrame:
        return store(
            self._sets.groupBy("doc_id").agg(
                *exprs("max(struct(size, digest)).digest AS digest")
            )
        )

    @cached_property
    def _set_ids(self) -> DataFrame:
        return store(
            self._chosen.groupBy("digest").agg(*exprs("min(doc_id) AS set_id"))
        )

    @cached_property
    def _ordered(self) -> DataFrame:
        """The distinct candidate sets, with their shared `shingles` sorted by ascending frequency.

        Unshared shingles would sort first and are omitted. `scanned` is the remaining length of the
        probing prefix, used against smaller sets. `listed` is that of the shorter indexing prefix, which
        suffices against larger sets. `centrality` is the mean number of sets containing a probed shingle.
        """
        distinct_sets_df = self._sets.groupBy("digest", "size").agg(
            *exprs("first(shingles) AS shingles")
        )
        shingles_df = store(
            distinct_sets_df.join(self._set_ids, "digest").drop("digest")
        ).selectExpr("set_id", "size", "explode(shingles) AS shingle")
        frequencies_df = store(
            shingles_df.groupBy("shingle")
            .agg(*exprs("count(*) AS sets"))
            .filter("sets > 1")
        )

        def prefix_length_expr(min_overlap: Fraction) -> str:
            return f"int(shared - {_ceil_fraction('size', min_overlap)} + 1)"

        return store(
            shingles_df.join(frequencies_df, "shingle")
            .repartition("set_id")
            .groupBy("set_id", "size")
            .agg(
                *exprs(
                    "count(*) AS shared",
                    "sort_array(collect_list(struct(sets, shingle))) AS ranked",
                )
            )
            .filter(f"{prefix_length_expr(self.threshold)} > 0")
            .selectExpr("*", f"{prefix_length_expr(self.threshold)} AS scanned")
            .selectExpr(
                "set_id",
                "size",
                "ranked.shingle AS shingles",
                "scanned",
                f"{prefix_length_expr(2 * self.threshold / (1 + self.threshold))} AS listed",
                "aggregate(slice(ranked.sets, 1, scanned), 0L, (total, sets) -> total + sets) / scanned AS centrality",
            )
        )

    @cached_property
    def _members(self) -> DataFrame:
        # If one common shingle can meet the threshold, similar sets may not share a two-element subset.
        can_match_on_one_shingle = f"{_ceil_fraction('size', self.threshold)} = 1"
        can_match_large_set = (
            f"size >= {_ceil_fraction(str(self.boundary + 1), self.threshold)}"
        )
        singletons_expr = f"""transform(slice(shingles, 1, scanned), (shingle, i) ->
            struct(shingle AS signature, size > {self.boundary} OR {can_match_on_one_shingle} AS scans, i < listed AS listed))"""
        subsets_expr = """flatten(transform(sequence(1, least(scanned, size(shingles) - 1)), j ->
            transform(sequence(0, j - 1), i ->
                struct(xxhash64(shingles[i], shingles[j]) AS signature, true AS scans, j <= listed AS listed))))"""
        signatures_expr = f"""concat(IF({can_match_large_set} OR {can_match_on_one_shingle}, {singletons_expr}, array()),
            IF(size <= {self.boundary} AND size(shingles) > 1, {subsets_expr}, array()))"""
        postings_df = self._ordered.selectExpr(
            "set_id", "centrality", f"inline({signatures_expr})"
        )
        return list_scans.build_neighbourhoods(
            self._ordered, postings_df.filter("scans OR listed")
        )


def _ceil_fraction(size_expr: str, fraction: Fraction) -> str:
    """Return SQL for `ceil(size_expr * fraction)` using integer arithmetic."""
    return f"(({size_expr} * {fraction.numerator}L + {fraction.denominator - 1}) div {fraction.denominator})"
