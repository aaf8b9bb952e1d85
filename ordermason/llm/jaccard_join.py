"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

The join is size-aware, following Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical
Guarantees" (2018). With shingles sorted by ascending frequency, two similar sets must overlap
within a short prefix of each. A *light* set has a short prefix: it enumerates the prefix's
fixed-size subsets and is joined to other light sets on them. A *heavy* set scans the posting lists
of its prefix. The boundary between the two is chosen to minimise the estimated total cost.

Three optimisations keep the cost near linear without introducing false negatives:

- Identical texts share one set, and texts with too many unshared shingles are pruned early.
- Sets that share a posting list or subset are first compared with a single pivot, which connects a
  near-duplicate cluster of any size without enumerating its pairs.
- Only pairs from components that are still separate are then compared, in tiles of bounded size.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_intersect,
    array_max,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from ordermason.llm.columns import column, div
from ordermason.llm.components import connected_components
from ordermason.llm.scale import attach_lookup, broadcast_if_small, stored
from ordermason.llm.texts import (
    WORD_PATTERN,
    apply_text_udf,
    sha256,
    text_or_empty,
    window_hashes,
)
from ordermason.operators.keys import join_skewed

# A set with more subsets than this is always heavy, which caps the rows generated per set.
MOST_SUBSETS = 64
# Average number of sets on each side of a tile.
TILE = 512
# Up to this many unresolved pairs per entry, direct comparison is cheaper than another pivot pass.
_PAIRS_PER_ENTRY = 16


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    Each set holds the 64-bit hashes of the distinct n-grams of ``shingle_words`` words, with A-Z
    lower-cased. A shorter text is a single shingle. A null text or one without words has an empty
    set and never matches. Texts are not truncated. The similarity threshold is inclusive.

    Matching depends only on text, so ids may be null or duplicated, and repeated rows are treated
    as ordinary duplicates. Empty input returns empty output. ``boundary`` overrides the cost-based
    maximum prefix length for light sets; like ``subset_size``, it never changes the result.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    subset_size: int = 2
    boundary: int | None = None
    id_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self):
        if (
            not 0 < self.similarity <= 1
            or self.shingle_words < 1
            or self.subset_size < 1
        ):
            raise ValueError(
                "The similarity must be in (0, 1], and both sizes at least 1."
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``docs`` with ``n_shingles`` and ``component_id`` columns added or overwritten.

        ``component_id`` is the smallest id in the row's connected component, including its own. It
        is null only if every id in the component is null.
        """
        shingle_count = apply_text_udf(
            lambda text: len(self._shingles(text)), "long", self._text()
        )
        joined, lookup_col = attach_lookup(
            docs.withColumn("n_shingles", shingle_count),
            self._digest(),
            self._grouped_texts(docs),
        )
        component_id = coalesce(col(lookup_col)["component_id"], column(self.id_column))
        return joined.withColumn("component_id", component_id).drop(lookup_col)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the row with the smallest id (nulls last) from each component, unchanged."""
        joined, lookup_col = attach_lookup(
            docs, self._digest(), self._grouped_texts(docs)
        )
        has_min_id = column(self.id_column).eqNullSafe(col(lookup_col)["component_id"])
        canonical = joined.filter(col(lookup_col)["leads"] & has_min_id).dropDuplicates(
            [lookup_col]
        )
        return joined.filter(col(lookup_col).isNull()).union(canonical).drop(lookup_col)

    def _grouped_texts(self, docs: DataFrame) -> DataFrame:
        """Return the digest, component id and canonical flag per text in a multi-row component."""
        texts = docs.select(
            column(self.id_column).alias("id"),
            self._text().alias("text"),
            self._digest().alias("digest"),
        ).filter(col("text").rlike(WORD_PATTERN))
        sets = stored(
            self._without_loners(texts)
            .dropDuplicates(["digest"])
            .select(
                "digest",
                monotonically_increasing_id().alias("node"),
                apply_text_udf(self._shingles, "array<long>", col("text")).alias(
                    "shingles"
                ),
            )
        )
        components = self._link(self._rare_first(sets))
        digests = sets.select("node", "digest")
        roots = digests.toDF("component", "root")
        members = stored(
            texts.groupBy("digest")
            .agg(F.min("id").alias("id"), count("*").alias("rows"))
            .join(
                digests.join(components, "node").join(roots, "component"),
                "digest",
                "left",
            )
            .select("digest", "id", "rows", coalesce("root", "digest").alias("root"))
        )
        first = F.min(struct(col("id").isNull(), "id", "digest")).alias("first")
        groups = (
            members.groupBy("root")
            .agg(first, F.sum("rows").alias("total"))
            .filter("total > 1")
        )
        return stored(
            join_skewed(members, groups, ["root"], "inner").select(
                "digest",
                col("first.id").alias("component_id"),
                (col("digest") == col("first.digest")).alias("leads"),
            )
        )

    def _without_loners(self, texts: DataFrame) -> DataFrame:
        """Prune texts that provably have too many unshared shingles to match another text.

        Only part of the hash range is sampled, and shingles outside it are assumed to be shared.
        This is enough to prune most texts in a corpus and never drops a true match.
        """
        sample_fraction = min(1.5 * (1 - self.similarity), 1.0)
        max_hash = int(sample_fraction * 2**64) - 2**63 - 1

        def sample_shingles(text: bytes) -> tuple[int, np.ndarray]:
            shingles = self._shingles(text)
            return len(shingles), shingles[shingles <= max_hash]

        text_hash = xxhash64("text")
        samples = texts.select(
            text_hash.alias("owner"),
            apply_text_udf(
                sample_shingles, "size int, part array<long>", col("text")
            ).alias("set"),
        )
        # Append the text hash as a sentinel so that texts with no unshared shingles keep a row.
        shingle = explode(array_append("set.part", col("owner"))).alias("shingle")
        candidates = stored(
            samples.select("owner", "set.size", shingle)
            .groupBy("shingle")
            .agg(
                F.min("owner").alias("owner"),
                F.max("owner").alias("last_owner"),
                F.min("size").alias("size"),
            )
            .filter("owner = last_owner")
            .groupBy("owner", "size")
            .agg((count("*") - 1).alias("own"))
            .filter(col("size") - col("own") >= self._least_overlap())
            .select("owner")
        )
        return texts.join(
            broadcast_if_small(candidates), text_hash == col("owner"), "left_semi"
        )

    def _rare_first(self, sets: DataFrame) -> DataFrame:
        """Return each set's ``shared`` shingles, rarest first, and prefix posting list ``lengths``.

        Shingles unique to one set cannot be in any intersection, so only their count is retained.
        """
        postings = sets.select(
            "node",
            F.size("shingles").alias("size"),
            explode("shingles").alias("shingle"),
        )
        doc_freqs = (
            postings.groupBy("shingle")
            .agg(count("*").alias("length"))
            .filter("length > 1")
        )
        prefix_length = F.size("ranked") - self._least_overlap() + self.subset_size
        return stored(
            join_skewed(postings, doc_freqs, ["shingle"], "inner")
            .repartition("node")
            .groupBy("node", "size")
            .agg(sort_array(collect_list(struct("length", "shingle"))).alias("ranked"))
            .filter(F.size("ranked") >= self._least_overlap())
            .select(
                "node",
                col("size").cast("long"),
                col("ranked.shingle").alias("shared"),
                F.slice("ranked.length", 1, prefix_length.cast("int")).alias("lengths"),
            )
        )

    def _link(self, sets: DataFrame) -> DataFrame:
        """Compute the connected components of the similarity graph over ``sets``."""
        boundary = (
            self._cheapest_boundary(sets) if self.boundary is None else self.boundary
        )
        entries = self._entries(sets, boundary)
        components = sets.select("node", col("node").alias("component")).limit(0)
        n_unresolved = math.inf
        while True:
            entries = stored(_attach_pivots(entries))
            pairs = entries.filter(_is_candidate_pair("entry", "centre")).select(
                "entry.node", "centre.node"
            )
            components = connected_components(
                components.union(self._verify(pairs, sets))
            )
            entries = stored(_filter_unresolved_entries(entries, components))
            prev_unresolved = n_unresolved
            n_entries, n_unresolved = entries.agg(
                count("*"), F.sum(when(col("outsider"), col("members").cast("double")))
            ).first()
            if not n_unresolved:
                return components
            if (
                n_unresolved <= _PAIRS_PER_ENTRY * n_entries
                or n_unresolved > 0.75 * prev_unresolved
            ):
                edges = self._verify(_generate_cross_group_pairs(entries), sets)
                return connected_components(components.union(edges))

    def _cheapest_boundary(self, sets: DataFrame) -> int:
        """Find the prefix length cutoff where subset enumeration saves the most rows over scans."""
        prefix_length = F.size("lengths")
        scan_cost = _array_sum(
            F.slice("lengths", 1, prefix_length - self.subset_size + 1)
        )
        n_sets = max(sets.count(), 1)
        # Expected number of sets containing a given subset, assuming independent shingles.
        n_matches = (
            n_sets
            * (_array_sum(col("lengths")) / prefix_length / n_sets) ** self.subset_size
        )
        costs = (
            sets.filter(self._can_be_light())
            .groupBy(prefix_length.alias("head"))
            .agg(
                F.sum(scan_cost).alias("scan"), F.sum(1 + n_matches).alias("per_subset")
            )
            .collect()
        )
        costs.sort()
        savings = accumulate(
            row.scan - math.comb(row.head, self.subset_size) * row.per_subset
            for row in costs
        )
        return max([(0, 0), *zip(savings, (row.head for row in costs))])[1]

    def _entries(self, sets: DataFrame, boundary: int) -> DataFrame:
        """Build one index entry per set and join ``key``, which is a subset hash or a shingle.

        Every set is in the posting lists, but only heavy sets probe them. If a key is the first one
        that two sets share, the remaining shingles bound their overlap. ``reach`` is the maximum
        size of a set that could still be similar under that bound.
        """
        size, n_shared = col("size"), F.size("shared")
        is_light = self._can_be_light() & (F.size("lengths") <= boundary)

        def build_entries(
            df: DataFrame, key: Column, overlap: Column, is_probe: Column
        ) -> DataFrame:
            numerator, denominator = self._ratio()
            max_size = (
                div(overlap.cast("long") * (numerator + denominator), numerator) - size
            )
            entry = struct(
                "node", col("node").alias("group"), size, max_size.alias("reach")
            )
            return df.select(
                key.alias("key"),
                entry.alias("entry"),
                is_probe.alias("probes"),
                (size - n_shared).alias("own"),
                lit(True).alias("outsider"),
            )

        prefix = F.slice(
            "shared", 1, (n_shared - self._least_overlap() + 1).cast("int")
        )
        postings = sets.select("*", posexplode(prefix).alias("place", "shingle"))
        posting_entries = build_entries(
            postings, col("shingle"), n_shared - col("place"), ~is_light
        )

        all_subsets = combinations(range(self._largest_light_head()), self.subset_size)
        prefix_subsets = F.filter(
            lit([list(positions) for positions in all_subsets]),
            lambda positions: array_max(positions) < F.size("lengths"),
        )
        subset_entries = build_entries(
            sets.filter(is_light).withColumn("places", explode(prefix_subsets)),
            xxhash64(transform("places", lambda position: col("shared")[position])),
            n_shared - array_max("places") - 1 + self.subset_size,
            lit(True),
        )
        return posting_entries.union(subset_entries)

    def _verify(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the distinct node ``pairs`` whose sets meet the similarity threshold."""
        node_sets = sets.select("node", "size", "shared")
        overlap = F.size(array_intersect("shared", "other_shared")).cast("long")
        union_size = col("size") + col("other_size") - overlap
        numerator, denominator = self._ratio()
        return (
            pairs.toDF("node", "other")
            .distinct()
            .join(node_sets, "node")
            .join(node_sets.toDF("other", "other_size", "other_shared"), "other")
            .filter(overlap * denominator >= union_size * numerator)
            .select("node", "other")
        )

    def _shingles(self, text: bytes) -> np.ndarray:
        words = text.lower().split()
        hashes = np.sort(window_hashes(words, min(self.shingle_words, len(words)) or 1))
        return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))

    def _text(self) -> Column:
        return text_or_empty(self.text_column)

    def _digest(self) -> Column:
        return unhex(sha256(self._text()))

    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.similarity).limit_denominator(10**6).as_integer_ratio()

    def _least_overlap(self) -> Column:
        """Return the minimum overlap a set of this ``size`` needs to meet the threshold."""
        numerator, denominator = self._ratio()
        return div(col("size").cast("long") * numerator + denominator - 1, denominator)

    def _largest_light_head(self) -> int:
        prefix_lengths = range(self.subset_size, self.subset_size + MOST_SUBSETS)
        return max(
            n for n in prefix_lengths if math.comb(n, self.subset_size) <= MOST_SUBSETS
        )

    def _can_be_light(self) -> Column:
        """Check that a set is within the subset limit and shares a full subset with any match."""
        has_short_prefix = F.size("lengths") <= self._largest_light_head()
        return has_short_prefix & (self._least_overlap() >= self.subset_size)


def _attach_pivots(entries: DataFrame) -> DataFrame:
    """Remove each key's most central probing entry and attach it to the rest as their pivot."""
    size_margin = col("entry.reach") - col("entry.size")
    centrality = struct("outsider", size_margin, -col("own"), -col("entry.node"))
    pivot = max_by("entry", centrality).alias("centre")
    pivots = entries.filter("probes").groupBy("key").agg(pivot)
    return (
        join_skewed(entries, pivots, ["key"], "inner")
        .filter("entry.node != centre.node")
        .select("key", "entry", "probes", "own", "centre")
    )


def _filter_unresolved_entries(entries: DataFrame, components: DataFrame) -> DataFrame:
    """Keep the entries whose key could still merge two components.

    ``outsider`` flags entries that are not in the largest component for their key.
    """
    group = coalesce("component", "entry.node")
    entries = entries.join(components, col("entry.node") == col("node"), "left").select(
        "key", col("entry").withField("group", group).alias("entry"), "probes", "own"
    )
    key_stats = (
        entries.groupBy("key", "entry.group")
        .agg(
            count("*").alias("members"),
            F.min("entry.size").alias("smallest"),
            F.max("entry.reach").alias("furthest"),
            bool_or("probes").alias("probed"),
        )
        .groupBy("key")
        .agg(
            max_by("group", struct("members", "group")).alias("largest"),
            F.sum("members").alias("members"),
            (F.sum("members") - F.max("members")).alias("outsiders"),
            F.min("smallest").alias("smallest"),
            F.max("furthest").alias("furthest"),
            bool_or("probed").alias("probed"),
        )
        .filter("probed AND outsiders > 0")
    )
    return (
        join_skewed(entries, key_stats, ["key"], "inner")
        .filter("entry.reach >= smallest AND entry.size <= furthest")
        .select(
            *entries.columns,
            (col("entry.group") != col("largest")).alias("outsider"),
            "members",
            "outsiders",
        )
    )


def _generate_cross_group_pairs(entries: DataFrame) -> DataFrame:
    """Pair each ``outsider`` entry with candidates from other components that share its key."""

    def count_tiles(count_col: str) -> Column:
        return ceil(col(count_col) / TILE)

    def assign_tile(count_col: str) -> Column:
        return pmod(xxhash64("entry.node"), count_tiles(count_col))

    def explode_tiles(count_col: str) -> Column:
        return explode(sequence(lit(0), count_tiles(count_col) - 1))

    left = entries.filter("outsider").select(
        "key",
        "entry",
        "probes",
        assign_tile("outsiders").alias("x"),
        explode_tiles("members").alias("y"),
    )
    right = entries.select(
        "key",
        col("entry").alias("other"),
        col("probes").alias("other_probes"),
        col("outsider").alias("other_is_outsider"),
        explode_tiles("outsiders").alias("x"),
        assign_tile("members").alias("y"),
    )
    return (
        left.join(right, ["key", "x", "y"])
        .filter(
            "(probes OR other_probes) AND (NOT other_is_outsider OR entry.node < other.node)"
        )
        .filter(_is_candidate_pair("entry", "other"))
        .select("entry.node", "other.node")
    )


def _is_candidate_pair(first: str, second: str) -> Column:
    left, right = col(first), col(second)
    sizes_compatible = (left["size"] <= right["reach"]) & (
        right["size"] <= left["reach"]
    )
    return sizes_compatible & (left["group"] != right["group"])


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
