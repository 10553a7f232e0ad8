"""Find similar documents by multiplying the incidence matrix by its transpose, block by block.

Rows that share a prefix column are co-located in one block where they fit, and form its build side.
A row probes (is multiplied with) a block only if they share a prefix column and pass the size
filter.

When computing groups, pairs that are already connected need no comparison. The first pass
multiplies each block with itself and with a few representative rows from other blocks that share
its columns. In the second pass, only rows outside a column's largest connected component probe that
column's blocks. A very large group of near-duplicates therefore costs a few probes per row rather
than one per pair, and no connection is missed.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.llm.components import UnionFind, connected_components, with_components
from ledgermill.llm.frames import (
    hash_bucket,
    filter_by_ids,
    group_without_coalescing,
    deduplicate_by_id,
    required_partitions,
    stored,
)
from ledgermill.llm.jaccard.incidence import build_incidence_matrix
from ledgermill.llm.jaccard.product import overlaps
from ledgermill.operators.joins import skew_aware_join
from ledgermill.sizing import shuffle_partitions
from ledgermill.sources.scratch import working_tables

# When sizing blocks, this many entries count as one additional row.
ROW_ENTRIES = 1024

# Maximum representatives for columns with the same rows. Use several in case one is an outlier.
NUM_REPRESENTATIVES = 4


class JaccardJoin:
    """Match documents whose `width`-word shingle sets have Jaccard similarity >= `threshold`.

    Documents are read in full and no match is missed; n-grams are compared by 64-bit hash. A text
    that is null or has no words has an empty set and no matches. Rows are deduplicated by id. Rows
    with a null id have no matches, and their group ids are null.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.8,
        width: int = 5,
        text: str = "text",
        identifier: str = "doc_id",
        block_rows: int = 512,
    ):
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        if not 0 < self._threshold <= 1 or width < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and the width positive"
            )
        self._identifier = identifier
        self._block_rows = block_rows
        texts = docs.select(
            F.col(identifier).cast("long").alias("id"),
            F.col(text).cast("string").alias("text"),
        )
        self._matrix = build_incidence_matrix(
            deduplicate_by_id(texts), width, self._threshold
        )
        self._leading = stored(self._leading_entries())

    def groups(self) -> DataFrame:
        """Return each document's id, `n_shingles`, `component_id` and `representative_id`.

        `component_id` is the smallest id in the connected component, and `representative_id` is
        the smallest id with an identical shingle set. Either may be the document's own id.
        """
        with working_tables() as keep:
            components = keep(self._components())
        return with_components(
            self._matrix.documents, components, "representative"
        ).select(
            F.col("id").alias(self._identifier),
            F.col("size").alias("n_shingles"),
            F.col("component").alias("component_id"),
            F.col("representative").alias("representative_id"),
        )

    def pairs(self) -> DataFrame:
        """Return all matching representatives: `left_id` < `right_id`, `overlap` and `jaccard`.

        Unlike `groups`, this is quadratic in the size of a near-duplicate group.
        """
        is_upper_triangle = F.col("block") >= F.col("home")
        probes = stored(
            _assign_probe_blocks(self._leading, self._leading, is_upper_triangle)
        )
        schema = "left_id long, right_id long, overlap long, jaccard double"
        return self._multiply(probes, lambda pairs: pairs, schema).distinct()

    def link_counts(self) -> DataFrame:
        """Return each document's id and `n_links`, the number of other documents it matches.

        The count includes exact duplicates. This is as expensive as `pairs`.
        """
        documents = self._matrix.documents
        pairs = stored(self.pairs())
        doc_counts = stored(documents.groupBy("representative").count())
        edges = pairs.select("left_id", "right_id").union(
            pairs.select("right_id", "left_id")
        )
        neighbors = skew_aware_join(
            edges.toDF("own", "representative"), doc_counts, ["representative"]
        )
        grouped = doc_counts.union(neighbors.select("own", "count")).groupBy(
            "representative"
        )
        totals = stored(grouped.agg((F.sum("count") - 1).alias("n_links")))
        return skew_aware_join(documents, totals, ["representative"], "left").select(
            F.col("id").alias(self._identifier),
            F.zeroifnull("n_links").alias("n_links"),
        )

    def _leading_entries(self) -> DataFrame:
        """Return candidate prefix entries with their row's block and column's representative."""
        rows = self._matrix.rows.withColumn("bulk", 1 + F.size("columns") / ROW_ENTRIES)
        weighted_count = rows.agg(F.ceil(F.sum("bulk"))).first()[0] or 0
        num_blocks = max(
            required_partitions(weighted_count, self._block_rows),
            shuffle_partitions(rows.sparkSession),
        )
        # Split large groups to match the average block size, even when blocks are below capacity.
        rows_per_partition = max(weighted_count / num_blocks, self._block_rows / 8)

        entries = rows.select(
            "*", F.posexplode("reaches").alias("place", "reach")
        ).select(
            "id", "size", "bulk", "reach", F.get("columns", "place").alias("column")
        )
        sampling_hash = F.xxhash64("id", F.col("column") % NUM_REPRESENTATIVES)
        column_stats = entries.groupBy("column").agg(
            F.count("*").alias("holders"),
            _partition_count(rows_per_partition),
            F.min_by(F.struct("id", "bulk"), sampling_hash).alias("envoy"),
            *_size_range(),
        )
        shared_entries = skew_aware_join(
            entries, stored(column_stats.where(F.col("holders") > 1)), ["column"]
        )

        blocking_key = F.max(F.struct("holders", "column", "parts")).over(
            Window.partitionBy("id")
        )
        block = hash_bucket(
            num_blocks, "anchor.column", hash_bucket(F.col("anchor.parts"), "id")
        ).alias("block")
        candidates = shared_entries.where(_passes_size_filter()).withColumn(
            "anchor", blocking_key
        )
        return candidates.select(
            "id", "size", "bulk", "reach", "column", "envoy", block
        )

    def _components(self) -> DataFrame:
        representatives = self._leading.select("envoy.*", "block")
        edges = self._connect(
            stored(self._residents().unionByName(representatives).distinct())
        )
        components = connected_components(edges)
        probes = stored(self._visits_across(components))
        if probes.isEmpty() or (new_edges := self._connect(probes)).isEmpty():
            return components
        return connected_components(edges.unionByName(new_edges))

    def _residents(self) -> DataFrame:
        return self._leading.select("id", "bulk", "block").distinct()

    def _visits_across(self, components: DataFrame) -> DataFrame:
        """Return probes covering all pairs that share a prefix column but not a component."""
        entries = stored(with_components(self._leading.drop("envoy"), components))
        component_sizes = entries.groupBy("column", "component").count()
        largest = component_sizes.groupBy("column").agg(
            F.max(F.struct("count", "component"))["component"].alias("largest"),
            F.count("*").alias("components"),
        )
        candidates = skew_aware_join(
            entries, stored(largest.where(F.col("components") > 1)), ["column"]
        )
        probe_entries = candidates.where(F.col("component") != F.col("largest"))
        sole_component = F.when(
            F.min("component") == F.max("component"), F.min("component")
        ).alias("only")
        needs_probe = (F.col("block") != F.col("home")) & ~F.equal_null(
            "only", "component"
        )
        return _assign_probe_blocks(
            probe_entries, candidates, needs_probe, sole_component
        )

    def _connect(self, probes: DataFrame) -> DataFrame:
        return stored(
            self._multiply(probes, _spanning_forest_edges, "left long, right long")
        )

    def _multiply(
        self,
        probes: DataFrame,
        postprocess: Callable[[pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Multiply each block with its probe rows, split into partitions of bounded size."""
        partition_counts = stored(
            probes.groupBy("block").agg(_partition_count(self._block_rows))
        )
        probe_salt = F.array(hash_bucket(F.col("parts"), "id", "block"))
        all_salts = _index_range("parts")
        assignments = probes.withColumn("visits", F.lit(True)).unionByName(
            self._residents().withColumn("visits", F.lit(False))
        )
        assignments = skew_aware_join(assignments, partition_counts, ["block"])
        tiles = skew_aware_join(
            assignments, self._matrix.rows.drop("reaches"), ["id"]
        ).withColumn(
            "part", F.explode(F.when(F.col("visits"), probe_salt).otherwise(all_salts))
        )
        threshold = self._threshold
        return group_without_coalescing(tiles, "block", "part").applyInArrow(
            lambda tile: postprocess(_find_similar_pairs(tile, threshold)), schema
        )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    text: str = "text",
    identifier: str = "doc_id",
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Documents with no words or a null id belong to no group and are kept. At most one row is kept
    per non-null id.
    """
    docs = deduplicate_by_id(docs, identifier)
    with working_tables() as keep:
        groups = JaccardJoin(docs, threshold, width, text, identifier).groups()
        is_duplicate = F.col(identifier) != F.col("component_id")
        duplicate_ids = keep(stored(groups.where(is_duplicate).select(identifier)))
    return filter_by_ids(docs, duplicate_ids, identifier, "anti")


def _assign_probe_blocks(
    probe_df: DataFrame, build_df: DataFrame, condition: Column, *aggs: Column
) -> DataFrame:
    """Assign rows of `probe_df` to eligible blocks of `build_df` that share a prefix column."""
    block_stats = build_df.groupBy("column", "block").agg(*_size_range(), *aggs)
    joined = skew_aware_join(
        probe_df.withColumnRenamed("block", "home"), stored(block_stats), ["column"]
    )
    return (
        joined.where(condition & _passes_size_filter())
        .select("id", "bulk", "block")
        .distinct()
    )


def _partition_count(rows_per_partition: float) -> Column:
    return F.ceil(F.sum("bulk") / rows_per_partition).alias("parts")


def _size_range() -> list[Column]:
    return [F.min("size").alias("least_size"), F.max("reach").alias("most_reach")]


def _passes_size_filter() -> Column:
    return (F.col("reach") >= F.col("least_size")) & (
        F.col("size") <= F.col("most_reach")
    )


def _index_range(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _find_similar_pairs(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the pairs of build and probe rows whose Jaccard similarity meets `threshold`."""
    is_probe = np.asarray(tile["visits"])
    build = tile.filter(~is_probe)
    probe = tile.filter(is_probe)
    overlap = overlaps(build, probe)
    union = np.add.outer(build["size"], probe["size"]) - overlap
    is_match = overlap * threshold.denominator >= union * threshold.numerator
    build_idx, probe_idx = cells = np.nonzero(
        is_match & np.not_equal.outer(build["id"], probe["id"])
    )
    left, right = np.sort(
        [np.asarray(build["id"])[build_idx], np.asarray(probe["id"])[probe_idx]], axis=0
    )
    jaccard = overlap[cells] / union[cells]
    return pa.table(
        dict(left_id=left, right_id=right, overlap=overlap[cells], jaccard=jaccard)
    )


def _spanning_forest_edges(pairs: pa.Table) -> pa.Table:
    ids, forest = UnionFind.of(pairs["left_id"], pairs["right_id"])
    return forest.links(ids)
