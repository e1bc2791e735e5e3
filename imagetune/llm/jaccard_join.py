"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Documents with identical shingle sets are deduplicated into one equivalence class. Classes whose prefixes end in the
same shingles are packed into cells of bounded size, and the prefix join runs on cells, so a thousand near-duplicates
contribute only a few rows. Cell pairs that share enough prefix shingles are sent to tasks, which apply each class's
own minimum overlap and verify the remaining candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from imagetune import session
from imagetune.llm import prefix_filter, shingles, texts
from imagetune.llm.components import connected_components, local_connected_components
from imagetune.llm.prefix_filter import Cell
from imagetune.sources import storage

CELL_SHINGLES = 1 << 18
_SHINGLES_PER_MEMBER = 512
_PAIRS_SCHEMA = "left_id long, right_id long, intersection long, union long"
_FOREST_SCHEMA = "node long, other long, linked long"
# Each row holds an entire block or cell, and the shuffled texts are not needed once the shingle sets are stored.
_SPARK_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@dataclass(frozen=True)
class JaccardJoin:
    """A prepared join: each document's shingle set fingerprint, each set's class, and the classes packed into cells."""

    documents: DataFrame
    classes: DataFrame
    cells: DataFrame
    threshold: Fraction

    @property
    def members(self) -> DataFrame:
        """Class membership as ``doc_id, n_shingles, class_id``. All documents in a class are linked to each other."""
        return self._per_document(self.classes).select(
            "doc_id", "n_shingles", "class_id"
        )

    def pairs(self) -> DataFrame:
        """Return all linked class pairs, with ``left_id < right_id`` and their ``intersection`` and ``union`` sizes."""
        return self._verify(
            self._cell_pairs(self._prefix_index()), _links_to_pairs, _PAIRS_SCHEMA
        )

    def linked_documents(self) -> DataFrame:
        """Return ``doc_id, n_shingles, component_id, class_id, n_links``, where ``n_links`` counts linked documents.

        The component id is the minimum reachable id. Every link is verified and counted, but no pairs are emitted.
        """
        forest = self._forest(self._cell_pairs(self._prefix_index()))
        link_counts = forest.groupBy("node").agg(F.sum("linked").alias("linked"))
        n_links = zeroifnull(col("copies") - 1) + zeroifnull("linked")
        clustered = self._with_components(
            self.classes.join(link_counts, "node", "left"), forest
        )
        return clustered.select(
            "doc_id", "n_shingles", "component_id", "class_id", n_links.alias("n_links")
        )

    def components(self) -> DataFrame:
        """Return the first three columns of :meth:`linked_documents`, in time linear in near-duplicate group size.

        A first pass compares each cell with itself and with one cell per shingle that it probes. Remaining pairs
        that this pass has already placed in one component cannot change the result and are never generated.
        """
        index = self._prefix_index()
        hubs = storage.truncate_lineage(
            index.filter("indexed").groupBy("shingle").agg(F.min("cell").alias("hub"))
        )
        hub_probes = index.filter(col("matches").isNotNull()).join(hubs, "shingle")
        initial_pairs = _canonicalize_cell_pairs(
            hub_probes.select("cell", explode(array("cell", "hub")).alias("other"))
        )
        initial_components = storage.truncate_lineage(
            connected_components(self._forest(initial_pairs))
        )

        nodes = self.cells.select("cell", explode("members.node").alias("node"))
        min_id, max_id = (
            agg_fn(coalesce("component", "node")) for agg_fn in (F.min, F.max)
        )
        cell_components = (
            nodes.join(initial_components, "node", "left")
            .groupBy("cell")
            .agg(when(min_id == max_id, min_id).alias("whole"))
        )
        remaining_pairs = self._cell_pairs(
            index.join(cell_components, "cell")
        ).subtract(initial_pairs)
        edges = initial_components.toDF("node", "other").union(
            self._forest(remaining_pairs).drop("linked")
        )
        clustered = self._with_components(self.classes, edges)
        return clustered.select("doc_id", "n_shingles", "component_id")

    def _prefix_index(self) -> DataFrame:
        """Build one row per cell and prefix shingle: its probes' minimum ``matches`` and whether it is ``indexed``."""
        prefix = F.slice("shared", 1, greatest("probed", "indexed"))
        entries = self.cells.select("cell", inline("members")).select(
            "cell",
            "matches",
            "probed",
            "indexed",
            posexplode(prefix).alias("place", "shingle"),
        )
        min_matches = F.min(when(col("place") < col("probed"), col("matches"))).alias(
            "matches"
        )
        is_indexed = F.max(col("place") < col("indexed")).alias("indexed")
        return storage.truncate_lineage(
            entries.groupBy("shingle", "cell").agg(min_matches, is_indexed)
        )

    def _cell_pairs(self, index: DataFrame) -> DataFrame:
        """Find cell pairs meeting a probe's minimum prefix overlap, except those within one component (``whole``)."""
        probes = index.filter(col("matches").isNotNull())
        postings = index.filter("indexed").withColumnRenamed("cell", "other")
        join_keys = ["shingle"]
        if "whole" in index.columns:
            postings = postings.withColumn("group", struct("whole"))
            join_keys = ["shingle", "group"]
            spans_components = ~coalesce(col("whole") == col("group.whole"), lit(False))
            probes = probes.join(
                postings.select(join_keys).distinct(), "shingle"
            ).filter(spans_components)
        candidates = probes.join(
            postings.select(*join_keys, "other"), join_keys
        ).groupBy("cell", "other")
        return _canonicalize_cell_pairs(
            candidates.agg((count("*") >= F.min("matches")).alias("enough")).filter(
                "enough"
            )
        )

    def _verify(
        self, cell_pairs: DataFrame, format_links: Callable[..., tuple], schema: str
    ) -> DataFrame:
        """Verify candidate cell pairs. The lower-weight cell is joined first, so it is the one shuffled per pair."""
        threshold = self.threshold
        column_names = session.arrow_schema(schema).names

        def verify_batch(batch: pa.RecordBatch) -> Iterator[dict]:
            results = []
            for is_self_pair, left_members, right_members in zip(
                batch["same"].to_pylist(), batch["lighter"], batch["heavier"]
            ):
                right = Cell(right_members.values)
                left = right if is_self_pair else Cell(left_members.values)
                results.append(
                    format_links(
                        left,
                        right,
                        *prefix_filter.find_similar_pairs(left, right, threshold),
                    )
                )
            yield dict(zip(column_names, map(np.concatenate, zip(*results))))

        is_self_pair = col("cell") == col("other")
        with_left_cell = cell_pairs.join(self.cells, "cell").select(
            col("other").alias("cell"),
            is_self_pair.alias("same"),
            when(~is_self_pair, col("members")).alias("lighter"),
        )
        with_both_cells = with_left_cell.join(self.cells, "cell").select(
            "same", "lighter", col("members").alias("heavier")
        )
        return texts.map_batches(with_both_cells, verify_batch, schema)

    def _forest(self, cell_pairs: DataFrame) -> DataFrame:
        with session.settings(cell_pairs.sparkSession, _SPARK_CONF):
            return storage.truncate_lineage(
                self._verify(cell_pairs, _links_to_forest, _FOREST_SCHEMA)
            )

    def _with_components(self, classes: DataFrame, edges: DataFrame) -> DataFrame:
        class_components = storage.truncate_lineage(
            classes.join(connected_components(edges), "node", "left")
        )
        return self._per_document(class_components).withColumn(
            "component_id", coalesce("component", "class_id")
        )

    def _per_document(self, classes: DataFrame) -> DataFrame:
        """Expand classes to documents in one join of two materialized tables, so Spark can split any skewed class."""
        joined = self.documents.join(classes, "fingerprint", "left")
        return joined.withColumns(
            {"n_shingles": col("size"), "class_id": coalesce("node", "doc_id")}
        )


def self_join(
    documents: DataFrame,
    *,
    words: int = 5,
    threshold: float = 0.8,
    doc_id: str = "doc_id",
    text: str = "text",
) -> JaccardJoin:
    """Prepare a self-join that links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Each shingle is ``words`` words long, and texts are never truncated. A text shorter than a shingle forms a single
    shingle. A null text, or one without words, has no shingles and no links. The threshold is inclusive. Shingles
    are compared by 64-bit hashes.

    Ids are integers, and each class is identified by its minimum id. Rows with a null id are skipped, and duplicate
    rows count once. Different texts with the same id each keep their row, and the shared id merges their components.
    Other columns are ignored, and empty input gives empty results.
    """
    min_similarity = Fraction(threshold).limit_denominator()
    if words < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    spark = documents.sparkSession
    text_col = coalesce(col(text).cast("string"), lit(""))
    rows = documents.select(
        col(doc_id).cast("long").alias("doc_id"), text_col.alias("text")
    ).dropna()
    digest = shingles.text_digest(col("text")).alias("digest")
    n_bytes = octet_length("text").alias("bytes")
    doc_digests = storage.truncate_lineage(
        rows.select("doc_id", digest, n_bytes).distinct()
    )
    total_bytes = doc_digests.agg(zeroifnull(F.sum("bytes"))).first()[0]

    ordered_sets = shingles.build_shingle_sets(
        rows.select("text"), total_bytes, words, min_similarity
    )
    with session.settings(spark, _SPARK_CONF), storage.scratch_table(
        ordered_sets, "shingles"
    ) as shingle_sets:
        doc_fingerprints = storage.truncate_lineage(
            doc_digests.join(
                shingle_sets.select("digest", "fingerprint", "size"), "digest"
            )
        )
        class_aggs = (
            F.min("doc_id").alias("node"),
            F.min("digest").alias("digest"),
            count("*").alias("copies"),
        )
        classes = storage.truncate_lineage(
            doc_fingerprints.filter("size > 0").groupBy("fingerprint").agg(*class_aggs)
        )
        candidates = shingle_sets.filter(size("shared") > 0).join(classes, "digest")
        return JaccardJoin(
            doc_fingerprints,
            classes,
            _build_cells(prefix_filter.with_prefixes(candidates, min_similarity)),
            min_similarity,
        )


def drop_near_duplicates(
    documents: DataFrame, *, doc_id: str = "doc_id", **options
) -> DataFrame:
    """Keep one unchanged row with the minimum id per :func:`self_join` component, plus all rows with a null id."""
    representatives = (
        self_join(documents, doc_id=doc_id, **options)
        .components()
        .filter("doc_id = component_id")
    )
    rows = texts.pack_row(documents, doc_id=doc_id)
    deduplicated = rows.dropDuplicates(["doc_id"]).join(
        representatives.hint("shuffle_hash"), "doc_id", "left_semi"
    )
    return deduplicated.unionByName(rows.filter(col("doc_id").isNull())).select("row.*")


def _build_cells(shingle_sets: DataFrame) -> DataFrame:
    """Pack shingle sets into rows of ``cell, members``. Cell keys sort by weight.

    A set's bucket key (``home``) is the minimum hash among the most frequent shingles of its prefix. All sets in a
    bucket probe that shingle, so they are already candidates for each other. Large buckets are hash-partitioned into
    as many cells as needed.
    """
    bucket_key = element_at(
        "shared",
        array_position("levels", element_at("levels", col("probed"))).cast("int"),
    )
    with storage.scratch_table(
        shingle_sets.select(bucket_key.alias("home"), *prefix_filter.MEMBER_FIELDS),
        "homes",
    ) as bucketed:
        weights = bucketed.groupBy("home").agg(
            F.sum(size("shared") + _SHINGLES_PER_MEMBER).alias("weight")
        )
        salt = pmod(xxhash64("node"), ceil(col("weight") / CELL_SHINGLES)).alias("part")
        cell_key = struct("weight", "home", salt).alias("cell")
        grouped = bucketed.join(storage.truncate_lineage(weights), "home").groupBy(
            cell_key
        )
        return storage.truncate_lineage(
            grouped.agg(
                collect_list(struct(*prefix_filter.MEMBER_FIELDS)).alias("members")
            )
        )


def _canonicalize_cell_pairs(cell_pairs: DataFrame) -> DataFrame:
    min_cell = least("cell", "other")
    max_cell = greatest("cell", "other")
    return cell_pairs.select(min_cell.alias("cell"), max_cell.alias("other")).distinct()


def _links_to_pairs(
    left: Cell, right: Cell, rows: np.ndarray, columns: np.ndarray, *sizes: np.ndarray
) -> tuple:
    endpoints = left.nodes[rows], right.nodes[columns]
    return np.minimum(*endpoints), np.maximum(*endpoints), *sizes


def _links_to_forest(
    left: Cell, right: Cell, rows: np.ndarray, columns: np.ndarray, *sizes: np.ndarray
) -> tuple:
    """Return each linked class once, with the minimum class id in its local component and its linked document count."""
    nodes, node_indices = np.unique(
        np.append(left.nodes, right.nodes), return_inverse=True
    )
    endpoints = node_indices[rows], node_indices[len(left.nodes) + columns]
    link_counts = np.bincount(
        np.append(*endpoints),
        np.append(right.copies[columns], left.copies[rows]),
        len(nodes),
    )
    roots = nodes[local_connected_components(len(nodes), *endpoints)]
    return (
        nodes[link_counts > 0],
        roots[link_counts > 0],
        link_counts[link_counts > 0].astype(np.int64),
    )
