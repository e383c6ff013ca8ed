"""Exact Jaccard similarity join on documents' word shingles, using parity sketches.

1. *Prefilter.* Count sketch blocks across the corpus. A document with more unique blocks than the
   threshold allows cannot have a match. This eliminates most documents.
2. *Deduplicate.* Group the remaining documents with identical sets into equivalence classes, each
   represented by its smallest id.
3. *Pigeonhole join.* Join the distinct sets on their rarest blocks within a size band. Sets that
   share a block are assigned to the neighbourhood of the most typical among them, the hub.
4. *Filter and verify.* Within a neighbourhood, the Hamming distance between folded sketches prunes
   nearly all non-matching pairs. The remaining candidates are verified against their full sets.

Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer words than a
shingle has one shingle; a null or blank text has none and never matches. Shingles are compared by
64-bit hash. Rows with a null id never match. Rows that share an id are treated as one document,
which has the matches of all its texts. An empty table produces empty results.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    floor,
    lit,
    log2,
    max_by,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
)

from tabwright.functions.frames import column
from tabwright.llm import sketches
from tabwright.llm.batches import limit_arrow_batch_size, make_text_udf, slice_by_bytes
from tabwright.llm.components import connected_components
from tabwright.llm.sketches import JaccardThreshold
from tabwright.llm.tables import (
    hash_bucket,
    semi_join_ids,
    select_id_and_text,
    materialize,
    join_aggregates,
    anti_join_ids,
)

# Blocks per allowed difference. Any value >= 1 is exact; finer blocks are better at separating
# documents that only share some passages.
_SCREEN_BLOCKS = 1.2
_JOIN_BLOCKS = 2.0

_INITIAL_MAX_PARTNERS = 4
_SHINGLES_PER_SLOT = 4096

_SKETCH_SCHEMA = "id long, band long, allowed long, keys array<long>"


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose ``width``-word shingle sets meet the ``similarity`` threshold.

    A task compares two slices of a neighbourhood at a time. A slice has ``slice_size`` slots, and
    a very large set occupies several. ``slice_size`` bounds task memory and never affects results.
    """

    width: int = 5
    similarity: float = 0.8
    key: str = "doc_id"
    text: str = "text"
    slice_size: int = 1024

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "the width must be at least 1, and the similarity above 0 and up to 1"
            )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of equivalence classes, and the members of the classes.

        Pairs are ``(doc_a, doc_b, n_shared, n_union)`` between representatives, smaller id first.
        Members are ``(doc_id, class_id)``, excluding the representatives. The pair count is
        quadratic in the number of near-duplicates; ``duplicates`` avoids enumerating all pairs.
        """
        exact_dups, sets = self._classes(docs)
        labels = sets.select("id", "size", col("doc_id").alias("component"))
        neighbours = materialize(self._neighbourhoods(sets).join(labels, "id"))
        return (
            self._verified(self._close_pairs(neighbours, sets, None), sets),
            exact_dups,
        )

    def duplicates(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, component_id)`` for all but the smallest id in each component.

        Only edges that could merge two components are searched for. Each set is first compared with
        its best hub, which resolves a large near-duplicate cluster in one comparison per member.
        Sets are then compared with their nearest candidates in other components, raising the
        candidate limit each round until all have been checked.
        """
        exact_dups, sets = self._classes(docs)
        neighbourhoods = self._neighbourhoods(sets)
        best_hub = max_by("hub", struct("typicality", "hub")).alias("b")
        hub_pairs = (
            neighbourhoods.filter("id <> hub")
            .groupBy(col("id").alias("a"))
            .agg(best_hub)
        )
        roots = connected_components(
            self._verified(hub_pairs, sets).select("doc_a", "doc_b")
        )

        top_k, has_more = _INITIAL_MAX_PARTNERS, True
        while has_more:
            labels = sets.join(roots, col("doc_id") == col("node"), "left")
            labels = labels.select(
                "id", "size", coalesce("root", "doc_id").alias("component")
            )
            candidates = self._close_pairs(
                materialize(neighbourhoods.join(labels, "id")), sets, top_k
            )
            has_more = candidates.agg(bool_or("has_more")).first()[0]
            if has_more is not None:
                edges = self._verified(candidates, sets).select("doc_a", "doc_b")
                roots = connected_components(roots.union(edges))
                top_k = top_k**2

        joined = exact_dups.join(roots, col("class_id") == col("node"), "left")
        dup_edges = materialize(
            joined.select("doc_id", coalesce("root", "class_id").alias("root"))
        )
        return connected_components(roots.union(dup_edges)).toDF(
            "doc_id", "component_id"
        )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id)`` per row.

        ``component_id`` is the smallest id in the document's connected component.
        """
        width = self.width

        def count_shingles(texts: pa.Array) -> pa.Array:
            return pa.array(map(len, sketches.shingle_sets(texts, width)), pa.int64())

        n_shingles = make_text_udf(count_shingles, "long")("text").alias("n_shingles")
        shingle_counts = self._texts(docs).select("doc_id", n_shingles)
        joined = shingle_counts.join(self.duplicates(docs), "doc_id", "left")
        return joined.withColumn("component_id", coalesce("component_id", "doc_id"))

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the full row with the smallest id per component, breaking ties by greatest text."""
        deduped = anti_join_ids(docs, self.key, self.duplicates(docs).select("doc_id"))
        key = column(self.key).alias("id")
        counts = deduped.groupBy(key).count()
        duplicate_ids = materialize(
            counts.filter("count > 1 AND id IS NOT NULL").select("id")
        )
        if duplicate_ids.isEmpty():
            return deduped
        max_row = max_by(struct("*"), coalesce(column(self.text), lit(""))).alias("row")
        one_per_id = (
            semi_join_ids(deduped, self.key, duplicate_ids).groupBy(key).agg(max_row)
        )
        return anti_join_ids(deduped, self.key, duplicate_ids).union(
            one_per_id.select("row.*")
        )

    def _texts(self, docs: DataFrame) -> DataFrame:
        texts = select_id_and_text(docs, self.key, self.text)
        return texts.withColumn("doc_id", col("doc_id").cast("long"))

    def _classes(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the exact set duplicates with their class ids, and the distinct candidate sets."""
        width = self.width

        def pack_shingle_sets(texts: pa.Array) -> pa.Array:
            sets = sketches.shingle_sets(texts, width)
            return pa.array([shingles.tobytes() for shingles in sets], pa.binary())

        texts = self._texts(docs).filter("doc_id IS NOT NULL")
        texts = texts.withColumn("id", xxhash64("doc_id", "text"))
        candidates = semi_join_ids(texts, "id", self._screen(texts))
        shingled = candidates.withColumn(
            "shingles", make_text_udf(pack_shingle_sets, "binary")("text")
        )
        key_exprs = "xxhash64(shingles) AS id", "int(length(shingles) DIV 8) AS size"
        shingled = materialize(shingled.selectExpr("doc_id", *key_exprs, "shingles"))

        aggs = F.min("doc_id").alias("doc_id"), first("shingles").alias("shingles")
        sets = materialize(shingled.groupBy("id", "size").agg(*aggs))
        classes = sets.select("id", "size", col("doc_id").alias("class_id"))
        members = shingled.drop("shingles").join(classes, ["id", "size"])
        return (
            members.filter("doc_id <> class_id")
            .select("doc_id", "class_id")
            .distinct(),
            sets,
        )

    def _screen(self, texts: DataFrame) -> DataFrame:
        """Return the ids of texts that share enough blocks in some band to be match candidates.

        Each block has weight 1, and a sentinel row per text and band has the negated allowed
        difference as its weight. Excluding shared blocks, a candidate's weights sum to at most 0.
        """
        width = self.width
        threshold = JaccardThreshold.at(self.similarity)

        def sketch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in (
                batch[chunk]
                for batch in batches
                for chunk in slice_by_bytes(batch["text"])
            ):
                sets = sketches.shingle_sets(rows["text"], width)
                yield _build_sketch_rows(
                    rows["id"].to_pylist(), sets, threshold, _SCREEN_BLOCKS
                )

        limit_arrow_batch_size(texts.sparkSession)
        sketch_df = texts.select("id", "text").mapInArrow(sketch_texts, _SKETCH_SCHEMA)
        keys = posexplode(array_prepend("keys", xxhash64("id", "band"))).alias(
            "place", "key"
        )
        blocks = sketch_df.select("id", "band", "allowed", keys)
        weight = F.sum(expr("IF(place = 0, -allowed, 1)")).alias("weight")
        source_aggs = F.min("id").alias("id"), F.min("band").alias("band")
        totals = blocks.groupBy("key").agg(weight, *source_aggs)
        excess = (
            totals.filter("weight <= 1")
            .groupBy("id", "band")
            .agg(F.sum("weight").alias("excess"))
        )
        return materialize(excess.filter("excess <= 0").select("id"))

    def _neighbourhoods(self, sets: DataFrame) -> DataFrame:
        """Return ``(hub, id, typicality of the hub)``. Any two matching sets share a neighbourhood.

        Uses prefix filtering: with blocks sorted rarest first, the first block two matching sets
        share is preceded by no more blocks than they may differ in, so only that prefix is joined.
        """
        threshold = JaccardThreshold.at(self.similarity)

        def sketch_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in (
                batch[chunk]
                for batch in batches
                for chunk in slice_by_bytes(batch["shingles"])
            ):
                sets = _unpack_shingle_sets(rows["shingles"])
                yield _build_sketch_rows(
                    rows["id"].to_pylist(), sets, threshold, _JOIN_BLOCKS
                )

        sketch_df = materialize(
            sets.select("id", "shingles").mapInArrow(sketch_sets, _SKETCH_SCHEMA)
        )
        blocks = sketch_df.selectExpr(
            "id", "band", "size(keys) - allowed AS needed", "explode(keys) key"
        )
        shared = join_aggregates(
            blocks, blocks.groupBy("key").count().filter("count > 1"), "key"
        )
        window = Window.partitionBy("id", "band").orderBy(desc("count"), "key")
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        typicality = F.sum(floor(log2("count"))).over(full_window) / F.pow(2, "band")
        ranked = shared.withColumns(
            {"rank": row_number().over(window), "typicality": typicality}
        )
        prefix = materialize(
            ranked.filter("rank >= needed").select("key", "id", "typicality")
        )

        best_hub = F.max(struct("typicality", col("id").alias("hub"))).alias("best")
        hubs = (
            prefix.groupBy("key").agg(best_hub, count("*").alias("n")).filter("n > 1")
        )
        joined = join_aggregates(
            prefix.select("key", "id"), hubs.select("key", "best.*"), "key"
        )
        return materialize(
            joined.groupBy("hub", "id").agg(F.max("typicality").alias("typicality"))
        )

    def _close_pairs(
        self, members: DataFrame, sets: DataFrame, top_k: int | None
    ) -> DataFrame:
        """Return neighbours ``(a, b)`` in different components that pass the sketch filter.

        Each set emits its ``top_k`` nearest candidates per tile; ``has_more`` flags truncation.
        """
        threshold = JaccardThreshold.at(self.similarity)

        def fold_sketches(packed: pa.Array) -> pa.Array:
            return pa.array(
                map(sketches.folded_sketch, _unpack_shingle_sets(packed)), pa.binary()
            )

        def compare_tile(tile: pa.Table) -> pa.Table:
            return sketches.find_candidate_pairs(tile, threshold, top_k)

        sketch_df = sets.select(
            "id", make_text_udf(fold_sketches, "binary")("shingles").alias("sketch")
        )
        sliced = _assign_slices(members, self.slice_size).join(sketch_df, "id")
        other_slice = explode(
            expr("sequence(0, IF(slice < n_loose, n_slices, n_loose) - 1)")
        )
        tiled = sliced.withColumn("other", other_slice).selectExpr(
            *("hub", "id", "size", "component", "sketch"),
            *("least(slice, other) AS low", "greatest(slice, other) AS high"),
            "IF(slice = other, id, slice) AS side",
        )
        pairs = tiled.groupBy("hub", "low", "high").applyInArrow(
            compare_tile, sketches.CANDIDATE_PAIRS_SCHEMA
        )
        return materialize(
            pairs.groupBy("a", "b").agg(bool_or("has_more").alias("has_more"))
        )

    def _verified(self, candidates: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the Jaccard threshold, as representative doc ids."""
        threshold = JaccardThreshold.at(self.similarity)

        @arrow_udf("long")
        def count_shared(left: pa.Array, right: pa.Array) -> pa.Array:
            set_pairs = zip(_unpack_shingle_sets(left), _unpack_shingle_sets(right))
            return pa.array(
                [len(np.intersect1d(a, b, True)) for a, b in set_pairs], pa.int64()
            )

        for side in "ab":
            aliases = (side, f"doc_{side}", f"size_{side}", f"shingles_{side}")
            side_sets = sets.select("id", "doc_id", "size", "shingles").toDF(*aliases)
            candidates = candidates.join(side_sets, side)
        overlaps = candidates.withColumn(
            "n_shared", count_shared("shingles_a", "shingles_b")
        )
        pairs = overlaps.selectExpr(
            *("least(doc_a, doc_b) AS doc_a", "greatest(doc_a, doc_b) AS doc_b"),
            *("n_shared", "size_a + size_b - n_shared AS n_union"),
        )
        return materialize(
            pairs.filter(f"n_shared * {threshold.of} >= n_union * {threshold.shared}")
        )


def _unpack_shingle_sets(packed: pa.Array) -> Iterator[np.ndarray]:
    return (np.frombuffer(value.as_buffer(), np.uint64) for value in packed)


def _build_sketch_rows(
    ids: list[int],
    sets: Iterable[np.ndarray],
    threshold: JaccardThreshold,
    blocks_per_diff: float,
) -> pa.RecordBatch:
    """Build one row of block keys per non-empty shingle set and size band."""
    rows = []
    for set_id, shingles in zip(ids, sets):
        for band, max_diff in threshold.bands(len(shingles)) if len(shingles) else ():
            keys = sketches.block_keys(
                shingles, band, threshold.n_blocks(band, blocks_per_diff)
            )
            rows.append((set_id, band, max_diff, keys))
    int_fields = [(name, pa.int64()) for name in ("id", "band", "allowed")]
    arrow_type = pa.struct([*int_fields, ("keys", pa.list_(pa.int64()))])
    return pa.RecordBatch.from_struct_array(pa.array(rows, arrow_type))


def _assign_slices(members: DataFrame, slice_size: int) -> DataFrame:
    """Hash-partition the members of each multi-component neighbourhood into slices.

    The first ``n_loose`` slices mix components. If a neighbourhood exceeds one slice, its largest
    component gets dedicated slices, which need not be compared with each other.
    """
    n_slots = F.sum(ceil(col("size") / _SHINGLES_PER_SLOT)).alias("places")
    totals = (
        members.groupBy("hub", "component")
        .agg(n_slots)
        .groupBy("hub")
        .agg(
            F.sum("places").alias("total"),
            F.max(struct("places", "component")).alias("main"),
        )
        .filter("main.places < total")
        .withColumn("apart", expr(f"IF(total > {slice_size}, main.places, 0)"))
    )
    slice_counts = totals.selectExpr(
        "hub",
        "IF(apart > 0, main.component, NULL) AS main",
        f"int(ceil((total - apart) / {slice_size})) AS n_loose",
        f"int(ceil(apart / {slice_size})) AS n_main",
    )
    n_mixed = col("n_loose")
    n_main = col("n_main")
    main_slice = when(
        col("component") == col("main"), n_mixed + hash_bucket(n_main, "id")
    )
    return join_aggregates(members, slice_counts, "hub").withColumns(
        {
            "slice": main_slice.otherwise(hash_bucket(n_mixed, "id")),
            "n_slices": n_mixed + n_main,
        }
    )
