"""Find items that occur in enough unrelated texts, using only built-in DataFrame functions.

Two texts are near-duplicates if their five-word shingle sets have a Jaccard similarity of at least
0.8, using the same tokenization as ``JaccardJoin``. A family is a connected component of the
near-duplicate graph over the texts that contain an item.

Checking for ``n`` families does not require an all-pairs comparison. Texts start in singleton
groups, and the smallest groups (the probes) are compared with all other texts containing the item.
Connected groups are merged until fewer than ``n`` remain or ``n - 1`` probes have no edges. The
choice of probes does not affect the result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    count,
    greatest,
    lit,
    max_by,
    row_number,
    size,
    split,
    struct,
    transform,
    translate,
    xxhash64,
    zip_with,
)

from tabwright.llm.tables import semi_join_ids, materialize

_SHINGLE_WIDTH = 5
_SIMILARITY_THRESHOLD = "0.8BD"
_PROBE_GROWTH = 8
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def filter_by_family_count(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each ``item`` that occurs in at least ``bar`` families.

    ``occurrences`` has distinct ``(item, bar, text_id)`` rows, with one threshold ``bar`` per item.
    ``texts`` has ``(text_id, text)`` rows and may contain duplicates.
    """
    members = materialize(occurrences.withColumn("family", col("text_id")))
    docs = semi_join_ids(texts, "text_id", members.select("text_id")).dropDuplicates(
        ["text_id"]
    )
    sized_docs = materialize(docs.withColumn("size", size(_shingles("text"))))
    members = materialize(
        members.join(sized_docs.select("text_id", "size").hint("merge"), "text_id")
    )

    result = members.select("item").limit(0)
    n_probes = members.agg(F.max("bar")).first()[0]
    while not (groups := _candidate_groups(members)).isEmpty():
        smallest_first = Window.partitionBy("item").orderBy(
            "n_members", "size", "family"
        )
        ranked = groups.withColumn("place", row_number().over(smallest_first))
        probes = materialize(ranked.filter(col("place") <= n_probes))
        edges = _find_near_duplicate_edges(members, probes, sized_docs)

        isolated = probes.join(edges.hint("merge"), ["item", "family"], "left_anti")
        accepted = (
            isolated.groupBy("item", "bar")
            .count()
            .filter("count >= bar - 1")
            .select("item")
        )
        accepted = materialize(
            accepted.union(probes.filter("bar <= 1").select("item")).distinct()
        )
        pending = groups.join(accepted.hint("merge"), "item", "left_anti")
        members = _merge_groups(members, pending, edges)
        result = result.union(accepted)
        n_probes = min(n_probes * _PROBE_GROWTH, 2**31 - 1)
    return result


def _candidate_groups(members: DataFrame) -> DataFrame:
    """Return the groups of items that still have at least ``bar`` groups."""
    aggs = count("*").alias("n_members"), F.min("size").alias("size")
    groups = members.groupBy("item", "bar", "family").agg(*aggs)
    eligible_items = materialize(
        groups.groupBy("item", "bar").count().filter("count >= bar")
    )
    return materialize(groups.join(eligible_items.hint("merge"), "item", "left_semi"))


def _find_near_duplicate_edges(
    members: DataFrame, probes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return ``(item, family, other)`` edges from probes to other groups with a near-duplicate."""
    left = members.join(probes.hint("merge"), ["item", "family"], "left_semi")
    left = materialize(
        left.selectExpr("item", "family", "text_id AS a", "size AS size_a")
    )
    right = members.selectExpr(
        "item", "family AS other", "text_id AS b", "size AS size_b"
    )
    size_filter = (
        f"least(size_a, size_b) >= {_SIMILARITY_THRESHOLD} * greatest(size_a, size_b)"
    )
    candidates = right.join(left.hint("merge"), "item").filter(
        f"family <> other AND {size_filter}"
    )
    candidates = materialize(
        candidates.selectExpr(
            "item", "family", "other", "least(a, b) a", "greatest(a, b) b"
        )
    )

    pairs = materialize(candidates.select("a", "b").distinct())
    candidate_texts = semi_join_ids(
        texts, "text_id", pairs.selectExpr("explode(array(a, b))")
    )
    sets = materialize(
        candidate_texts.select("text_id", _shingles("text").alias("shingles"))
    )
    for side in "ab":
        pairs = pairs.join(sets.toDF(side, f"set_{side}").hint("merge"), side)
    # Express the union size as |A| + |B| - |A & B| so the intersection is computed only once.
    is_similar = f"""(1 + {_SIMILARITY_THRESHOLD}) * size(array_intersect(set_a, set_b))
        >= {_SIMILARITY_THRESHOLD} * (size(set_a) + size(set_b))"""
    matches = materialize(pairs.filter(is_similar).select("a", "b"))
    return materialize(
        candidates.join(matches.hint("merge"), ["a", "b"]).drop("a", "b").distinct()
    )


def _merge_groups(members: DataFrame, groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the members of ``groups`` after one round of label propagation.

    Each group takes the label with the highest size plus degree among itself and its neighbours.
    """
    adjacency = edges.selectExpr(
        "item", "stack(2, family, other, other, family) AS (family, other)"
    )
    adjacency = adjacency.union(groups.selectExpr("item", "family", "family AS other"))
    degrees = adjacency.groupBy("item", "family").count()
    weights = groups.join(degrees.hint("merge"), ["item", "family"])
    weights = materialize(
        weights.selectExpr("item", "family AS other", "n_members + count AS weight")
    )
    best = max_by("other", struct("weight", "other")).alias("best")
    labels = (
        adjacency.join(weights.hint("merge"), ["item", "other"])
        .groupBy("item", "family")
        .agg(best)
    )
    relabelled = members.join(materialize(labels).hint("merge"), ["item", "family"])
    return materialize(relabelled.drop("family").withColumnRenamed("best", "family"))


def _shingles(text: str) -> Column:
    """Return a text's distinct shingle hashes. A text shorter than a shingle yields one hash."""

    def extend_ngrams(hashes: Column, offset: int) -> Column:
        """Hash each n-gram with the one ``offset`` words later to form a longer n-gram."""
        shifted = F.slice(hashes, offset + 1, size(hashes))
        return zip_with(hashes, shifted, lambda left, right: xxhash64(left, right))

    def drop_partial_ngrams(hashes: Column) -> Column:
        return F.slice(hashes, 1, greatest(size(hashes) - _SHINGLE_WIDTH + 1, lit(1)))

    normalized = translate(text, f"{_UPPER}\t\n\v\f\r", _UPPER.lower() + 5 * " ")
    # Wrap the words in a single-element array so each step is evaluated only once.
    ngrams = array(array_remove(split(normalized, " "), ""))
    width = 1
    while offset := min(width, _SHINGLE_WIDTH - width):
        ngrams = transform(ngrams, lambda hashes: extend_ngrams(hashes, offset))
        width = width + offset
    return array_distinct(transform(ngrams, drop_partial_ngrams)[0])
