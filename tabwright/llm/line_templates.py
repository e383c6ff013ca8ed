"""Drop boilerplate lines whose template recurs across documents, using only DataFrame functions.

Lines are parsed as in Drain (He et al., 2017), but with joins rather than sequentially:

1. Tokens containing a digit, an ``@`` or a URL are masked as variables up front.
2. A fixed-depth tree routes each line to a leaf by its token count and leading tokens.
3. Within a leaf, a line is assigned the template of a more frequent line if enough tokens match by
   position. Positions where a template's lines differ become variables.

Exact duplicates count as one document. Near-duplicates share lines that are not boilerplate, so
each family of near-duplicates also counts as one (see ``families``). A template found in enough
families is removed from every text. Deduplicating the documents is left to near-duplicate removal.

Lines are split on line feeds, and blank lines are never dropped. Null and empty texts are unchanged.
Identical texts get the same result regardless of their ids, including null and duplicate ids.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_join,
    array_prepend,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    lit,
    max_by,
    posexplode,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tabwright.functions import sql
from tabwright.llm.families import filter_by_family_count
from tabwright.llm.tables import (
    semi_join_ids,
    select_id_and_text,
    materialize,
    join_aggregates,
)

WILDCARD = "<*>"

_LINE_KEY = ["leaf", "shape"]


@dataclass(frozen=True)
class LineTemplateMiner:
    """Finds line templates that occur in at least ``min_documents`` unrelated texts.

    The first ``depth`` tokens select a leaf. Two lines share a template if the fraction of matching
    tokens is at least ``similarity`` and at least ``min_tokens`` match. Lines with fewer than
    ``min_tokens`` tokens totalling under ``min_characters`` characters can repeat by chance, so they
    must also occur in ``short_line_documents`` texts. No threshold depends on the corpus size.
    """

    min_documents: int = 3
    depth: int = 2
    similarity: float = 0.6
    min_tokens: int = 4
    min_characters: int = 20
    short_line_documents: int = 10
    key: str = "doc_id"
    text: str = "text"

    def drop_recurring(self, docs: DataFrame, length: str | None = None) -> DataFrame:
        """Remove boilerplate lines, keeping all columns. Drop rows that contain only boilerplate.

        If the column named by ``length`` exists, it is recomputed for rows whose text changed.
        """
        boilerplate = self._recurring(docs).groupBy("doc_id", "text_id")
        removals = materialize(
            boilerplate.agg(expr("sort_array(collect_set(line_no)) line_numbers"))
        )

        key, text = (col(f"docs.{sql.quote(name)}") for name in (self.key, self.text))
        join_condition = key.eqNullSafe(col("cut.doc_id")) & (
            xxhash64(text) == col("cut.text_id")
        )
        # Force a sort-merge join: removals grow with the corpus and compress so well that Spark
        # underestimates their size.
        joined = docs.alias("docs").join(
            removals.hint("merge").alias("cut"), join_condition, "left"
        )

        line_numbers = col("cut.line_numbers")
        cleaned = when(line_numbers.isNull(), text).otherwise(
            _remove_lines(text, line_numbers)
        )
        # Wrap the cleaned text in a generator so it is evaluated once rather than per reference.
        rows = joined.select(
            struct("docs.*").alias("doc"),
            line_numbers.isNull().alias("is_whole"),
            explode(array(cleaned)).alias("cleaned"),
        )
        is_unchanged = col("is_whole")
        cleaned = col("cleaned")
        filtered = rows.filter(is_unchanged | cleaned.rlike(r"\S"))
        columns = {name: col("doc")[name] for name in docs.columns}
        columns[self.text] = cleaned
        if length in columns:
            columns[length] = when(is_unchanged, columns[length]).otherwise(
                F.length(cleaned)
            )
        return filtered.select(*(value.alias(name) for name, value in columns.items()))

    def templates(self, docs: DataFrame) -> DataFrame:
        """Return ``(template, n_documents)`` per recurring template, with ``<*>`` for variables."""
        recurring = self._recurring(docs)
        shapes = recurring.select(*_LINE_KEY, "template", "n_texts").distinct()
        lines = self._parsed(docs).select(*_LINE_KEY, "tokens").join(shapes, _LINE_KEY)
        tokens = lines.select("leaf", "template", "n_texts", posexplode("tokens"))
        token_or_wildcard = expr(
            f"IF(min(col) = max(col), min(col), '{WILDCARD}') AS token"
        )
        positions = tokens.groupBy("leaf", "template", "n_texts", "pos").agg(
            token_or_wildcard
        )
        ordered_tokens = sort_array(collect_list(struct("pos", "token")))["token"]
        template_tokens = positions.groupBy("leaf", "template", "n_texts").agg(
            ordered_tokens.alias("tokens")
        )
        return template_tokens.selectExpr(
            "array_join(tokens, ' ') AS template", "n_texts AS n_documents"
        )

    def _texts(self, docs: DataFrame) -> DataFrame:
        return select_id_and_text(docs, self.key, self.text).withColumn(
            "text_id", xxhash64("text")
        )

    def _parsed(self, docs: DataFrame, line_ids: DataFrame | None = None) -> DataFrame:
        """Return one row per line with its tokens, leaf and ``shape`` (the hash of its tokens).

        If ``line_ids`` is given, keep only those line hashes, deduplicated to one row each.
        """
        numbered_lines = posexplode(split("text", "\n")).alias("line_no", "line")
        lines = self._texts(docs).select("doc_id", "text_id", numbered_lines)
        lines = lines.withColumn("line_id", xxhash64("line"))
        if line_ids is not None:
            lines = semi_join_ids(lines, "line_id", line_ids).dropDuplicates(
                ["line_id"]
            )
        tokenized = lines.withColumn("tokens", _tokenize_and_mask(col("line")))
        leaf = xxhash64(size("tokens"), F.slice("tokens", 1, self.depth))
        derived_columns = {
            "n_tokens": size("tokens"),
            "leaf": leaf,
            "shape": xxhash64("tokens"),
        }
        return tokenized.withColumns(derived_columns).drop("line")

    def _lines(self, docs: DataFrame) -> DataFrame:
        """Return the non-blank lines, materialized with hashes instead of tokens."""
        lines = self._parsed(docs).withColumn("bar", self._bar())
        return materialize(lines.drop("tokens")).filter("n_tokens > 0")

    def _recurring(self, docs: DataFrame) -> DataFrame:
        """Return lines with a recurring template, along with the number of texts containing it."""
        lines = self._lines(docs)
        frequent_leaves = (
            lines.groupBy("leaf").count().filter(col("count") >= self.min_documents)
        )
        candidates = materialize(
            join_aggregates(lines, frequent_leaves, "leaf", "left_semi")
        )

        template_map = self._models(self._shapes(candidates, docs))
        assigned = join_aggregates(
            candidates.drop("line_id"), template_map, _LINE_KEY, "left"
        )
        assigned = assigned.withColumn("template", coalesce("template", "shape"))
        assigned = materialize(
            assigned.withColumn("item", xxhash64("leaf", "template"))
        )
        support = assigned.groupBy("item", "bar").agg(
            count_distinct("text_id").alias("n_texts")
        )
        frequent_lines = materialize(
            join_aggregates(assigned, support.filter("n_texts >= bar"), ["item", "bar"])
        )

        occurrences = frequent_lines.select("item", "bar", "text_id").distinct()
        recurring_templates = filter_by_family_count(
            occurrences, self._texts(docs).drop("doc_id")
        )
        return join_aggregates(frequent_lines, recurring_templates, "item", "left_semi")

    def _bar(self) -> Column:
        """Return the minimum number of unrelated texts for a line to count as boilerplate."""
        is_short = (col("n_tokens") < self.min_tokens) & (
            F.length(array_join("tokens", "")) < self.min_characters
        )
        # A label with a masked value is a form field, not a phrase that repeats by chance.
        is_short &= ~array_contains("tokens", WILDCARD)
        short_line_threshold = max(self.min_documents, self.short_line_documents)
        return when(is_short, short_line_threshold).otherwise(self.min_documents)

    def _shapes(self, lines: DataFrame, docs: DataFrame) -> DataFrame:
        """Return shapes that share a leaf with another shape, with counts and per-token hashes."""
        long_lines = lines.filter(col("n_tokens") >= self.min_tokens).groupBy(
            *_LINE_KEY
        )
        counts = materialize(
            long_lines.agg(expr("count(*) AS count"), F.min("line_id").alias("line_id"))
        )
        multi_shape_leaves = counts.groupBy("leaf").count().filter("count > 1")
        counts = materialize(
            join_aggregates(counts, multi_shape_leaves, "leaf", "left_semi")
        )

        hashes = transform("tokens", lambda token, pos: xxhash64("leaf", pos, token))
        min_matches = expr(
            f"int(greatest({self.min_tokens}, ceil({self.similarity} * n_tokens)))"
        )
        parsed = self._parsed(docs, counts.select("line_id"))
        parsed = parsed.select(
            *_LINE_KEY, hashes.alias("hashes"), min_matches.alias("needed")
        )
        return materialize(parsed.join(counts.drop("line_id").hint("merge"), _LINE_KEY))

    def _models(self, shapes: DataFrame) -> DataFrame:
        """Map each shape that is similar to a more frequent one to that shape's ``template``.

        The first pass tries only the most frequent shape for each token, which resolves large
        templates in a few comparisons per shape. Unmatched shapes then try all their candidates.
        """
        blocking_keys = _rarest_tokens(shapes)
        top_shapes = blocking_keys.groupBy("value").agg(F.max("rank").alias("model"))
        first_pass = materialize(
            _match_templates(
                join_aggregates(blocking_keys, top_shapes, "value"), shapes
            )
        )
        unmatched = blocking_keys.join(first_pass.hint("merge"), _LINE_KEY, "left_anti")
        candidates = join_aggregates(
            blocking_keys.selectExpr("value", "rank AS model"), unmatched, "value"
        )
        return _resolve_template_roots(
            materialize(first_pass.union(_match_templates(candidates, shapes)))
        )


def _resolve_template_roots(template_map: DataFrame) -> DataFrame:
    """Follow chains of template assignments until every shape maps to its root template."""
    while True:
        parents = template_map.selectExpr(
            "leaf", "shape AS template", "template AS next"
        )
        joined = materialize(
            template_map.join(parents.hint("merge"), ["leaf", "template"], "left")
        )
        if joined.filter("next IS NOT NULL").isEmpty():
            return template_map
        template_map = joined.selectExpr(*_LINE_KEY, "nvl(next, template) AS template")


def _rarest_tokens(shapes: DataFrame) -> DataFrame:
    """Prefix-filter each shape's shared tokens by dropping the ``needed - 1`` most common.

    Two shapes with ``needed`` matching tokens both keep the rarest of them, so no pair is missed.
    """
    rank = struct("count", "shape").alias("rank")
    tokens = shapes.select(
        *_LINE_KEY, "count", "needed", explode("hashes").alias("value")
    )
    shared_tokens = tokens.groupBy("value").agg(count("*").alias("n")).filter("n > 1")
    rarest_first = sort_array(collect_list(struct("n", "value")))["value"].alias("own")
    by_shape = join_aggregates(tokens, shared_tokens, "value").groupBy(
        *_LINE_KEY, "count", "needed"
    )
    prefix_tokens = expr(
        "explode(slice(own, 1, greatest(size(own) - needed + 1, 0))) AS value"
    )
    return materialize(
        by_shape.agg(rarest_first).select(*_LINE_KEY, rank, prefix_tokens)
    )


def _match_templates(candidates: DataFrame, shapes: DataFrame) -> DataFrame:
    """Match each shape to the most frequent higher-ranked ``model`` with enough matching tokens."""
    higher_ranked = candidates.filter("model > rank").selectExpr(
        *_LINE_KEY, "model.shape AS template"
    )
    templates = shapes.select(*_LINE_KEY, "hashes", "count").toDF(
        "leaf", "template", "theirs", "uses"
    )
    pairs = higher_ranked.distinct().join(shapes.hint("merge"), _LINE_KEY)
    pairs = pairs.join(templates.hint("merge"), ["leaf", "template"])
    is_similar = (
        "size(array_remove(zip_with(hashes, theirs, (a, b) -> a = b), false)) >= needed"
    )
    best_template = max_by("template", struct("uses", "template")).alias("template")
    return pairs.filter(is_similar).groupBy(*_LINE_KEY).agg(best_template)


def _tokenize_and_mask(line: Column) -> Column:
    """Tokenize a line, masking its variables unless that would leave too little text."""
    masked = regexp_replace(line, r"(?<!\S)(?=\S*?(?:[0-9@]|://))\S+", WILDCARD)
    has_enough_text = masked.rlike(r"\p{L}") & (5 * F.length(masked) >= F.length(line))
    normalized = (
        when(line.rlike(r"\A[^0-9@:]*+\z"), line)
        .when(has_enough_text, masked)
        .otherwise(line)
    )
    for whitespace in "\t\r":
        normalized = replace(normalized, lit(whitespace), lit(" "))
    return array_remove(split(normalized, " "), "")


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at ``line_numbers``, which must be sorted, from a text."""

    def remaining_slices(lines: Column) -> Column:
        starts = array_prepend(line_numbers, -1)
        ends = array_append(line_numbers, size(lines))
        return zip_with(starts, ends, lambda a, b: F.slice(lines, a + 2, b - a - 1))

    # Transform a single-element array so the text is split only once.
    return array_join(
        flatten(transform(array(split(text, "\n")), remaining_slices)[0]), "\n"
    )
