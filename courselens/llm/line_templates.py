"""Boilerplate line removal using a fixed-depth template tree, as in log parsing.

Based on He et al., "Drain: an online log parsing approach with fixed depth tree", 2017. Each line is assigned
to a leaf by its token count and leading tokens, and tokens that differ between the lines of a leaf
become variable fields. Here each level is a grouping rather than an in-memory node, so the
result does not depend on line order. Only built-in Spark functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselens.llm.runtime import prepare_session, unused_name
from courselens.operators.joins import lookup_join
from courselens.operators.ranking import first_per_key
from courselens.storage.scratch import materialize

WILDCARD = "<*>"

_WHITESPACE = " \t\x0b\f\r"
# Numbers, dates, email addresses and URLs are variable fields at any position.
_VALUE_MARK = r"[\d@]|://"
_VALUE = rf"(?<!\S)\S*?(?:{_VALUE_MARK})\S*"
_PLAIN_TOKEN = rf"(?<!\S)(?!\S*?(?:{_VALUE_MARK}))\S"
_LINE_KEY_COLUMNS = ["doc_id", "text_key", "line_number"]


@dataclass(frozen=True)
class LineTemplateDedup:
    """Drops lines whose template occurs in at least ``min_documents`` documents.

    Lines are tokenized on ASCII whitespace. Tokens that look like values are masked first, unless
    the line has no other tokens. After the ``leading_tokens``, any number of tokens can become wildcards,
    as long as a ``min_constant`` fraction of the line stays constant. A token becomes a wildcard if it is
    at most half as frequent at its position in the leaf as the tokens that must stay constant.

    A template with at least ``prose_tokens`` constant tokens may be the text of a heavily duplicated document
    rather than boilerplate, so it is kept in the document with the lowest id.

    Blank lines are always kept. A null text stays null, and a document with every line removed keeps its
    row with an empty text. Rows with the same ``doc_id`` count as one document. Rows with a null id
    are not counted and pass through unchanged. Empty input gives empty output.
    """

    min_documents: int = 5
    leading_tokens: int = 2
    min_constant: float = 0.6
    prose_tokens: int = 10

    def templates(self, docs_df: DataFrame) -> DataFrame:
        """Return each recurring ``template`` with its document count ``n_documents`` and lowest id ``first_doc_id``."""
        return self._recurring(self._parsed(docs_df), "template")

    def drop_lines(self, docs_df: DataFrame, keep_first: bool = False) -> DataFrame:
        """Return every row with its cleaned ``text``, its original line count ``n_lines``, and ``n_removed``.

        Existing columns with those names are replaced, and all others are preserved. With ``keep_first``,
        every template is kept in the document with the lowest id, regardless of its length.
        """
        is_prose = (
            F.size(F.array_remove(F.split("template", " "), WILDCARD))
            >= self.prose_tokens
        )
        parsed_df = (
            self._parsed(docs_df)
            .withColumn("stays_once", F.lit(keep_first) | is_prose)
            .drop("template")
        )
        removals_df = lookup_join(
            parsed_df, self._recurring(parsed_df, "template_key"), "template_key"
        )
        removals_df = removals_df.filter(
            ~F.col("stays_once") | (F.col("doc_id") != F.col("first_doc_id"))
        )
        doc_id_col, text_key_col, removed_indices_col, lines_col = map(
            unused_name, ("owner", "key", "numbers", "lines")
        )
        removals_df = (
            removals_df.groupBy("doc_id", "text_key")
            .agg(F.collect_set("line_number"))
            .toDF(doc_id_col, text_key_col, removed_indices_col)
        )

        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines_col) - 1), removed_indices_col
        )
        cleaned_text = F.array_join(
            F.transform(retained_indices, lambda index: F.col(lines_col)[index]), "\n"
        )
        return (
            docs_df.join(
                removals_df,
                (F.col("doc_id") == F.col(doc_id_col))
                & (F.xxhash64("text") == F.col(text_key_col)),
                "left",
            )
            .withColumn(lines_col, F.split("text", "\n"))
            .withColumns(
                {
                    "text": F.when(
                        F.isnull(removed_indices_col), F.col("text")
                    ).otherwise(cleaned_text),
                    "n_lines": F.zeroifnull(F.array_size(lines_col)).cast("long"),
                    "n_removed": F.zeroifnull(F.array_size(removed_indices_col)).cast(
                        "long"
                    ),
                }
            )
            .drop(doc_id_col, text_key_col, removed_indices_col, lines_col)
        )

    def _recurring(self, parsed_df: DataFrame, template_col: str) -> DataFrame:
        return (
            parsed_df.groupBy(template_col)
            .agg(
                F.countDistinct("doc_id").alias("n_documents"),
                F.min("doc_id").alias("first_doc_id"),
            )
            .filter(F.col("n_documents") >= self.min_documents)
        )

    def _parsed(self, docs_df: DataFrame) -> DataFrame:
        """Return the candidate boilerplate lines, each with its ``template`` and ``template_key``."""
        prepare_session(docs_df.sparkSession)
        texts_df = docs_df.select(
            "doc_id", F.xxhash64("text").alias("text_key"), "text"
        ).dropna()
        lines_df = materialize(self._in_busy_leaves(texts_df))

        # Parse each distinct token sequence once, using the first document that contains it.
        doc_counts_df = lines_df.groupBy("shape").agg(
            F.countDistinct("doc_id").alias("weight")
        )
        representatives_df = (
            first_per_key(lines_df, ["shape"], _LINE_KEY_COLUMNS)
            .join(doc_counts_df, "shape")
            .groupBy("doc_id", "text_key")
        )
        representatives_df = representatives_df.agg(
            F.collect_list(F.struct("shape", "weight", "line_number")).alias("wanted")
        )
        shapes_df = (
            lookup_join(texts_df, representatives_df, ["doc_id", "text_key"])
            .select(F.split("text", "\n").alias("lines"), "wanted")
            .select("lines", F.inline("wanted"))
            .select(
                "shape", "weight", F.col("lines")[F.col("line_number")].alias("line")
            )
            .select("shape", "weight", _tokenize_line(F.col("line")).alias("tokens"))
        )
        templates_df = self._generalised(
            materialize(shapes_df.dropDuplicates(["shape"]))
        )
        return materialize(
            lookup_join(
                lines_df,
                templates_df.withColumn("template_key", F.xxhash64("template")),
                "shape",
            )
        )

    def _in_busy_leaves(self, texts_df: DataFrame) -> DataFrame:
        """Return lines whose leaf has at least ``min_documents`` lines, with a hash of their tokens as ``shape``."""
        line_index_df = materialize(
            texts_df.select(
                "doc_id",
                "text_key",
                F.posexplode(F.split("text", "\n")).alias("line_number", "line"),
            )
            .filter(F.col("line").rlike(r"\S"))
            .select(*_LINE_KEY_COLUMNS, _tokenize_line(F.col("line")).alias("tokens"))
            .select(
                *_LINE_KEY_COLUMNS,
                F.xxhash64("tokens").alias("shape"),
                self._leaf().alias("leaf"),
            )
        )
        frequent_leaves_df = (
            line_index_df.groupBy("leaf")
            .count()
            .filter(F.col("count") >= self.min_documents)
        )
        return (
            lookup_join(line_index_df, frequent_leaves_df, "leaf", "left_semi")
            .drop("leaf")
            .distinct()
        )

    def _in_busy_branches(self, shapes_df: DataFrame) -> DataFrame:
        """Return shapes that share a leaf and a token segment with enough lines, or that contain a masked value.

        A line with at most k variable fields is split into k + 1 segments, so one segment is identical in all
        lines of its template. Masked values do not count towards k, and may leave no such segment.
        """
        n_segments = self._most_fields(F.size("tokens")) + 1
        n_remaining_tokens = F.greatest(
            F.size("tokens") - self.leading_tokens, F.lit(0)
        ).cast("long")

        def hash_segment(index: Column) -> Column:
            start, end = (
                (n_remaining_tokens * boundary / n_segments).cast("int")
                for boundary in (index, index + 1)
            )
            return F.xxhash64(
                "leaf",
                index,
                F.slice("tokens", self.leading_tokens + start + 1, end - start),
            )

        branch_keys = F.transform(F.sequence(F.lit(0), n_segments - 1), hash_segment)
        branches_df = shapes_df.select(
            "shape", "weight", F.explode(branch_keys).alias("branch")
        )
        frequent_branches_df = (
            branches_df.groupBy("branch")
            .agg(F.sum("weight").alias("count"))
            .filter(F.col("count") >= self.min_documents)
        )
        masked_df = shapes_df.filter(F.array_contains("tokens", WILDCARD)).select(
            "shape"
        )
        candidates_df = (
            lookup_join(branches_df, frequent_branches_df, "branch", "left_semi")
            .select("shape")
            .union(masked_df)
            .distinct()
        )
        return shapes_df.join(candidates_df, "shape", "left_semi")

    def _generalised(self, shapes_df: DataFrame) -> DataFrame:
        """Derive the ``template`` of each candidate ``shape``. Token support is counted over the whole leaf."""
        shapes_df = shapes_df.withColumn("leaf", self._leaf())
        candidates_df = materialize(self._in_busy_branches(shapes_df))
        same_leaf_df = lookup_join(
            shapes_df, candidates_df.select("leaf").distinct(), "leaf", "left_semi"
        )
        supports_df = (
            lookup_join(
                _explode_token_slots(candidates_df),
                _explode_token_slots(same_leaf_df)
                .groupBy("slot")
                .agg(F.sum("weight").alias("support")),
                "slot",
            )
            .groupBy("shape")
            .agg(
                F.sort_array(F.collect_list(F.struct("place", "support")))[
                    "support"
                ].alias("supports")
            )
        )
        max_fields = self._most_fields(F.size("supports"))
        template_tokens = F.zip_with(
            "tokens",
            "supports",
            lambda token, support: F.when(
                2 * support > F.col("constant"), token
            ).otherwise(WILDCARD),
        )
        supports_df = supports_df.withColumn(
            "constant", F.sort_array("supports")[max_fields]
        )
        return candidates_df.join(supports_df, "shape").select(
            "shape", F.array_join(template_tokens, " ").alias("template")
        )

    def _most_fields(self, n_tokens: Column) -> Column:
        return n_tokens - F.greatest(F.ceil(n_tokens * self.min_constant), F.lit(1))

    def _leaf(self) -> Column:
        return F.xxhash64(F.size("tokens"), F.slice("tokens", 1, self.leading_tokens))


def _explode_token_slots(shapes_df: DataFrame) -> DataFrame:
    tokens_df = shapes_df.select(
        "shape", "weight", "leaf", F.posexplode("tokens").alias("place", "token")
    )
    return tokens_df.select(
        "shape", "weight", "place", F.xxhash64("leaf", "place", "token").alias("slot")
    )


def _tokenize_line(line: Column) -> Column:
    is_maskable = line.rlike(_VALUE_MARK) & line.rlike(_PLAIN_TOKEN)
    masked_line = F.when(
        is_maskable, F.regexp_replace(line, _VALUE, WILDCARD)
    ).otherwise(line)
    return F.split(F.btrim(masked_line, F.lit(_WHITESPACE)), r"\s+")
