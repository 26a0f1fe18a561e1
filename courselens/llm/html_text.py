"""Extract main text from web pages by two-pass block classification (Pomikálek, "Removing boilerplate", 2011).

Every visible block goes through both passes. The first classifies a block by link density, length and
stop-word density, then adjusts the label using the markup: blocks are promoted inside the article, demoted
outside it, and labeled bad inside explicit boilerplate. The labels are used to locate the article element,
whether or not the page declares one. In the second pass, blocks that are still undecided inherit a label
from the nearest decided blocks on either side.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum
from itertools import accumulate, groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselens.llm import arrays
from courselens.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    HEADER,
    HEADING_TAGS,
    MAIN,
    STORY,
    Block,
    Region,
    extract_blocks,
)
from courselens.llm.runtime import prepare_session, with_arrow_columns

# The most common function words in English, French, German, Spanish and Portuguese, one language per line.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from has have he in is it not of on or she that the they this to was we with you
    au avec ce dans de des du elle en est et il la le les ne ou par pas pour que qui se son sur un une
    auch auf das dem den der die ein eine er es für im ist mit nicht sich sie und von zu
    al como con del el las lo los no para pero por su una y
    ao com da do dos e em mas na não o os um uma
    """.split())

Label = Enum("Label", "GOOD BAD NEAR_GOOD SHORT")

_DECIDED = (Label.GOOD, Label.BAD)


@dataclass(frozen=True)
class BlockRules:
    """First-pass classification thresholds. Lengths are in characters; densities are fractions from 0 to 1."""

    max_link_density: float = 0.5
    short_length: int = 70
    long_length: int = 200
    low_stop_words: float = 0.08
    high_stop_words: float = 0.16
    stop_words: frozenset[str] = STOP_WORDS

    def extract(self, pages_df: DataFrame) -> DataFrame:
        """Add the main ``text`` extracted from each row's full ``html``, and its length as ``n_chars``.

        Character references are decoded, whitespace within a block is collapsed, and blocks are separated
        by a blank line. Pages that are null, empty or have no main text produce an empty string.
        Existing ``text`` and ``n_chars`` columns are overwritten. All other columns and all rows, including
        duplicates, are preserved. Empty input returns an empty DataFrame.
        """
        prepare_session(pages_df.sparkSession)
        extracted_df = with_arrow_columns(pages_df, self._texts, "text string", "html")
        return extracted_df.withColumn("n_chars", F.length("text").cast("long"))

    def main_text(self, page: str) -> str:
        """Extract the main text from a single HTML page."""
        blocks, labels = self.first_pass(*extract_blocks(page))
        labels = inherit_labels(blocks, labels)
        return "\n\n".join(
            block.text for block, label in zip(blocks, labels) if label is Label.GOOD
        )

    def first_pass(
        self, blocks: list[Block], regions: list[Region]
    ) -> tuple[list[Block], list[Label]]:
        """Return the blocks with ``in_article`` set, along with their first-pass labels."""
        labels = list(map(self.classify, blocks))
        prose_indices = [
            index
            for index, block in enumerate(blocks)
            if block.role != FURNITURE and self._is_prose(block)
        ]
        rejected_chars = sum(
            len(blocks[index].text)
            for index in prose_indices
            if labels[index] is Label.BAD
        )
        if 2 * rejected_chars > sum(len(blocks[index].text) for index in prose_indices):
            # Most of the page is in a language that the stop-word list does not cover.
            labels = [self.classify(block, by_stop_words=False) for block in blocks]
        title_parents = {
            block.parent
            for block in blocks
            if block.tag == "h1" and block.role != FURNITURE
        }
        for index in prose_indices:
            if (
                labels[index] is Label.BAD
                and blocks[index].tag == "p"
                and blocks[index].parent in title_parents
            ):
                labels[index] = Label.SHORT
        article_indices = _find_article_blocks(blocks, labels, regions)
        blocks = [
            block._replace(in_article=index in article_indices)
            for index, block in enumerate(blocks)
        ]
        return blocks, _select_good_blocks(
            blocks, list(map(_adjust_label_for_markup, blocks, labels))
        )

    def classify(self, block: Block, by_stop_words: bool = True) -> Label:
        """Classify a block by its own text, ignoring context."""
        if block.link_density > self.max_link_density or _is_copyright_line(block):
            return Label.BAD
        if len(block.text) < self.short_length:
            return Label.SHORT
        words = block.text.lower().split(" ")
        density = (
            sum(map(self.stop_words.__contains__, words)) / len(words)
            if by_stop_words
            else 1
        )
        if density >= self.high_stop_words and len(block.text) >= self.long_length:
            return Label.GOOD
        return Label.NEAR_GOOD if density >= self.low_stop_words else Label.BAD

    def _is_prose(self, block: Block) -> bool:
        is_plain_text = (
            block.link_density <= self.max_link_density
            and not _is_copyright_line(block)
        )
        return is_plain_text and len(block.text) >= self.short_length

    def _texts(self, pages: pa.Array) -> pa.StructArray:
        texts = pa.array(map(self.main_text, arrays.to_strings(pages)), pa.string())
        return pa.StructArray.from_arrays([texts], ["text"])


def inherit_labels(blocks: Sequence[Block], labels: Sequence[Label]) -> list[Label]:
    """Run the second pass, resolving every label to good or bad.

    An undecided block is good if both neighbors are good, or if it is related to a good neighbor.
    Boilerplate and bad blocks inside the article are skipped when finding neighbors. A subheading that
    introduces skipped content is dropped with it, so removing a link list also removes its heading.
    """
    final_labels = list(labels)
    is_skipped = [
        label is Label.BAD and (b.in_article or b.role == FURNITURE)
        for b, label in zip(blocks, labels)
    ]
    active_indices = [index for index, skip in enumerate(is_skipped) if not skip]
    for is_decided, run in groupby(
        range(len(active_indices)), lambda pos: labels[active_indices[pos]] in _DECIDED
    ):
        if not is_decided:
            run = list(run)
            neighbors = [
                active_indices[pos]
                for pos in (run[0] - 1, run[-1] + 1)
                if 0 <= pos < len(active_indices)
            ]
            good_neighbors = [j for j in neighbors if labels[j] is Label.GOOD]
            for index in (active_indices[pos] for pos in run):
                is_related = any(
                    _are_related_blocks(blocks[index], blocks[j], precedes=index < j)
                    for j in good_neighbors
                )
                final_labels[index] = (
                    Label.GOOD if is_related or len(good_neighbors) == 2 else Label.BAD
                )

    next_label = Label.BAD
    for index in reversed(range(len(blocks) - 1)):
        next_label = (
            next_label
            if blocks[index + 1].role == FURNITURE
            else final_labels[index + 1]
        )
        if (
            is_skipped[index + 1]
            and next_label is Label.BAD
            and blocks[index].tag in HEADING_TAGS - {"h1"}
        ):
            final_labels[index] = Label.BAD
    return final_labels


def _are_related_blocks(block: Block, other: Block, precedes: bool) -> bool:
    """Return whether both blocks are in the article or, if neither is, are siblings or a title and its text."""
    if block.in_article or other.in_article:
        return block.in_article and other.in_article
    return block.parent == other.parent or (precedes and block.tag == "h1")


def _is_copyright_line(block: Block) -> bool:
    return "©" in block.text[:70]


def _adjust_label_for_markup(block: Block, label: Label) -> Label:
    """Adjust a block's label based on its position in the markup."""
    is_byline = (
        block.role == HEADER and label is Label.SHORT and block.tag not in HEADING_TAGS
    )
    if block.role == FURNITURE or is_byline:
        return Label.BAD
    if block.in_article and label is Label.BAD:
        # The block may be code, a table or a citation. Only bare links outside paragraphs and headings
        # are treated as navigation.
        is_navigation = (
            block.link_density > 0.8
            and block.tag != "p"
            and block.tag not in HEADING_TAGS
        )
        return Label.BAD if is_navigation else Label.SHORT
    return Label.GOOD if block.in_article and label is Label.NEAR_GOOD else label


def _select_good_blocks(blocks: list[Block], labels: list[Label]) -> list[Label]:
    """Demote good blocks outside the article. If no good block remains, promote the longest candidate."""
    if any(block.in_article for block in blocks):
        demote_mask = [
            label is Label.GOOD and not block.in_article
            for block, label in zip(blocks, labels)
        ]
        labels = [
            Label.NEAR_GOOD if demote else label
            for demote, label in zip(demote_mask, labels)
        ]
        candidates = [
            index
            for index, block in enumerate(blocks)
            if block.in_article and labels[index] is not Label.BAD
        ]
    else:
        candidates = [
            index for index, label in enumerate(labels) if label is Label.NEAR_GOOD
        ]
    if candidates and Label.GOOD not in labels:
        labels[max(candidates, key=lambda index: len(blocks[index].text))] = Label.GOOD
    return labels


def _find_article_blocks(
    blocks: list[Block], labels: list[Label], regions: list[Region]
) -> set[int]:
    """Return the block indices of the main content element, or an empty set if no element qualifies.

    Text length excludes bad blocks. A declared article is accepted if it contains a title and at least one other
    block or, if none does, at least a quarter of the text. Otherwise, fall back to the smallest element, other than
    the whole page, that has a title and either two good blocks or at least half of the text from its start onward.
    """
    content_mask = [block.role != FURNITURE for block in blocks]

    def make_range_sum(values: Sequence[int]) -> Callable[[range], int]:
        prefix_sums = list(
            accumulate(
                (value * include for value, include in zip(values, content_mask)),
                initial=0,
            )
        )
        return lambda span: prefix_sums[span.stop] - prefix_sums[span.start]

    count_chars = make_range_sum(
        [
            len(block.text) * (label is not Label.BAD)
            for block, label in zip(blocks, labels)
        ]
    )
    count_titles = make_range_sum([block.tag == "h1" for block in blocks])
    count_blocks = make_range_sum(content_mask)
    for role in ARTICLE, STORY, MAIN:
        spans = [
            region.blocks
            for region in regions
            if region.role == role and count_blocks(region.blocks)
        ]
        if spans and role != ARTICLE:
            # A class may be repeated on every section or paragraph, so merge those elements into one span.
            spans = [
                range(
                    min(span.start for span in spans), max(span.stop for span in spans)
                )
            ]
        if titled_spans := [
            span for span in spans if count_titles(span) and count_blocks(span) > 1
        ]:
            return set().union(*titled_spans)
        if large_spans := [
            span
            for span in spans
            if 4 * count_chars(span) >= count_chars(range(len(blocks)))
        ]:
            return set(
                _find_title_and_lead(
                    blocks, labels, min(span.start for span in large_spans)
                )
            ).union(*large_spans)

    count_good = make_range_sum([label is Label.GOOD for label in labels])
    for _, span in regions:
        has_enough_text = count_good(span) > 1 or 2 * count_chars(span) >= count_chars(
            range(span.start, len(blocks))
        )
        if (
            count_titles(span)
            and has_enough_text
            and 1 < count_blocks(span) < count_blocks(range(len(blocks)))
        ):
            return set(span)
    return set()


def _find_title_and_lead(blocks: list[Block], labels: list[Label], start: int) -> range:
    """Return the block range from the nearest preceding title up to ``start``.

    The range is empty if there is no such title or a menu (two consecutive bad blocks) lies in between.
    """
    preceding_indices = [
        index for index in range(start) if blocks[index].role != FURNITURE
    ]
    title_index = max(
        (index for index in preceding_indices if blocks[index].tag == "h1"),
        default=start,
    )
    lead_labels = [labels[index] for index in preceding_indices if index > title_index]
    return range(
        start if (Label.BAD, Label.BAD) in pairwise(lead_labels) else title_index, start
    )
