"""Extract the main text of web pages with a two-pass, rule-based block classifier.

Based on Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011). The first pass is
context-free: it classifies each block by length, stop word density and link density. The second is context-sensitive:
it resolves uncertain blocks from their nearest good or bad neighbours. Both passes process every page in full. The
first pass also uses markup: boilerplate such as navigation and comments is always bad, and the bar for a good label is
lower inside the marked-up article and higher outside it.
"""

from collections import Counter
from dataclasses import dataclass
from enum import Enum, auto
from itertools import groupby, takewhile

from pyspark.sql import DataFrame

from reeltally.llm.batches import apply_text_udf
from reeltally.llm.html_blocks import Block, parse_blocks, is_heading

# The most common function words in English, German, French, Spanish and Russian.
STOP_WORDS = frozenset("""
    a about all an and are as at be been but by can for from had has have he her his i if in is it its more not of on
    one or she so that the their there they this to was we were what when which who will with would you
    aber als am an auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich im in ist
    mit nach nicht noch oder sich sie sind um und von war wie wir wird zu zum zur
    à au aux avec ce cette dans de des du elle en est et il ils je la le les mais ne nous on ou par pas plus pour que
    qui sa se ses son sont sur un une vous
    a al como con de del el en es esta este ha la las le lo los más no o para pero por que se si su sus un una y
    а в во да для до его же за и из к как на не но о он она они от по с так то у что это я
""".split())

# Inside an article, these tags count as content even without stop words: code, figures, lists or other languages.
_TEXT_TAGS = frozenset(
    "blockquote caption dd dt figcaption h2 h3 h4 h5 h6 li p pre td th".split()
)


class Label(Enum):
    GOOD = auto()
    BAD = auto()
    # Likely prose, but its length or stop word density is too low to be certain.
    NEARLY_GOOD = auto()
    # Too short to classify without context.
    SHORT = auto()
    # Long but not prose: either a keyword list, or a table or code that belongs to the surrounding text.
    NOT_PROSE = auto()
    # Prose outside the marked-up article; kept only when surrounded by good blocks.
    STRAY = auto()


LabelledBlock = tuple[Block, Label]


@dataclass(frozen=True)
class BlockRules:
    """Block classification rules. Lengths and link density are measured in characters, stop word density in words."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    max_link_density: float = 0.3
    max_link_density_in_article: float = 0.7
    stop_words: frozenset[str] = STOP_WORDS
    # Minimum length of good text under one element to override markup that places the article elsewhere.
    unmarked_length: int = 400

    def main_text(self, html: str) -> str:
        blocks = parse_blocks(html.removeprefix("\N{BYTE ORDER MARK}"))
        content_blocks = _classify_by_context(
            _drop_embedded_boilerplate(_ensure_good_block(self.first_pass(blocks)))
        )
        return "\n".join(block.text for block in content_blocks)

    def first_pass(self, blocks: list[Block]) -> list[LabelledBlock]:
        """Label each block based on its own text and on whether the markup places it in the article."""
        labelled = [(block, self.label_alone(block)) for block in blocks]
        article_elements = {
            block.element for block, _ in _select_article_blocks(labelled)
        }
        good_length_by_parent = Counter()
        for block, label in labelled:
            if label is Label.GOOD and block.element not in article_elements:
                good_length_by_parent[block.element.parent] += len(block.text)

        def adjust_label(block: Block, label: Label) -> Label:
            if block.element in article_elements:
                return _promote_label(block, label)
            if (
                not article_elements
                or good_length_by_parent[block.element.parent] >= self.unmarked_length
            ):
                return label
            return (
                Label.STRAY if label in (Label.GOOD, Label.NEARLY_GOOD) else Label.BAD
            )

        return [(block, adjust_label(block, label)) for block, label in labelled]

    def label_alone(self, block: Block) -> Label:
        element = block.element
        if element.article and element.tag == "h1":
            return Label.GOOD
        link_density_limit = (
            self.max_link_density_in_article
            if element.article
            else self.max_link_density
        )
        if element.furniture or block.link_density > link_density_limit:
            return Label.BAD
        if (
            not element.article
            and len(block.text) < self.long_length
            and "©" in block.text
        ):
            return Label.BAD
        if len(block.text) < self.short_length:
            return Label.SHORT
        words = block.text.lower().split()
        stop_density = sum(map(self.stop_words.__contains__, words)) / len(words)
        if (
            stop_density >= self.high_stop_density
            and len(block.text) >= self.long_length
        ):
            return Label.GOOD
        return (
            Label.NEARLY_GOOD
            if stop_density >= self.low_stop_density
            else Label.NOT_PROSE
        )


def with_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add a ``text`` column with the main text of each row's full ``html``, one line per block in document order.

    Character references are decoded and whitespace is collapsed. A null, empty or boilerplate-only page yields an
    empty string. Rows are processed independently, so the result does not depend on ids or the row count.
    An existing ``text`` column is replaced and all other columns are preserved.
    """
    text = apply_text_udf(
        lambda html: rules.main_text(html.decode(errors="replace")), "string", "html"
    )
    return pages.withColumn("text", text)


def _select_article_blocks(labelled: list[LabelledBlock]) -> list[LabelledBlock]:
    """Return the non-bad blocks of articles with a headline, falling back to any article, then to the main element."""
    candidates = [(block, label) for block, label in labelled if label is not Label.BAD]
    in_articles = [
        (block, label) for block, label in candidates if block.element.article
    ]
    with_headline = [
        (block, label)
        for block, label in in_articles
        if block.element.article.holds_headline
    ]
    if in_articles and not with_headline:
        # Only the article body is marked up, so use the last preceding h1 as its headline.
        preceding = takewhile(lambda pair: not pair[0].element.article, candidates)
        return [
            (block, label) for block, label in preceding if block.element.tag == "h1"
        ][-1:] + in_articles
    return with_headline or [
        (block, label) for block, label in candidates if block.element.in_main
    ]


def _promote_label(block: Block, label: Label) -> Label:
    """Promote the label of a block in the marked-up article one level above its context-free classification."""
    if block.element.tag == "h1" or label in (Label.GOOD, Label.NEARLY_GOOD):
        return Label.GOOD
    return (
        Label.NEARLY_GOOD
        if label is Label.SHORT or block.element.tag in _TEXT_TAGS
        else label
    )


def _ensure_good_block(labelled: list[LabelledBlock]) -> list[LabelledBlock]:
    """Promote the highest-ranked uncertain block to good if the page has no good block besides its headline."""

    def is_candidate(pair: LabelledBlock) -> bool:
        return (
            pair[0].element.tag != "h1"
            if pair[1] is Label.GOOD
            else pair[1] not in (Label.BAD, Label.STRAY)
        )

    def rank_key(pair: LabelledBlock) -> tuple:
        return pair[1] is Label.GOOD, pair[1] is Label.NEARLY_GOOD, len(pair[0].text)

    best_block, _ = max(
        filter(is_candidate, labelled), key=rank_key, default=(None, None)
    )
    return [
        (block, Label.GOOD if block is best_block else label)
        for block, label in labelled
    ]


def _drop_embedded_boilerplate(labelled: list[LabelledBlock]) -> list[LabelledBlock]:
    """Drop boilerplate among good paragraphs, such as ads, so it does not end the text or count as a neighbour."""
    containers = {
        block.element.parent for block, label in labelled if label is Label.GOOD
    }
    containers = {
        element
        for element in containers
        if element and element.tag not in ("", "html", "body")
    }
    return [
        (block, label)
        for block, label in labelled
        if label is Label.GOOD
        or not (block.element.furniture and block.element.host in containers)
    ]


def _classify_by_context(labelled: list[LabelledBlock]) -> list[Block]:
    """Return the good blocks after resolving each run of uncertain blocks from its good or bad neighbours."""
    padded = [(None, Label.BAD), *labelled, (None, Label.BAD)]
    runs = [
        list(run)
        for _, run in groupby(padded, lambda pair: pair[1] in (Label.GOOD, Label.BAD))
    ]
    content_blocks = []
    for index, run in enumerate(runs):
        if index % 2:
            content_blocks += _resolve_uncertain_run(
                runs[index - 1][-1], run, runs[index + 1][0]
            )
        else:
            content_blocks += (
                block for block, label in run if block and label is Label.GOOD
            )
    return content_blocks


def _resolve_uncertain_run(
    before: LabelledBlock, run: list[LabelledBlock], after: LabelledBlock
) -> list[Block]:
    if before[1] is after[1]:
        return [block for block, _ in run] if before[1] is Label.GOOD else []
    # With one good and one bad neighbour, keep blocks from the good side up to the last one clearly related to it.
    precedes_good = after[1] is Label.GOOD
    good_block, nearest_first = (
        (after[0], run[::-1]) if precedes_good else (before[0], run)
    )
    keep_count = 0
    for distance, (block, label) in enumerate(
        takewhile(lambda pair: pair[1] is not Label.STRAY, nearest_first), 1
    ):
        is_sibling = (
            block.element.parent is good_block.element.parent
            and block.element.tag == good_block.element.tag
        )
        if (
            label is Label.NEARLY_GOOD
            or is_sibling
            or precedes_good
            and is_heading(block)
        ):
            keep_count = distance
    return [
        block
        for block, _ in (
            run[len(run) - keep_count :] if precedes_good else run[:keep_count]
        )
    ]
