"""Extracts the main text of web pages with a conditional random field (CRF) over leaf blocks.

A block's features are its tag, its ancestors' tags, its page region, whether it is in the densest
text container, and statistics of its own text. The linear chain lets a short line be classified as
main text when its neighbours are. The model is fitted on a bounded sample of labelled pages, and
extraction is a single scan with no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.llm import crf, frames
from tonewatch.llm.html_blocks import (
    BLOCK_TAGS,
    NO_LANDMARK,
    Block,
    ElementContext,
    extract_leaf_blocks,
)

# Training chains are split at this length so that a very long page does not slow down every step.
_CHAIN_BLOCKS = 32
_LENGTH_BINS = 8
_LINK_DENSITY_BINS = 4
_SENTENCE_ENDS = tuple('.!?"”»。')
_SECTIONING_TAGS = frozenset(
    ("article", "aside", "footer", "header", "main", "nav", "section")
)
_CONTAINER_TAGS = _SECTIONING_TAGS | {"body", "center", "div", "td"}

# Prior weight of every feature. Training starts from these and is regularized towards them, which
# helps the model generalize to layouts that are missing from the sample.
_PRIOR_WEIGHTS = {
    "bias": 0.0,
    "part:furniture": -10.0,
    "part:outside": -8.0,
    "part:inside": 10.0,
    "part:unmarked": 0.0,
    "densest:False": -3.0,
    "densest:True": 2.0,
    "sentence:False": 0.0,
    "sentence:True": 0.5,
    "copyright:False": 0.0,
    "copyright:True": -2.0,
    **{
        f"length:{length_bin}": 0.75 * (length_bin - 3)
        for length_bin in range(_LENGTH_BINS)
    },
    **{
        f"links:{density_bin}": -1.0 * density_bin
        for density_bin in range(_LINK_DENSITY_BINS)
    },
    **{
        f"{relation}:{tag}": 0.0
        for relation in ("tag", "ancestor")
        for tag in sorted(BLOCK_TAGS)
    },
}
_FEATURE_INDEX = {name: index for index, name in enumerate(_PRIOR_WEIGHTS)}


def _classify_regions(blocks: list[Block]) -> list[str]:
    """Classify each block's region relative to the strongest landmark on the page."""
    contexts = [block.place for block in blocks]
    best_landmark = max(
        (context.landmark for context in contexts if not context.is_furniture),
        default=NO_LANDMARK,
    )

    def classify(context: ElementContext) -> str:
        if context.is_furniture:
            return "furniture"
        if best_landmark == NO_LANDMARK:
            return "unmarked"
        return "inside" if context.landmark == best_landmark else "outside"

    return list(map(classify, contexts))


def _in_densest_container(blocks: list[Block]) -> list[bool]:
    """Flag the blocks in the container with the most non-link text, down-weighting nested text."""
    scores = defaultdict(float)
    for text, link_density, context in blocks:
        containers = context.holders[context.block_tag not in _CONTAINER_TAGS :]
        for container, weight in zip(containers, (1.0, 0.5), strict=False):
            scores[container] += (
                weight * len(text) * (1 - link_density) * (not context.is_furniture)
            )
    densest = max(scores, key=scores.get, default=None)
    return [densest in block.place.holders for block in blocks]


def _features(block: Block, part: str, in_densest: bool) -> list[int]:
    n_words = block.text.count(" ") + 1
    names = [
        "bias",
        f"part:{part}",
        f"densest:{in_densest}",
        f"sentence:{block.text.endswith(_SENTENCE_ENDS)}",
        f"copyright:{'©' in block.text}",
        f"length:{min(n_words.bit_length(), _LENGTH_BINS - 1)}",
        f"links:{round(block.link_share * (_LINK_DENSITY_BINS - 1))}",
        f"tag:{block.place.block_tag}",
        *(f"ancestor:{tag}" for tag in sorted(block.place.ancestors)),
    ]
    return [_FEATURE_INDEX[name] for name in names]


def _build_feature_chain(blocks: list[Block]) -> crf.Chain:
    return list(
        map(_features, blocks, _classify_regions(blocks), _in_densest_container(blocks))
    )


def _strip_markup(block: Block) -> Block:
    """Remove a block's semantic markup, as if the page were built from plain ``div`` elements."""

    def normalize_tag(tag: str) -> str:
        return "div" if tag in _SECTIONING_TAGS else tag

    tag = normalize_tag(block.place.block_tag)
    ancestors = frozenset(map(normalize_tag, block.place.ancestors))
    return block._replace(
        place=ElementContext(tag, ancestors, holders=block.place.holders)
    )


def _label_blocks(blocks: list[Block], main_text: str | None) -> list[int]:
    """Label main-text blocks 1 and others 0; return [] without ``main_text`` or a landmark."""
    if main_text is not None:
        main_paragraphs = {
            " ".join(paragraph.split()) for paragraph in main_text.split("\n\n")
        }
        return [int(block.text in main_paragraphs) for block in blocks]
    regions = _classify_regions(blocks)
    return (
        [int(region == "inside") for region in regions] if "inside" in regions else []
    )


def _build_examples(pages: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield labelled chains with and without semantic markup, so other features are trained too."""
    for page in (row for batch in pages for row in batch.to_pylist()):
        blocks = extract_leaf_blocks(page["html"])
        if labels := _label_blocks(blocks, page["main_text"]):
            chunks = [
                slice(start, start + _CHAIN_BLOCKS)
                for start in range(0, len(labels), _CHAIN_BLOCKS)
            ]
            chains = _build_feature_chain(blocks), _build_feature_chain(
                list(map(_strip_markup, blocks))
            )
            yield pa.RecordBatch.from_pylist(
                [
                    {"chain": chain[chunk], "labels": labels[chunk]}
                    for chain in chains
                    for chunk in chunks
                ]
            )


def fit(
    pages: DataFrame,
    *,
    main_text_column: str | None = None,
    id_column: str = "page_id",
    max_pages: int = 1_000,
    max_chains: int = 10_000,
    prior_strength: float = 1.0,
) -> crf.ChainModel:
    """Fit the CRF on at most ``max_chains`` chains of up to 32 blocks from ``max_pages`` pages.

    ``main_text_column`` holds a page's ground-truth text, with blocks separated by blank lines. If
    it is missing, labels are inferred from ``html``: non-boilerplate blocks in the article or main
    element are the main text, and pages without such an element are skipped.
    With no labelled pages the model keeps its prior weights; a ``prior_strength`` of 0 fits on the
    labels alone. Pages are not deduplicated, and other columns are ignored.
    """
    main_text = (
        F.col(main_text_column) if main_text_column else F.lit(None).cast("string")
    )
    input_df = pages.select(
        F.col(id_column).alias("id"),
        frames.sanitize_text("html").alias("html"),
        main_text.alias("main_text"),
    )
    sample = frames.bounded_sample(input_df, "id", max_pages)
    examples = sample.mapInArrow(
        _build_examples, "chain array<array<bigint>>, labels array<bigint>"
    )
    training_data = (
        examples.orderBy(F.xxhash64("chain", "labels")).limit(max_chains).toArrow()
    )
    prior = [prior_strength * weight for weight in _PRIOR_WEIGHTS.values()]
    return crf.fit(
        training_data["chain"].to_pylist(), training_data["labels"].to_pylist(), prior
    )


def main_text(model: crf.ChainModel, html: Column | str = "html") -> Column:
    """Return all blocks of the page that the model classifies as main text, joined by blank lines.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    A page that is null, empty or has no main text yields an empty string.
    """

    def extract(page: str) -> str:
        blocks = extract_leaf_blocks(page)
        labels = model.decode(_build_feature_chain(blocks))
        return "\n\n".join(
            block.text for block, is_main in zip(blocks, labels, strict=True) if is_main
        )

    @F.arrow_udf("string")
    def extract_main_text(pages: pa.Array) -> pa.Array:
        return pa.array([extract(page.as_py()) for page in pages], pa.string())

    return extract_main_text(frames.sanitize_text(html))
