"""Main-text extraction from web pages by sequence labelling of blocks (based on Leonhardt, Anand and Khosla, 2020).

Each block is encoded as a feature vector of its tag path, hashed words and position in the DOM tree. A bidirectional
LSTM labels each block in the context of the whole page, so a short line inside the article is kept while a long
comment below it is dropped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched, chain, compress
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from iqloom.llm import bilstm
from iqloom.llm.batches import parent_indices
from iqloom.llm.frames import sample_texts, text_udf, with_struct_fields
from iqloom.llm.html_blocks import PATH_STEPS, Block, parse_blocks
from iqloom.llm.html_labels import (
    BOILERPLATE_MASK,
    HEADER_MASK,
    BOILERPLATE_WORD_PATTERN,
    SyntheticPageGenerator,
    self_labelled,
)
from iqloom.llm.words import hash_strings, split_words

WORD_BUCKETS = 64

# A block's structural features are SHARES values in [0, 1], followed by COUNTS count values.
SHARES, COUNTS = 9, 6

HEADING_TAGS = ("h1", "h2", "h3")


@dataclass(frozen=True)
class LabellerTrainingConfig:
    """Settings for training on up to `max_pages` pages, sampled by ID, plus `composed_pages` synthetic pages.

    Sampled pages exceeding `max_page_bytes` or `max_page_blocks` are excluded from training only, not from extraction.
    """

    max_pages: int = 300
    max_page_bytes: int = 300_000
    max_page_blocks: int = 300
    composed_pages: int = 4000
    hidden: int = 16
    steps: int = 800
    seed: int = 42


def fit_block_labeller(
    pages_df: DataFrame, config: LabellerTrainingConfig = LabellerTrainingConfig()
) -> bilstm.Weights:
    """Train the labeller on a sample of pages (`page_id`, `html`). With empty input, only synthetic pages are used."""
    sample_df = sample_texts(pages_df, "page_id", "html", config.max_pages)
    pages = sorted(
        row.text
        for row in sample_df.filter(
            octet_length("text") <= config.max_page_bytes
        ).collect()
    )
    return fit_on_pages(pages, config)


def fit_on_pages(
    pages: list[str], config: LabellerTrainingConfig = LabellerTrainingConfig()
) -> bilstm.Weights:
    """Train the labeller on an in-memory list of HTML pages."""
    parsed_pages = [
        blocks
        for blocks in map(parse_blocks, pages)
        if len(blocks) <= config.max_page_blocks
    ]
    prose = [
        block.text for blocks in parsed_pages for block in blocks if not block.linked
    ]
    generator = SyntheticPageGenerator(prose, config.seed)
    synthetic_pages = (generator.page() for _ in range(config.composed_pages))
    examples = []
    for batch in batched(
        chain(filter(None, map(self_labelled, parsed_pages)), synthetic_pages), 100
    ):
        sequences, labels = zip(*batch)
        features = np.split(
            extract_block_features(sequences), np.cumsum(list(map(len, sequences)))
        )
        # Weight by length: misclassifying a long paragraph affects more text than misclassifying a menu entry.
        sample_weights = (
            np.sqrt([len(block.text) + 20 for block in blocks]) for blocks in sequences
        )
        examples += map(
            bilstm.TrainingExample, features, map(np.array, labels), sample_weights
        )
    return bilstm.fit(
        examples, config.hidden, config.steps, np.random.default_rng(config.seed)
    )


def extract_main_text(pages_df: DataFrame, labeller: bilstm.Weights) -> DataFrame:
    """Add `text` (the main-content blocks of the full `html`, joined by spaces), `n_blocks` and `n_main_blocks`.

    Pages that are null, empty or have no visible text produce an empty string. Malformed markup is parsed on a
    best-effort basis. Blocks with a probability of at least 0.5 are kept. Rows are processed independently, including
    duplicates. Existing columns with the three output names are overwritten and all others are preserved. Empty
    input produces empty output.
    """

    @text_udf("struct<text: string, n_blocks: long, n_main_blocks: long>")
    def main_text(pages: pa.Array) -> list[tuple[str, int, int]]:
        parsed = [parse_blocks(page) for page in pages.to_pylist()]
        lengths = np.array(list(map(len, parsed)))
        is_main = np.split(
            bilstm.predict(labeller, extract_block_features(parsed), lengths) >= 0.5,
            np.cumsum(lengths),
        )
        main_texts = (
            [block.text for block in compress(blocks, labels)]
            for blocks, labels in zip(parsed, is_main)
        )
        return [
            (" ".join(texts), len(blocks), len(texts))
            for blocks, texts in zip(parsed, main_texts)
        ]

    return with_struct_fields(pages_df, main_text("html"))


def extract_block_features(pages: list[list[Block]]) -> np.ndarray:
    """Build the feature matrix, with one row per block.

    Features are multi-hot path, element and page masks, hashed word frequencies, word count and structural features.
    """
    paths = np.array(
        [masks for blocks in pages for masks in _paths(blocks)], "<u8"
    ).reshape(-1, 3, 1)
    path_bits = np.unpackbits(
        paths.view(np.uint8), axis=2, count=len(PATH_STEPS), bitorder="little"
    )
    words = split_words(
        pc.ascii_lower(
            pa.array([block.text for blocks in pages for block in blocks], pa.string())
        )
    )
    buckets = (hash_strings(words.vocabulary) % WORD_BUCKETS).astype(np.int64)[
        words.codes
    ]
    counts = np.bincount(
        parent_indices(words.bounds) * WORD_BUCKETS + buckets,
        minlength=len(paths) * WORD_BUCKETS,
    )
    num_words = np.diff(words.bounds)[:, None]
    structural = np.array(
        [row for blocks in pages for row in _structural_features(blocks)]
    ).reshape(-1, SHARES + COUNTS)
    feature_groups = (
        path_bits.reshape(-1, 3 * len(PATH_STEPS)),
        np.divide(counts.reshape(-1, WORD_BUCKETS), num_words + 2, dtype=np.float32),
        np.log1p(num_words) / 3,
        structural[:, :SHARES],
        np.log1p(structural[:, SHARES:]) / 2,
    )
    return np.concatenate(feature_groups, axis=1, dtype=np.float32)


def _paths(blocks: list[Block]) -> list[tuple[int, int, int]]:
    """Return the path, element and page-wide bitmasks for each block.

    A form or "sidebar" wrapper around the whole page says little about any one block, so it is encoded separately.
    """
    page_mask = reduce(
        and_, (block.element.path for block in blocks), BOILERPLATE_MASK | HEADER_MASK
    )
    return [
        (block.element.path & ~page_mask, block.element.own, page_mask)
        for block in blocks
    ]


def _structural_features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """Compute the structural features of each block.

    These cover link density, wording, the share of the page's prose in enclosing elements, heading scope, block
    counts and tree distances to the adjacent blocks.
    """
    total_prose = sum(len(block.text) - block.linked for block in blocks) + 1
    depths = [0, *(block.element.depth for block in blocks), 0]
    lca_depths = [*(block.fork for block in blocks), 0]
    return [
        (
            link_chars / len(text),
            text[-1] in ".!?",
            _boilerplate_word_score(text),
            element.prose / total_prose,
            element.parent.prose / total_prose,
            element.parent.parent.prose / total_prose,
            *heading_flags,
            element.blocks - 1,
            element.parent.blocks,
            depths[i] - lca_depth,
            element.depth - lca_depth,
            element.depth - lca_depths[i + 1],
            depths[i + 2] - lca_depths[i + 1],
        )
        for i, ((text, link_chars, element, lca_depth), heading_flags) in enumerate(
            zip(blocks, _heading_scope_flags(blocks))
        )
    ]


def _boilerplate_word_score(text: str) -> float:
    """Score the first boilerplate keyword by position: 1 at the start of the text, decaying with offset, 0 if absent."""
    match = BOILERPLATE_WORD_PATTERN.search(text.lower())
    return 1 / (1 + match.start() / 100) if match else 0.0


def _heading_scope_flags(blocks: list[Block]) -> Iterator[list[bool]]:
    """For each block, yield whether an h1, h2 and h3 is in scope, i.e. has been seen and its parent is still open."""
    scope_depths: dict[str, int] = {}
    for _, _, element, lca_depth in blocks:
        scope_depths = {
            tag: depth for tag, depth in scope_depths.items() if depth <= lca_depth
        }
        if element.tag in HEADING_TAGS:
            scope_depths.setdefault(element.tag, element.parent.depth)
        yield [tag in scope_depths for tag in HEADING_TAGS]
