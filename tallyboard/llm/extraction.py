"""Main text extraction from web pages using a recurrent block labeller.

A page is a sequence of leaf blocks. A bidirectional LSTM reads their tag paths and hashed words and
labels each as article content or boilerplate, using the whole page as context (based on Leonhardt
et al., "Boilerplate Removal using a Neural Sequence Labeling Model", 2020).

No manual labelling is required. The model trains on sampled pages whose markup identifies the
article, and on synthetic pages that place the sampled text in random layouts.
"""

from dataclasses import dataclass
from html import escape
from itertools import compress, islice
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tallyboard.llm.blocks import (
    NUM_FEATURES,
    build_block_features,
    infer_labels_from_markup,
    extract_leaf_blocks,
)
from tallyboard.llm.layouts import generate_synthetic_page
from tallyboard.llm.lstm import BidirectionalLstm
from tallyboard.llm.ragged import lengths_to_offsets, concat_ranges
from tallyboard.llm.texts import map_texts, sanitize_text
from tallyboard.llm.training import Adam, sample_by_hash, text_sample

_HIDDEN_SIZE = 24
_BATCH_PAGES = 32
_LAYOUT_WORDS = 50_000
# Fallback text for synthetic pages when the sample contains no text.
_FILLER_WORDS = "Lorem ipsum dolor sit amet, consectetur adipiscing elit.".split() * 40


@dataclass(frozen=True)
class BlockLabeller:
    network: BidirectionalLstm

    def main_text(self, html: Column | str) -> Column:
        """Extract the article blocks in page order, one per line.

        Returns an empty string if the HTML is missing or has no article blocks. Every block is
        labelled, regardless of page length or malformed markup.
        """
        return map_texts(self._main_texts, "string", html)

    def _main_texts(self, pages: pa.Array) -> pa.Array:
        pages = [extract_leaf_blocks(html) for html in pages.to_pylist()]
        offsets = lengths_to_offsets([len(page) for page in pages])
        labels = np.split(
            self.network.logits(build_block_features(pages), offsets) > 0, offsets[1:-1]
        )
        articles = (
            compress(page, in_article) for page, in_article in zip(pages, labels)
        )
        return pa.array(
            ["\n".join(block.text for block in page) for page in articles], pa.string()
        )


def fit_block_labeller(
    pages: DataFrame,
    sample_rows: int = 300,
    sample_bytes: int = 4 << 20,
    max_page_blocks: int = 1000,
    layouts: int = 2000,
    epochs: int = 8,
) -> BlockLabeller:
    """Train a labeller on up to `sample_rows` untruncated `html` values, capped at `sample_bytes`.

    Words from the sample are also used to generate `layouts` synthetic pages. Pages with more than
    `max_page_blocks` blocks contribute only their words. Other columns are ignored.
    """
    candidates_df = sample_by_hash(
        pages.select(sanitize_text("html").alias("text")), sample_rows
    )
    sample_df = text_sample(candidates_df, sample_rows, sample_bytes)
    parsed_pages = [extract_leaf_blocks(row.text) for row in sample_df.collect()]
    short_pages = (page for page in parsed_pages if len(page) <= max_page_blocks)
    examples = [
        (page, labels)
        for page in short_pages
        if (labels := infer_labels_from_markup(page))
    ]
    words = (
        escape(word)
        for page in parsed_pages
        for block in page
        for word in block.text.split()
    )
    words, rng = list(islice(words, _LAYOUT_WORDS)) or _FILLER_WORDS, Random(0)
    examples += [generate_synthetic_page(words, rng) for _ in range(layouts)]
    return BlockLabeller(_train_network(examples, epochs))


def _train_network(
    examples: list[tuple[list, list[bool]]], epochs: int
) -> BidirectionalLstm:
    rng = np.random.default_rng(0)
    network = BidirectionalLstm(NUM_FEATURES, _HIDDEN_SIZE, rng)
    pages = [page for page, _ in examples]
    batch_starts = range(0, len(pages), _BATCH_PAGES)
    features = np.vstack(
        [build_block_features(pages[i : i + _BATCH_PAGES]) for i in batch_starts]
    )
    # Zero the weights of features absent from training so that unseen tags don't add random noise.
    network.weights[0][:-1][~features.any(axis=0)] = 0
    labels = np.array([label for _, page_labels in examples for label in page_labels])
    lengths = np.array([len(page) for page in pages])
    page_offsets = lengths_to_offsets(lengths)
    optimiser = Adam(network.weights)
    for epoch in range(epochs):
        # Bucket pages by length, since a batch takes as many timesteps as its longest page.
        order = np.argsort(lengths * rng.uniform(0.6, 1.4, len(pages)))
        for step, start in enumerate(rng.permutation(batch_starts)):
            batch = order[start : start + _BATCH_PAGES]
            rows = concat_ranges(page_offsets[batch], lengths[batch])
            grads = network.gradients(
                features[rows], lengths_to_offsets(lengths[batch]), labels[rows]
            )
            optimiser.descend(
                grads, 0.02 * (1 - (epoch + step / len(batch_starts)) / epochs)
            )
    return network
