"""Extract the main text of web pages with a recurrent block labeller.

Each block is encoded as a feature vector of its tag path and hashed words. A bidirectional LSTM
then labels each block using the whole page as context (Leonhardt, Anand and Khosla, "Boilerplate
Removal using a Neural Sequence Labeling Model", 2020). Training needs no hand-labelled pages.
"""

import random

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairstream.arguments import require_int
from fairstream.llm import lstm
from fairstream.llm.adam import Parameters
from fairstream.llm.html_blocks import (
    CONTENT,
    TAG_BIT,
    Block,
    block_vectors,
    read_blocks,
)
from fairstream.llm.html_layouts import MAIN_TEXT_MARKER, generate_labelled_layout
from fairstream.llm.rows import apply_batch_udf, utf8
from fairstream.llm.sampling import bounded_sample

# Larger pages are excluded from the training sample. The limit does not apply to extraction.
MAX_SAMPLE_PAGE_BYTES = 256 << 10


def fit_block_labeller(
    pages: DataFrame,
    sample_pages: int = 200,
    layouts: int = 2000,
    steps: int = 700,
    seed: int = 0,
) -> Parameters:
    """Train the labeller on a random sample of at most ``sample_pages`` rows of ``html``.

    The training set combines sampled blocks, weakly labelled where their markup is unambiguous,
    with ``layouts`` synthetic pages generated from the sample's words. If the input is empty, only
    the synthetic pages are used.
    """
    require_int("sample_pages", sample_pages, minimum=0)
    require_int("layouts", layouts)
    html_df = pages.select(utf8("html").alias("html"))
    eligible_df = html_df.where(F.length("html") <= MAX_SAMPLE_PAGE_BYTES)
    sample = sorted(
        bytes(row.html)
        for row in bounded_sample(eligible_df, sample_pages, seed).collect()
    )
    parsed_pages = [read_blocks(page.decode(errors="replace")) for page in sample]

    sample_text = " ".join(block.text for blocks in parsed_pages for block in blocks)
    words = sample_text.replace(MAIN_TEXT_MARKER, "").split()
    words += map(str, range(max(1000, len(words) // 4)))
    rng = random.Random(seed)
    examples = [
        (blocks, list(map(_infer_weak_label, blocks))) for blocks in parsed_pages
    ]
    examples += (generate_labelled_layout(words, rng) for _ in range(layouts))
    sequences = [block_vectors(blocks) for blocks, _ in examples]
    labels = [np.array(page_labels, dtype=np.int8) for _, page_labels in examples]
    return lstm.train(sequences, labels, require_int("steps", steps), seed)


def extract_main_text(pages: DataFrame, labeller: Parameters) -> DataFrame:
    """Add a ``text`` column with the ``html`` blocks classified as main text, one per line.

    Character references are decoded, and whitespace and ``<br>`` within a block collapse to one
    space. Scripts, styles and hidden elements are always excluded, as are blocks with a predicted
    probability of exactly 0.5. Pages are never truncated and malformed markup is tolerated. A null
    page or one without main text yields an empty string. Rows are processed independently, so null
    ids, duplicate rows and empty DataFrames pass through.
    """

    def extract_batch(batch: list[bytes]) -> list[str]:
        return extract_main_text_batch(
            [page.decode(errors="replace") for page in batch], labeller
        )

    return pages.withColumn(
        "text", apply_batch_udf(extract_batch, "string", utf8("html"))
    )


def extract_main_text_batch(pages: list[str], labeller: Parameters) -> list[str]:
    """Return the main text of each page in a batch."""
    parsed_pages = list(map(read_blocks, pages))
    logits = lstm.predict(labeller, list(map(block_vectors, parsed_pages)))
    return [
        "\n".join(
            block.text for block, is_main in zip(blocks, page_logits > 0) if is_main
        )
        for blocks, page_logits in zip(parsed_pages, logits)
    ]


def _infer_weak_label(block: Block) -> int:
    """Infer a weak label from a block's markup.

    Return 0 if its innermost role is a boilerplate role, 1 if it is mostly non-link text inside an
    ``<article>`` with only the content role, and ``lstm.UNLABELLED`` otherwise.
    """
    path = block.path
    if path.inner_role not in (0, CONTENT):
        return 0
    in_article = path.roles == CONTENT and path.tags & TAG_BIT["article"]
    return 1 if in_article and block.link_share < 0.5 else lstm.UNLABELLED
