"""Find token n-grams shared across documents using a suffix array."""

from collections.abc import Sequence

import numpy as np


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start indices of all suffixes of ``tokens`` in lexicographic order.

    Uses prefix doubling: each pass sorts tied suffixes by the rank after their common prefix.
    """
    n = len(tokens)
    suffixes = np.argsort(tokens)
    ranks = np.full(n + 1, -1)
    tied = np.arange(n)
    keys = tokens[suffixes]
    prefix_len = 1
    while len(tied):
        is_first = np.append(True, keys[1:] != keys[:-1])
        ranks[suffixes[tied]] = np.maximum.accumulate(np.where(is_first, tied, 0))
        tied = tied[~(is_first & np.append(is_first[1:], True))]
        starts = suffixes[tied]
        keys = ranks[starts] * (n + 1) + ranks[np.minimum(starts + prefix_len, n)]
        sort_order = np.argsort(keys)
        suffixes[tied], keys, prefix_len = (
            starts[sort_order],
            keys[sort_order],
            2 * prefix_len,
        )
    return suffixes


def ngram_document_frequencies(
    docs: Sequence[np.ndarray], ngram_size: int
) -> list[np.ndarray]:
    """Return the document frequency of the n-gram starting at each position of each document.

    Tokens must be non-negative. Positions too near the end for a full n-gram have frequency 1.
    """
    # Append a unique sentinel to each document so matches cannot cross document boundaries.
    tokens = np.concatenate(
        [np.append(doc, -1 - doc_id) for doc_id, doc in enumerate(docs)]
    )
    sizes = [len(doc) + 1 for doc in docs]
    suffixes = build_suffix_array(tokens)

    # Suffixes with a common prefix are adjacent in the suffix array.
    matches = np.arange(1, len(tokens))
    for i in range(ngram_size):
        matches = matches[
            tokens[suffixes[matches] + i] == tokens[suffixes[matches - 1] + i]
        ]
    is_new_ngram = np.ones(len(tokens), bool)
    is_new_ngram[matches] = False
    ngram_ids = np.cumsum(is_new_ngram)

    doc_ids = np.repeat(np.arange(len(docs)), sizes)[suffixes]
    ngram_doc_pairs = np.sort(ngram_ids * len(docs) + doc_ids)
    distinct_pairs = ngram_doc_pairs[
        np.append(True, ngram_doc_pairs[1:] != ngram_doc_pairs[:-1])
    ]
    doc_frequencies = np.empty(len(tokens), np.int64)
    doc_frequencies[suffixes] = np.bincount(distinct_pairs // len(docs))[ngram_ids]
    return [counts[:-1] for counts in np.split(doc_frequencies, np.cumsum(sizes)[:-1])]
