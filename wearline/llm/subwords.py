"""Hash the character n-grams of words."""

from collections.abc import Iterator, Sequence

import numpy as np

from wearline.llm.batches import ranges, mix_hashes


def hash_character_ngrams(
    words: Sequence[str], max_n: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, n-gram hashes) for each n from 1 to ``max_n``.

    Each word is padded with a space on both sides so that n-grams capture word boundaries.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    text = "".join([f" {word} " for word in words]) + " " * max_n
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    word_indices = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
    remaining_chars = -ranges(-lengths, lengths)

    hashes = np.zeros(len(word_indices), np.uint64)
    for n in range(1, max_n + 1):
        hashes = mix_hashes(hashes + code_points[n - 1 : n - 1 + len(word_indices)])
        in_bounds = remaining_chars >= n
        yield word_indices[in_bounds], hashes[in_bounds]
