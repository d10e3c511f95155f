"""The quick pattern for ASCII texts splits them just as the general one does."""

import random

import regex

from rivergrid.llm.byte_bpe import ASCII_PATTERN, PATTERN


def test_ascii_texts_split_alike():
    general, draw = regex.compile(PATTERN), random.Random(5)
    # Made-up texts over all ASCII characters, control characters and contractions included.
    parts = [*map(chr, range(128)), "'s", "'ll", " it", "  ", "\n\n", "42"]
    for _ in range(2000):
        text = "".join(draw.choices(parts, k=draw.randrange(60)))
        assert ASCII_PATTERN.findall(text) == general.findall(text)
