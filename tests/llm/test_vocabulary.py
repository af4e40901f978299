"""Test the fast encoder against the reference tokenizer loaded from the same file."""

from itertools import chain

from tokenizers import Tokenizer

from leadwise.llm.vocabulary import LONG_RUN_CHARS, Vocabulary, default_tokenizer_path

# The Unicode planes in public use, excluding surrogates.
CODE_POINTS = (range(0xD800), range(0xE000, 0x34000), range(0xE0000, 0xE0200))


def test_encoding_matches_reference_tokenizer_for_every_character(spark):
    snippets = [f"{c}'s 1{c}  {c}\n\n{c}!" for c in map(chr, chain(*CODE_POINTS))]
    texts = [
        "".join(snippets[start : start + 64]) for start in range(0, len(snippets), 64)
    ]
    assert max(map(len, texts)) < LONG_RUN_CHARS
    expected = Tokenizer.from_file(default_tokenizer_path()).encode_batch(
        texts, add_special_tokens=False
    )
    vocabulary = Vocabulary(spark)
    for text, encoding in zip(texts, expected, strict=True):
        assert vocabulary.encode(text).tolist() == encoding.ids
