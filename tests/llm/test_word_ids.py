"""Remembered words must give the ids that the tokenizers library gives for whole texts."""

import os

import numpy as np
from tokenizers import Tokenizer

from sparkmine.llm.attention_lm import Subwords
from sparkmine.llm.packing import WordIds

# Made up for the test: contractions, signs, digits, accents, odd white space and names of special tokens.
TEXTS = [
    "",
    "A plain line, then another.\n\nDon't, it's 'sun ,'s 12ab34 </w> x</w>y",
    "\x85  \x01c\t\x1cd É é b b  x ÉCOLE",
    "a<|endoftext|>b <|EndOfText|> ABC <| |> <|startoftext|>",
    "long" * 3_000,
]


def test_packing_ids_equal_whole_text_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words, library = WordIds(path), Tokenizer.from_file(path)
    for text in TEXTS * 2:  # the second time from memory
        assert np.frombuffer(words.encode(text.encode()), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_subwords_equal_each_words_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    subwords, library = Subwords(path), Tokenizer.from_file(path)
    library.encode_special_tokens = True
    for text in TEXTS * 2:
        words = [library.encode(w.decode(), add_special_tokens=False).ids for w in text.encode().lower().split()]
        ids, sizes = subwords(text.encode())
        assert ids.tolist() == [i for w in words for i in w]
        assert sizes.tolist() == [len(w) for w in words]
