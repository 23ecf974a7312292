"""Compare the named queries with reference implementations on random combinations of edge-case fragments.

All texts and credentials here are synthetic test data.
"""

import hashlib
import random
import re
import struct
import zlib
from itertools import accumulate, groupby

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from herdline.llm import queries
from herdline.llm.tokenizing import read_tokenizer
from tests.support import assert_same_rows

FRAGMENTS = [
    *[" "] * 25,
    *"\n\t\r\v\f\0\x1c\x1f\x7f\x85\xa0\xad́ͅ  ​‍ 　﻿\U0010ffff",
    *".,'\"=:/_-+19²½Ⅷ€😀ªµßſİıΣσKéÉÿǅﬁ語ا",
    *"the The herd HERD don't 's 're 'LL ΟΔΟΣ &amp; <|endoftext|> <|startoftext|> <|ENDOFTEXT|> </w>".split(),
    *"password= ToKeN: api_key apikey ſecret= AKIA AKIAEXAMPLE0 ABCDEFGH 0123456789 deadbeef".split(),
]
_RANDOM = random.Random(7)
TEXTS = [
    None,
    "",
    *(
        "".join(_RANDOM.choices(FRAGMENTS, k=_RANDOM.choice([1, 3, 20, 150])))
        for _ in range(1500)
    ),
]
TEXTS += ["a" * 20_000, " " * 20_000, "token=" * 3000, "the herd " * 5000]
ITEMS = [None, "", "...", "the herd", *(text[40:200] for text in TEXTS[2:80])]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("odd-texts")
    labels = {"lang": [("en", "de", None)[i % 3] for i in range(len(TEXTS))]}
    pq.write_table(
        pa.table({"doc_id": range(len(TEXTS)), "text": TEXTS, **labels}),
        path / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": range(len(ITEMS)), "text": ITEMS}),
        path / "benchmark.parquet",
    )
    return str(path)


def expected(reference_fn):
    return [(doc_id, *reference_fn(text or "")) for doc_id, text in enumerate(TEXTS)]


def digest(values):
    return hashlib.sha256(",".join(values).encode()).hexdigest()


def make_encoder(name):
    tokenizer = Tokenizer.from_str(read_tokenizer(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_contamination(spark, folder):
    def find_words(text):
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    ngram_index = {}
    for item_id, words in enumerate(map(find_words, ITEMS)):
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index.setdefault(words[start : start + 13], set()).add(str(item_id))

    def compute_expected(text):
        words = find_words(text)
        hits = set()
        item_ids = set()
        for start in range(len(words)):
            for stop in range(start + 1, min(start + 13, len(words)) + 1):
                if words[start:stop] in ngram_index:
                    hits.update(range(start, stop))
                    item_ids |= ngram_index[words[start:stop]]
        return (
            len(words),
            len(hits),
            len(item_ids),
            digest(sorted(item_ids)),
            bool(hits) and 20 * len(hits) >= len(words),
        )

    assert_same_rows(
        queries.benchmark_contamination(spark, folder).drop("spans"),
        expected(compute_expected),
    )


def test_credentials(spark, folder):
    assignment_pattern = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 12),
        ("access", "(AKIA[A-Z0-9]+)", 18),
        ("hex", "([0-9a-f]+)", 16),
    ]

    def compute_expected(text):
        spans_by_rule = [
            [
                (name, *match.span())
                for match in re.finditer(pattern, text, re.ASCII)
                if len(match[1]) >= min_length
            ]
            for name, pattern, min_length in rules
        ]
        spans = sorted(sum(spans_by_rule, []), key=lambda span: span[1])
        return *map(len, spans_by_rule), digest(
            ":".join(map(str, span)) for span in spans
        )

    assert_same_rows(
        queries.leaked_credentials(spark, folder).drop("spans"),
        expected(compute_expected),
    )


def test_token_counts(spark, folder):
    encode = make_encoder(queries.COUNTING_TOKENIZER)
    actual_df = queries.token_budgets(spark, folder).select(
        "doc_id", "n_bytes", "n_tokens"
    )
    assert_same_rows(
        actual_df, expected(lambda text: (len(text.encode()), len(encode(text))))
    )


def test_packing(spark, folder):
    encode = make_encoder(queries.PACKING_TOKENIZER)
    chunks = sorted(queries.packed_sequences(spark, folder).collect())
    chunks_by_doc = {
        doc_id: list(doc_chunks)
        for doc_id, doc_chunks in groupby(chunks, lambda chunk: chunk.doc_id)
    }
    for doc_id, text in enumerate(TEXTS):
        ids, doc_chunks = [*encode(text or ""), queries.END_OF_DOCUMENT], chunks_by_doc[
            doc_id
        ]
        assert [0, *accumulate(chunk.length for chunk in doc_chunks)] == [
            *(chunk.start for chunk in doc_chunks),
            len(ids),
        ], text
        for chunk in doc_chunks:
            assert chunk.ids_crc32 == zlib.crc32(
                struct.pack(f"<{chunk.length}I", *ids[chunk.start :][: chunk.length])
            )


def test_language_is_undetermined_only_for_texts_without_letters(spark, folder):
    actual_df = queries.document_languages(spark, folder).selectExpr(
        "doc_id", "lang_pred = 'und'", "score between 0 and 1"
    )
    assert_same_rows(
        actual_df, expected(lambda text: (not any(map(str.isalpha, text)), True))
    )
