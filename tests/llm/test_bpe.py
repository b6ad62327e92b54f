import hashlib
import os
import random

import numpy as np
from tokenizers import Tokenizer

from shelfwatch.llm.bpe import BytePairs, encode_texts, read_tokenizer, token_digests

TOKENIZER = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def made_up_texts():
    """Invented texts: prose, long runs without a split, white space, quotes, scripts and special tokens."""
    rng = random.Random(11)
    kinds = ["abcdefghij", "the and of ing er's 'll 've !'s", " \n\t 　", "0123456789", "-=!'\"", "éñß語🙂", "aab"]
    texts = ["", " ", "a" * 5000, "ab" * 3000, "'" * 900 + "s" * 900, " " * 3000 + "x", "🙂" * 700, "<|endoftext|>" * 60]
    for _ in range(150):
        parts = [rng.choice(rng.choice(kinds)) * rng.choice((1, 1, 1, 1, 30)) for _ in range(rng.randint(1, 900))]
        if rng.random() < 0.3:
            parts.insert(rng.randrange(len(parts) + 1), "<|endoftext|>")
        texts.append("".join(parts))
    words = "street don't we'll international isn reusable misinformation".split()
    texts += [rng.choice(("", " ", "'")).join(rng.choice(words) for _ in range(500)) for _ in range(60)]
    return texts


def test_joined_parts_equal_the_whole_text():
    texts = made_up_texts()
    wanted = [x.ids for x in TOKENIZER.encode_batch(texts, add_special_tokens=False)]
    for part_bytes, threads in ((16, 1), (100, 1), (700, 3), (1 << 20, 1)):
        pairs = BytePairs(read_tokenizer(), part_bytes, threads)
        for text, want in zip(texts, wanted):
            ids = pairs.encode(text)
            assert ids.tolist() == want, (part_bytes, text[:80])
            assert pairs.decode(ids) == text


def test_null_and_repeated_rows_and_no_rows(spark):
    frame = spark.createDataFrame([(1, None, 0), (1, None, 0), (None, "two words", 5)], "doc_id long, text string, ids int")
    rows = encode_texts(frame, read_tokenizer()).collect()
    assert sorted((r.doc_id or 0, len(r.ids), r.decoded) for r in rows) == [(0, 2, "two words"), (1, 0, ""), (1, 0, "")]
    assert encode_texts(frame.limit(0), read_tokenizer()).count() == 0


def test_digests_of_documents(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = token_digests(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = TOKENIZER.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
    assert np.unique([r.ids_sha256 for r in rows]).size > 1
