import os
import random
from collections import defaultdict
from functools import partial

import numpy as np
import pytest

from tidemark.llm.packing import byte_bpe_encoder, difference, pack_documents


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.json", f"{folder}/byte_bpe_50k.tiktoken"


def test_ids_equal_the_tokenizers(files):
    from tokenizers import Tokenizer

    whole, encode = Tokenizer.from_file(files[0]), byte_bpe_encoder(*files)
    rng = random.Random(1)
    parts = [" ", "  ", "\n", "\t", "\x0b", "\x1c", " ", " ", "it's", "'", "é", "don't", "12", "a", "Word", "!!", "😀", "<|endoftext|>", ".\n"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        assert np.frombuffer(encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_a_text_of_new_words_is_encoded_in_one_call(files, monkeypatch):
    import tiktoken

    calls, encode_ordinary = [], tiktoken.Encoding.encode_ordinary
    monkeypatch.setattr(tiktoken.Encoding, "encode_ordinary", lambda self, text: calls.append(text) or encode_ordinary(self, text))
    text = " ".join(f"word{i}" for i in range(500))
    byte_bpe_encoder(*files)(text)
    assert calls == [text]


def test_differencing_keeps_every_item():
    rng = random.Random(0)
    sizes = [rng.randint(1, 100) for _ in range(200)]
    dealt = difference(sizes, 20)
    assert sorted(i for _, items in dealt for i in items) == list(range(200))
    assert all(size == sum(sizes[i] for i in items) for size, items in dealt)
    assert max(s for s, _ in dealt) - min(s for s, _ in dealt) <= 5


def test_pieces_rebuild_every_document(spark, files):
    rng = random.Random(8)
    texts = [None, "", "a " * 9000] + [" ".join(rng.choice(["sun", "moon", "seas"]) for _ in range(rng.randint(0, 900))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = pack_documents(docs, partial(byte_bpe_encoder, *files), group_tokens=20_000).collect()
    encode, by_doc, by_sequence = byte_bpe_encoder(*files), defaultdict(list), defaultdict(list)
    for row in rows:
        assert len(row.ids) == 4 * row.length
        by_doc[row.doc_id].append(row)
        by_sequence[row.sequence_id].append(row)
    for i, text in enumerate(texts):
        pieces = sorted(by_doc[i], key=lambda r: r.start)
        assert b"".join(r.ids for r in pieces) == encode(text or "") + bytes(4)
        assert pieces[0].doc_tokens == sum(r.length for r in pieces)
    filled = 0
    for pieces in by_sequence.values():
        end = 0
        for row in sorted(pieces, key=lambda r: r.offset):
            assert row.offset == end
            end += row.length
        assert end <= 1024
        filled += end
    assert filled / (1024 * len(by_sequence)) > 0.95
    assert pack_documents(docs.limit(0), partial(byte_bpe_encoder, *files)).count() == 0
    nameless = spark.createDataFrame([(None, "x"), (None, "x")], "doc_id long, text string")
    assert pack_documents(nameless, partial(byte_bpe_encoder, *files)).count() == 2
