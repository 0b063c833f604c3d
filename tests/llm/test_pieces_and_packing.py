import os
import random

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from marketlake.llm.packing import best_fit, pack_documents
from marketlake.llm.pieces import OwnRule, Vocabulary, decode_ids, encode_texts

SCHEMA = "doc_id long, text string, ids string"
TEXTS = [None, "", " ", "  two  spaces ", "the cat\nsat on the mat.\n\n Then", "naïve café ① 🙂 日本語", "a" * 5000, "ab" * 900 + " x",
         "\ttab\r\n", "x y", "internationalization of the unbelievable"]


@pytest.fixture(scope="module")
def model_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_round_trip(spark, model_path):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], SCHEMA)
    encoded = encode_texts(docs, model_path)
    assert all(r.exact and r.n_ids == len(r.ids) for r in encoded.collect())
    assert {r.doc_id: r.text for r in decode_ids(encoded, model_path).collect()} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert encode_texts(docs.limit(0), model_path).count() == 0


def test_equals_the_library_on_a_unigram_model(model_path):
    """The same pieces and scores, declared a unigram model, which the library searches by Viterbi too."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(model_path, "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.UNIGRAM
    for piece in model.pieces:
        piece.score = max(piece.score, -40000.0)
    ours, library = Vocabulary(model.SerializeToString()), sentencepiece.SentencePieceProcessor(
        model_proto=model.SerializeToString())
    rng = random.Random(1)
    syllables = "the ing tion er an st ou ñ é ción  ich \n x 7 ,".split(" ")
    made_up = ["".join(rng.choice(syllables) + rng.choice(["", " "]) for _ in range(40)) for _ in range(300)]
    for text in [t for t in TEXTS if t and len(t) < 300] + made_up:
        assert np.frombuffer(ours.encode(text), np.int32).tolist() == library.encode(text), text


def test_own_rule_equals_the_library_on_whole_texts(model_path):
    with open(model_path, "rb") as file:
        ours = OwnRule(file.read())
    for text in [t for t in TEXTS if t] + ["line\nnext line ", "\n", "  \n  x\n"]:
        assert np.frombuffer(ours.encode(text), np.int32).tolist() == ours.library.encode(text), text


def test_best_fit_equals_a_plain_search():
    rng = random.Random(3)
    lengths = [rng.randint(1, 50) for _ in range(400)]
    room, rows = [], []
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fits = [r for r in range(len(room)) if room[r] >= lengths[item]]
        row = min(fits, key=lambda r: room[r], default=None)
        if row is None:
            row = len(room)
            room.append(50)
            rows.append([])
        room[row] -= lengths[item]
        rows[row].append(item)
    got = best_fit(lengths, 50)
    assert sorted(i for r in got for i in r) == list(range(400))
    assert sorted(sum(lengths[i] for i in r) for r in got) == sorted(50 - r for r in room)


def test_packed_rows_give_every_document_back(spark, model_path):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS * 3)], SCHEMA)
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    want = {i: [*library.encode(t or ""), 2] for i, t in enumerate(TEXTS * 3)}
    parts = {}
    for r in pack_documents(docs, model_path, length=64).collect():
        ids, positions = np.frombuffer(r.ids, np.int32), np.frombuffer(r.positions, np.int32)
        assert len(ids) == len(positions) == 64 and r.cu_seqlens[0] == 0
        for doc, offset, a, b in zip(r.doc_ids, r.offsets, r.cu_seqlens[:-1], r.cu_seqlens[1:], strict=True):
            parts.setdefault(doc, {})[offset] = ids[a:b].tolist()
            assert positions[a:b].tolist() == list(range(b - a))
    assert {d: sum((p[k] for k in sorted(p)), []) for d, p in parts.items()} == want
