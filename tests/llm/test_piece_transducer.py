"""Encoding and decoding against the SentencePiece library."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from marquee.llm import piece_transducer

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="needs the tokenizer files")


def _texts():
    rng = random.Random(4)
    odd = ["", " ", "  a", "a  b ", "\n", "a\r\n\tb", "\0x", "▁a", "<s> x</s>", "<0x41>", "日本語x", "é", "a" * 3000,
           " " * 77, "word " * 50_000]
    return odd + ["".join(rng.choices("  \n\tabcdeéß日the", k=rng.randrange(1, 60))) for _ in range(1500)]


def test_matches_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    texts = _texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate([*texts, None])], "doc_id int, text string, token_ids int")
    model = piece_transducer.compile_model(spark, MODEL)
    got = (docs.select("doc_id", piece_transducer.encode(F.col("text"), model).alias("ids"))
           .withColumn("back", piece_transducer.decode(F.col("ids"), model)).orderBy("doc_id").collect())
    for text, row in zip(texts, got, strict=False):
        assert row.ids == library.encode(text), text[:80]
        assert row.back == text.replace("▁", " ")
    assert got[-1].ids == [] and got[-1].back == ""
    both = docs.select("doc_id", piece_transducer.encode_and_restore(F.col("text"), model).alias("e")).orderBy("doc_id").collect()
    assert [r.e.token_ids for r in both] == [r.ids for r in got]
    assert [r.e.restored for r in both] == [r.back == (t or "") for r, t in zip(got, [*texts, None], strict=True)]


def test_unigram_models_take_the_best_scoring_path():
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    proto.trainer_spec.model_type = 1
    for piece, score, kind in [("<unk>", 0, 2), ("▁", -3, 1), ("▁ab", -4, 1), ("a", -2, 1), ("b", -2, 1), ("c", -5, 1),
                               ("bc", -2.5, 1), ("▁a", -2.2, 1)]:
        proto.pieces.add(piece=piece, score=score, type=kind)
    made = piece_transducer.PieceTransducer(proto.SerializeToString())
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    for text in ["abc", "ab ab", "cab", "bcbc a"]:
        assert np.frombuffer(made.encode(text), dtype=np.int32).tolist() == library.encode(text)


def test_batches_are_encoded_a_few_texts_at_a_time():
    for n in (0, 1, piece_transducer.TEXTS_AT_ONCE, 3 * piece_transducer.TEXTS_AT_ONCE + 1):
        slices = list(piece_transducer._slices(pa.array([str(i) for i in range(n)], pa.string())))
        assert [t for few in slices for t in few.to_pylist()] == [str(i) for i in range(n)]
        assert slices and max(map(len, slices)) <= piece_transducer.TEXTS_AT_ONCE
