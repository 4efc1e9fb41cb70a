"""Token ids, packing, pieces, token files and top-k against plain versions."""

import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reviewlake.llm import chat_format, packing, piece_segmentation, token_files, top_k
from reviewlake.llm import word_tokens as word_tokens_module
from reviewlake.llm.word_tokens import WordTokens, tokenizer_path, word_tokens

# Made up for the test: odd white space, marks, other scripts, long words.
TEXTS = [None, "", " \n", "It's  The\tEND.", "a\x01b \x01 \x1c c", "éÉ ñ 漢字かな ΣΑΣ é", "x" * 6000,
         "don't 12345 <|endoftext|> ok", "word " * 3000, " nb sp\u0085"]


@pytest.fixture(scope="module")
def frame(spark):
    rng = random.Random(4)
    more = [" ".join("".join(rng.choices("abcdefé,.", k=rng.randint(1, 8))) for _ in range(rng.randint(1, 900)))
            for _ in range(60)]
    return spark.createDataFrame(list(enumerate(TEXTS + more)), "doc_id long, text string").repartition(3)


def test_packed_sequences(frame):
    plain = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    pieces, sequences = {}, {}
    for r in packing.pack_documents(frame).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        pieces.setdefault(r.doc_id, []).append((r.start, ids, r.doc_tokens))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc_id, text in frame.collect():
        want = plain.encode(text or "", add_special_tokens=False).ids + [1]
        found = sorted(pieces.pop(doc_id))
        assert [i for _, ids, _ in found for i in ids] == want
        assert [start for start, _, _ in found] == [0, *np.cumsum([len(i) for _, i, _ in found])[:-1]]
        assert {n for _, _, n in found} == {len(want)}
    assert not pieces
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048 and end & (end - 1) == 0  # full, or a power of two


def test_packing_leaves_no_words_in_the_workers(frame):
    """Later tasks of other operators run in the same Python workers."""
    with open(tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()

    def kept(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"words": [len(word_tokens(definition)._ids)]})

    packing.pack_documents(frame).collect()
    assert {r.words for r in frame.mapInArrow(kept, "words long").collect()} == {0}


def test_segmentation_leaves_no_words_in_the_workers(frame):
    """Later tasks of other operators run in the same Python workers."""
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as f:
        model = f.read()

    def kept(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"words": [len(piece_segmentation.shared_vocabulary(model)._words)]})

    piece_segmentation.encode_pieces(frame).collect()
    assert {r.words for r in frame.mapInArrow(kept, "words long").collect()} == {0}


def test_words_apart_encode_like_the_text():
    with open(tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    words, plain = WordTokens(definition), Tokenizer.from_str(definition)
    for text in TEXTS[1:]:
        assert np.frombuffer(words.encode(text.encode()), "<u4").tolist() == plain.encode(
            text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("size", [1, 100, 1 << 20])
@pytest.mark.parametrize("suffix", [True, False])
def test_texts_encode_together_like_each_alone(monkeypatch, size, suffix):
    monkeypatch.setattr(word_tokens_module, "SEGMENT_BYTES", size)
    with open(tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    words, plain = WordTokens(definition), Tokenizer.from_str(definition)
    if not suffix:  # as for a vocabulary that doesn't tell which tokens end a word
        words._bare = None
    texts = ["left out", *TEXTS, "Straße. señor, e\u0301t\u0301. ÷ a÷b ÿ., ×. naïve\u0301 ,. don't. x", None]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in words.encode_all(pa.array(texts).slice(1))]
    assert got == [plain.encode(text or "", add_special_tokens=False).ids for text in texts[1:]]


def test_words_are_encoded_together_and_without_marks(monkeypatch):
    """A call for each text and a mark for each word take more time than the words."""
    with open(tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as f:
        words = WordTokens(f.read())
    encoded, results = words._encoded, []
    monkeypatch.setattr(words, "_encoded", lambda *args: results.append(encoded(*args)) or results[-1])
    texts = ["".join(letters) for letters in itertools.product("abcdefgé", repeat=4)]
    ids = sum(map(len, words.encode_all(pa.array(texts)))) // 4
    assert len(results) <= 2 and sum(map(len, results)) < ids + 10


def test_chunks_encode_like_the_whole_text(frame):
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as f:
        vocabulary = piece_segmentation.Vocabulary(f.read())
    parts = piece_segmentation.decode_pieces(piece_segmentation.encode_pieces(frame, chunk_chars=97)).collect()
    for doc_id, text in frame.collect():
        own = sorted((r.part, r.ids, r.text) for r in parts if r.doc_id == doc_id)
        spaced = "▁" * bool(text) + (text or "").replace(" ", "▁")
        whole = vocabulary.spell(spaced, vocabulary.forward(spaced, [0])[1], len(spaced))
        assert [i for _, ids, _ in own for i in ids] == whole == np.frombuffer(vocabulary.encode([text or ""])[0], np.int32).tolist()
        assert "".join(t for _, _, t in own) == (text or "")


@pytest.mark.parametrize("block", [1, 7, 1 << 20])
def test_token_files(spark, tmp_path, block):
    rows = [[5, 6, 7], [], None, [9] * 40, [513, 2 << 8], [3]]
    path = os.path.join(tmp_path, "tokens")
    token_files.write_token_files(spark.createDataFrame([(r,) for r in rows], "ids array<int>").coalesce(1), path)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    got = sorted((r.document, r.start, r.tokens) for r in
                 token_files.count_document_tokens(files, block_tokens=block).collect())
    lengths = [len(r or []) for r in rows]
    assert got == [(i, sum(lengths[:i]) + i, n) for i, n in enumerate(lengths)]


@pytest.mark.parametrize(("packed", "compression"), [(False, "none"), (True, "gzip")])
def test_every_document_has_one_count(spark, tmp_path, packed, compression):
    # Made up for the test; the first text is cut into chunks to encode it.
    texts = [(7, "some words, " * 6000), (3, "short"), (3, "short"), (None, "no id"), (5, None), (9, "")]
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as f:
        vocabulary = piece_segmentation.Vocabulary(f.read())
    path = os.path.join(tmp_path, "named")
    df = spark.createDataFrame(texts, "doc_id long, text string").repartition(2)
    pieces = piece_segmentation.encode_pieces(df, join_parts=True, packed=packed)
    token_files.write_token_files(pieces, path, id_column="doc_id", compression=compression)
    got = [(r.doc_id, r.tokens) for r in token_files.count_named_documents(spark, path).collect()]
    want = [(i, len(vocabulary.encode([text or ""])[0]) // 4) for i, text in texts]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_top_k_is_exact(spark, monkeypatch):
    monkeypatch.setattr(top_k, "SHARD_VECTORS", 50)
    monkeypatch.setattr(top_k, "BLOCK_QUERIES", 7)
    rng = random.Random(9)
    vectors = {i: [rng.randint(-9, 9) for _ in range(40)] for i in range(300)}
    vectors |= {i: vectors[0] for i in range(300, 330)}  # ties
    rows = [*vectors.items(), (0, vectors[0]), (900, None), (901, [1, None]), (None, [1])]
    df = spark.createDataFrame(rows, "id long, terms array<long>")
    got = sorted(map(tuple, top_k.top_k(df.where("id % 10 = 0"), df, 5).collect()))
    want = []
    for q in range(0, 330, 10):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert got == want


def test_preferences(spark):
    # Chat turns are made up.
    turns = "array<struct<role:string,text:string>>"
    ask, yes, no = ("user", "Ready?"), ("assistant", "Yes."), ("assistant", "No.")
    rows = [(1, [ask, yes], [ask, no]), (2, [ask], [ask]), (3, None, [ask]), (4, [ask, yes, ask], [ask, yes]),
            (5, [(None, None)], [(None, None), yes])]
    got = {r.id: r for r in chat_format.format_preferences(
        spark.createDataFrame(rows, f"id int, chosen {turns}, rejected {turns}")).collect()}
    assert [got[i].prompt_turns for i in range(1, 6)] == [1, 1, 0, 2, 1]
    assert got[1].prompt == "<|turn|>user\nReady?<|end|>\n"
    assert got[1].chosen_text == "<|turn|>assistant\nYes.<|end|>\n"
    assert [tuple(s) for s in got[1].rejected_segments] == [("<|turn|>assistant\n", False), ("No.<|end|>\n", True)]
    assert (got[2].chosen_text, got[2].rejected_text, got[4].rejected_text) == ("", "", "")


def test_no_segmentation_of_the_library_scores_higher(spark, roots):
    """The same file as a unigram model (kind 1 instead of 2, the last field of
    that value) searches for the best total too."""
    sentencepiece = pytest.importorskip("sentencepiece")
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as f:
        content = bytearray(f.read())
    vocabulary = piece_segmentation.Vocabulary(bytes(content))
    content[content.rfind(b"\x18\x02") + 1] = 1
    library = sentencepiece.SentencePieceProcessor(model_proto=bytes(content))
    texts = [r.text for r in spark.read.parquet(f"{roots['sf0.01']}/documents.parquet").select("text").collect()]
    lines = sorted({line for text in texts for line in (text or "").split("\n")})
    compared = 0
    for line, ids in zip(lines, map(library.encode, lines), strict=True):
        best = sum(map(library.get_score, ids))
        if best > -1e8:  # no unscored piece
            compared += 1
            own = np.frombuffer(vocabulary.encode([line])[0], np.int32).tolist()
            assert sum(map(library.get_score, own)) >= best and library.decode(own) == library.decode(ids), line
    assert compared > 1000
