"""Encoding many words at once gives what encoding whole texts, or word by word, gives."""

from __future__ import annotations

import os
import random

import pyarrow as pa

from rivulet.llm.pieces import SPACE, PieceModel
from rivulet.llm.token_files import WordEncoder


def test_word_encoder_equals_the_tokenizer_on_whole_texts():
    """Made-up texts with white space of all kinds, special tokens and characters of several bytes."""
    encoder = WordEncoder.of(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    parts = ["a", "bc", " ", " ", " ", "  ", "\n", "\t", "é", "\x85", "\x1c", "'s", "12", "!", "世界", "<|endoftext|>"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 20))) for _ in range(5_000)] + ["", " ", "a ", "\n a"]
    for i in range(0, len(texts), 1_000):
        some = texts[i:i + 1_000]
        want = [e.ids for e in encoder.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
        assert encoder.encode(pa.array(some)).to_pylist() == want
    assert encoder.encode(pa.array([None, "a"], pa.string())).to_pylist()[0] == []
    assert encoder.encode(pa.array([], pa.string())).to_pylist() == []


def test_words_searched_together_equal_words_searched_alone():
    model = PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = random.Random(2)
    words = list({SPACE + "".join(rng.choices("aehilnorst'é世🎉\n\t\0" + SPACE, k=rng.randint(0, 80 if i % 40 == 0 else 12)))
                  for i in range(3_000)})
    model.learn(words)
    assert all(model.best(word) == model.viterbi(word) for word in words)
    model.learn([])


def every_segmentation(model: PieceModel, word: str) -> list[tuple[float, tuple[int, ...]]]:
    if not word:
        return [(0.0, ())]
    return [(score + rest, ids + more) for j, score, ids in model._from(word, 0) for rest, more in every_segmentation(model, word[j:])]


def test_n_best_equals_all_segmentations_ranked():
    model = PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for word in ("aaaaaaaa", "interest", "the", "x", "é世é", "a  b", "ations"):
        ranked = sorted((s for s, _ in every_segmentation(model, SPACE + word)), reverse=True)
        found = model.n_best(SPACE + word, 5)
        assert [round(s, 6) for s, _ in found] == [round(s, 6) for s in ranked[:5]]
        assert len({ids for _, ids in found}) == len(found)


def test_long_words_and_marks_in_texts_come_back():
    model = PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = pa.array(["x" * 100_000, "ab" * 5_000 + " end", f"a{SPACE}b", f"{SPACE} {SPACE}{SPACE}  x ", None, "", " ", "plain words"])
    found = model.encode(texts, 4)
    assert model.decode(found.column("ids")).to_pylist() == [t or "" for t in texts.to_pylist()]
    for best, others in zip(found.column("score").to_pylist(), found.column("alternatives").to_pylist()):
        assert all(other["changes"] and other["score"] <= best + 1e-6 for other in others)
