"""Token windows: fixed length, whole text covered, NULL text encoded as empty."""

import os
import tempfile

from tokenizers import Tokenizer, models, normalizers, pre_tokenizers, processors

from shiftlens.operators.tokens import token_windows


def _tokenizer_file():
    vocab = {"[PAD]": 0, "[UNK]": 1, "[CLS]": 2, "[SEP]": 3, "good": 4, "work": 5, "needs": 6, "practice": 7}
    tok = Tokenizer(models.WordLevel(vocab=vocab, unk_token="[UNK]"))
    tok.normalizer, tok.pre_tokenizer = normalizers.Lowercase(), pre_tokenizers.Whitespace()
    tok.post_processor = processors.TemplateProcessing(single="[CLS] $A [SEP]",
                                                       special_tokens=[("[CLS]", 2), ("[SEP]", 3)])
    path = os.path.join(tempfile.mkdtemp(prefix="tok-"), "tokenizer.json")
    tok.save(path)
    return path


def test_windows_cover_whole_texts(spark):
    long_text = " ".join(["Good work"] * 9 + ["needs practice!"])
    df = spark.createDataFrame([("a", "Good work"), ("b", None), ("c", long_text)], "id string, txt string")
    rows = token_windows(df, "txt", ["id"], _tokenizer_file(), max_len=8).collect()
    by_id = {}
    for r in rows:
        assert len(r["input_ids"]) == 8 and len(r["attention_mask"]) == 8
        assert r["input_ids"][0] == 2
        by_id.setdefault(r["id"], []).append(r)
    assert [r["input_ids"] for r in by_id["a"]] == [[2, 4, 5, 3, 0, 0, 0, 0]]
    assert [r["input_ids"] for r in by_id["b"]] == [[2, 3, 0, 0, 0, 0, 0, 0]]
    windows = sorted(by_id["c"], key=lambda r: r["window"])
    assert all(r["n_windows"] == len(windows) for r in windows)
    body = [i for r in windows for i, m in zip(r["input_ids"], r["attention_mask"]) if m and i not in (2, 3)]
    assert body == [4, 5] * 9 + [6, 7, 1]
