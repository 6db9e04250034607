"""Token counts of flat files against direct encoding, with documents across many byte ranges."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from affinity.llm import tokencounts
from affinity.session import new_work_dir
from tests.llm.samples import ODD_TEXTS, odd_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def definition():
    with open(PATH, encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("range_bytes", [14, 1000, 8 << 20])
def test_counts_match_direct_encoding(spark, monkeypatch, range_bytes):
    monkeypatch.setattr(tokencounts, "RANGE_BYTES", range_bytes)
    texts = [(k, text) for k, text in ODD_TEXTS if range_bytes > 14 or len(text or "") < 2000] + [(None, "a"), (1, "!"), (1, "!")]
    reference = Tokenizer.from_file(PATH)
    reference.encode_special_tokens = True
    want = [(k, len(reference.encode(text or "", add_special_tokens=False).ids)) for k, text in texts]
    got = tokencounts.counted_documents(odd_documents(spark, texts).repartition(3), definition(), new_work_dir(spark, "flat"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_a_file_that_is_cut_off_is_refused(spark, tmp_path):
    np.array([5, 9, 5, 7], "<u2").tofile(tmp_path / "cut.ids")
    files = spark.createDataFrame([("cut.ids",)], "file string")
    with pytest.raises(Exception, match="doesn't close"):
        tokencounts.count_tokens(files, str(tmp_path), 9, "<u2").collect()


def test_no_documents(spark):
    assert tokencounts.counted_documents(odd_documents(spark, []), definition(), new_work_dir(spark, "flat")).count() == 0
