"""Token files read back against direct encoding."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from affinity.llm import tokenfiles
from affinity.session import new_work_dir
from tests.llm.samples import ODD_TEXTS, by_id, odd_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def definition():
    with open(PATH, encoding="utf-8") as file:
        return file.read()


def test_files_hold_every_document_in_order(spark):
    path = new_work_dir(spark, "tokens")
    tokenfiles.write_token_files(odd_documents(spark).repartition(5), definition(), path)
    reference = Tokenizer.from_file(PATH)
    reference.encode_special_tokens = True
    listed = by_id(tokenfiles.document_starts(spark, path, "n_tokens", tokenfiles.ids_crc32("ids").alias("ids_crc32")))
    start = 0
    for doc_id, text in sorted(ODD_TEXTS):
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 0]
        assert listed[doc_id].start == start, doc_id
        assert (listed[doc_id].n_tokens, listed[doc_id].ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_reads_a_range_of_documents(spark):
    path = new_work_dir(spark, "tokens")
    tokenfiles.write_token_files(odd_documents(spark), definition(), path)
    some = tokenfiles.read_token_files(spark, path, 3, 5).select("doc_id", "n_tokens")
    assert sorted(r.doc_id for r in some.collect()) == [3, 4, 5]
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(doc_id,3)" in plan and "ids" not in plan.partition("ReadSchema")[2].partition("\n")[0]


def test_null_and_repeated_ids_and_no_documents(spark):
    path = new_work_dir(spark, "tokens")
    tokenfiles.write_token_files(odd_documents(spark, [(None, "a"), (1, "b"), (1, "b")]), definition(), path)
    assert tokenfiles.read_token_files(spark, path).count() == 3
    lengths = [row.n_tokens for row in tokenfiles.read_token_files(spark, path).select("n_tokens").collect()]
    starts = [(row.doc_id, row.start) for row in tokenfiles.document_starts(spark, path).collect()]
    assert sorted(starts, key=lambda row: row[1]) == [(None, 0), (1, lengths[0]), (1, lengths[0] + lengths[1])]
    path = new_work_dir(spark, "tokens")
    tokenfiles.write_token_files(odd_documents(spark, []), definition(), path)
    assert tokenfiles.document_starts(spark, path).count() == 0
