"""Token ids, token files and packing, against the tokenizer libraries."""

import os

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from factline.llm.byte_bpe import RANKS, SPLIT_PATTERN, PrefixTable, Vocabulary, decode, encode
from factline.llm.packing import VOCABULARY as PACKING_VOCABULARY
from factline.llm.packing import packed_documents, packing_plan
from factline.llm.token_files import VOCABULARY, pack_values, token_round_trip, unpack_values


def test_byte_bpe_agrees_with_the_library_and_decodes(odd_documents, tokenizers_folder):
    path = os.path.join(tokenizers_folder, RANKS)
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=Vocabulary.from_file(path).ranks, special_tokens={})
    rows = odd_documents.where("doc_id != 5").select("text", encode(F.col("text"), path).alias("ids")).select("*", decode(F.col("ids"), path).alias("back"))
    for row in rows.collect():
        assert row.ids == library.encode_ordinary(row.text or "") and bytes(row.back).decode() == (row.text or "")


def test_prefix_table_after_appends_and_edits(tokenizers_folder):
    vocabulary = Vocabulary.from_file(os.path.join(tokenizers_folder, RANKS))
    table = PrefixTable(vocabulary, b"the other mother " * 20)
    table.append(b"and more")
    assert table.ids() == vocabulary.merged(table.data)
    assert table.replace(100, 103, b"xyzth") < 100  # only near the edit
    assert table.ids() == vocabulary.merged(table.data) and table.ids(50) == vocabulary.merged(table.data[:50])


def test_values_of_every_length():
    values = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1], np.uint32)
    assert (unpack_values(*pack_values(values), len(values)) == values).all()


def test_token_files_keep_order_and_ids(odd_documents, tokenizers_folder):
    path = os.path.join(tokenizers_folder, VOCABULARY)
    tokenizer, before = Tokenizer.from_file(path), 0
    texts = dict(odd_documents.select("doc_id", "text").collect())
    for row in sorted(token_round_trip(odd_documents, path).collect(), key=lambda r: r.doc_id):
        assert row.ids == tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [1] and row.start == before
        before += len(row.ids)
    assert token_round_trip(odd_documents.where("false"), path).count() == 0


def test_packing_plan_uses_up_the_histogram():
    histogram = np.array([0, 9, 0, 40, 3, 8, 0, 17, 2])
    used = np.zeros(9, int)
    for pattern, repeats in packing_plan(histogram):
        assert sum(pattern) <= 8 and repeats > 0
        np.add.at(used, list(pattern), repeats)
    assert (used == histogram).all()


def test_packed_documents_are_whole_and_gapless(odd_documents, tokenizers_folder):
    path = os.path.join(tokenizers_folder, PACKING_VOCABULARY)
    rows = packed_documents(odd_documents, path).collect()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in odd_documents.select("doc_id", "text").collect():
        ids = [i for r in sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start) for i in r.ids]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += len(r.ids)
        assert end <= 2048
    assert packed_documents(odd_documents.where("false"), path).count() == 0
