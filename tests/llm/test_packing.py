import os
import random
from collections import defaultdict

import numpy as np
import pytest

from timelines.llm.packing import OpenSequences, pack_documents


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_pieces_rebuild_every_document_without_gaps(spark, odd_documents, path):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(path.replace(".tiktoken", ".json"))
    # Made-up texts, some with the end mark written out.
    texts = ["one two, three.\nfour it's five 12 34", " leading", "trailing ", "tab \t x", "é   wide",
             "an end mark <|endoftext|> in the text<|endoftext|>", "<|endoftext|", "<|endoftext|><|endoftext|> \n x"]
    docs = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string").unionByName(
        odd_documents.selectExpr("cast(monotonically_increasing_id() % 1000 + 1000 * spark_partition_id() + 500 as long) as doc_id", "text"))
    docs = docs.persist()
    pieces = pack_documents(docs, path, capacity=64, open_sequences=4).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
        assert len(p.ids) == 4 * p.length
    for row in docs.collect():
        own = sorted(by_doc[row.doc_id], key=lambda p: p.piece)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == plain.encode(row.text or "", add_special_tokens=False).ids + [0]
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert all(p.length == 64 for p in own[1:])
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert pack_documents(docs.limit(0), path).count() == 0


def test_placing_equals_a_search_through_all_open_sequences():
    draw = random.Random(3)
    packer, rooms, sequences = OpenSequences(50, 5, 0), [], 0
    for _ in range(3000):
        length = draw.randint(1, 50)
        fitting = [r for r in rooms if r >= length]
        if fitting:
            room = min(fitting)
            rooms.remove(room)
        else:
            room, sequences = 50, sequences + 1
        assert packer.place(length)[1] == 50 - room
        if room > length:
            if len(rooms) == 5:
                rooms.remove(min(rooms))
            rooms.append(room - length)
    assert packer.next_id == sequences


def test_long_white_space_is_packed_as_the_tokenizer_reads_it(spark, path):
    from tokenizers import Tokenizer

    texts = ["a" + " " * 2_000_000 + "b", "\n" * 200_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lengths = pack_documents(docs, path).groupBy("doc_id").sum("length").collect()
    plain = Tokenizer.from_file(path.replace(".tiktoken", ".json"))
    assert dict(map(tuple, lengths)) == {i: len(plain.encode(t, add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}
