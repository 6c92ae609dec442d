import os
import tracemalloc
from array import array

import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from taskspan.llm import byte_bpe, token_files
from taskspan.llm.word_cache import WordCache
from taskspan.session import new_work_dir

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_merge_replay_equals_the_library_and_decodes_to_the_text(spark, odd_documents):
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})
    expected = sorted((r["doc_id"] or -1, list(library.encode_ordinary(r["text"] or "")), (r["text"] or "").encode()) for r in odd_documents.collect())
    got = byte_bpe.decode_ids(byte_bpe.encode_texts(odd_documents, RANKS), RANKS).collect()
    assert sorted((r["doc_id"] or -1, list(array("I", r["token_ids"])), bytes(r["decoded"])) for r in got) == expected
    assert all(r["n_tokens"] == len(r["token_ids"]) // 4 for r in got)


def test_a_merge_that_makes_an_earlier_pair_is_redone_in_order():
    ranks = {bytes((b,)): b for b in range(256)} | {b"bc": 258, b"abc": 256, b"cd": 259, b"ab": 257, b"abcd": 260, b"dab": 261}
    library = tiktoken.Encoding("own", pat_str=r".+", mergeable_ranks=ranks, special_tokens={})
    pieces = [b"abcdab", b"dabcab", b"abab", b"cdabcd", b"", b"bcbcab"]
    assert [list(array("I", ids)) for ids in byte_bpe.MergeReplay(ranks).encode(pieces)] == [library.encode_ordinary(p.decode()) for p in pieces]


def test_token_files_hold_every_document_in_order(spark, odd_documents):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    index = token_files.write_token_files(odd_documents, TOKENIZER, new_work_dir(spark, "test-ids"), end_id=2, sequence_length=16)
    rows = token_files.with_global_start(index).orderBy("start").collect()
    ids = [r["doc_id"] for r in rows]
    assert ids == sorted(ids, key=lambda x: -1 if x is None else x) and len(ids) == odd_documents.count()
    start, found = 0, []
    for r in rows:
        assert r["start"] == start
        start += r["n_tokens"]
        reader = pa.ipc.open_file(pa.memory_map(r["file"].removeprefix("file:")))
        stream = [i for at in range(reader.num_record_batches) for row in reader.get_batch(at).column("ids").to_pylist() for i in row]
        found.append((r["doc_id"] if r["doc_id"] is not None else -1, stream[r["position"]:r["position"] + r["n_tokens"]]))
    expected = [(r["doc_id"] if r["doc_id"] is not None else -1, tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [2])
                for r in odd_documents.collect()]
    assert sorted(found) == sorted(expected)


def test_documents_are_read_back_across_batches(spark, tmp_path):
    kind = token_files.id_type(50_000)
    uri = f"file://{tmp_path}/ids.arrow"
    file = token_files.SequenceFile(uri, kind, 4)
    stream = [i % 50_000 for i in range(4 * token_files.SEQUENCES_PER_BATCH * 2 + 7)]
    file.append(array("H", stream).tobytes())
    file.close()
    for start, count in ((0, 3), (1020, 10), (1000, 1050), (len(stream) - 2, 2)):
        assert token_files.read_ids(uri, start, count).tolist() == stream[start:start + count]


def test_empty_tables_give_empty_results(spark, no_documents):
    assert byte_bpe.decode_ids(byte_bpe.encode_texts(no_documents, RANKS), RANKS).count() == 0
    index = token_files.write_token_files(no_documents, TOKENIZER, new_work_dir(spark, "test-ids"), end_id=2)
    assert token_files.with_global_start(index).count() == 0


def test_a_word_is_encoded_once_whatever_follows_it():
    encoded = []

    def encode_words(words):
        encoded.extend(words)
        return [word.encode() for word in words]

    cache = WordCache(encode_words)
    texts = ["a cat. cat, cat!\ncat\n", "cat's  cat \n cat;", " ... é. \x00 cat", ""]
    assert cache.encode(texts) + cache.encode([" cat?"]) == [text.encode() for text in [*texts, " cat?"]]
    assert encoded.count(" cat") == 1 and not {" cat.", " cat,", " cat?"} & set(encoded)


def test_punctuation_and_line_feeds_are_cut_where_the_libraries_cut():
    texts = ["one.\nTwo,\n\nthree \nfour\t\n five...", "it's 'so', he'll.'s\n's 3.14%, x_y-z!\n", "\nend. \n", "Ünï. x,͸. ͸.\n a.\n\x1fb", "a\n.b .\n c."]
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})
    assert [list(array("I", ids)) for ids in byte_bpe.word_encoder(library._mergeable_ranks).encode(texts)] == [library.encode_ordinary(text) for text in texts]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    encoder, _ = token_files.word_encoder(tokenizer.to_str())
    assert [list(array("H", ids)) for ids in encoder.encode(texts)] == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_merges_need_little_memory_for_each_byte():
    replay = byte_bpe.MergeReplay({bytes((b,)): b for b in range(256)} | {b"ab": 256})
    pieces = [b"xyzxyzxyz%d" % number for number in range(100_000)]
    size = sum(map(len, pieces))
    tracemalloc.start()
    try:
        replay.encode(pieces)
        assert tracemalloc.get_traced_memory()[1] < 50 * size
    finally:
        tracemalloc.stop()
