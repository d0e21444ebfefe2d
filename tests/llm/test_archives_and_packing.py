"""Round trips: archived pages are read back, packed documents are put together again."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

import numpy as np
import zstandard
from tokenizers import Tokenizer

from meterbook.llm import packing, warc

PAGES = "page_id long, url string, html string, digest string"


def test_archives_give_back_every_page(spark, tmp_dir):
    long = "<p>" + "text é " * 50
    pages = [(3, "http://a/x y\r\nz", long, ""), (1, None, long, ""), (2, "http://a/2", long + "!", ""), (4, "u", None, ""), (5, "u", "", ""), (6, "u", "short", ""), (7, "u", "short", "")]
    pages += [(k, "http://b/", f"<html>{k}\r\n\r\n{'page ' * (k % 90)}", "") for k in range(10, 400)]
    path = warc.write_archives(warc.classify_captures(spark.createDataFrame(pages, PAGES)), os.path.join(tmp_dir, "a"), archive_bytes=40_000)
    found = {int(r.record_id): r for r in warc.read_archives(spark, path).collect()}
    assert set(found) == {p[0] for p in pages}
    for name, _, html, _ in pages:
        data, r = (html or "").encode(), found[name]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert r.record_type == ("revisit" if name == 3 else "response")
        assert r.payload is None if name == 3 else bytes(r.payload) == data
        assert r.refers_to == ("1" if name == 3 else None)


def test_records_can_be_read_alone_with_the_dictionary_in_front():
    records = [f"record {k} with words that most records have".encode() * 5 for k in range(500)]
    archive = warc.build_archive(records, dictionary_bytes=2048)
    size = int.from_bytes(archive[4:8], "little")
    assert int.from_bytes(archive[:4], "little") == warc.DICTIONARY_FRAME and size <= 2048
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(archive[8 : 8 + size]))
    assert reader.decompressobj().decompress(archive[8 + size :]) == records[0]


def test_no_pages_give_no_archive(spark, tmp_dir):
    path = warc.write_archives(warc.classify_captures(spark.createDataFrame([], PAGES)), os.path.join(tmp_dir, "a"))
    assert warc.read_archives(spark, path).count() == 0


def test_packed_pieces_rebuild_every_document(spark):
    odd = [None, "", " ", "a  b\n\n c", "don't I'LL", "naïve 東京 🎈 ​ x", "<|endoftext|>", "12345 1,000.5", "word " * 5000, "\r\n\t x y"]
    texts = odd + [f"Document {k} " + "says so, " * (k * 7 % 400) for k in range(200)]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, start int").repartition(3)
    pieces = packing.pack_documents(docs).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    of, windows = defaultdict(list), defaultdict(list)
    for p in pieces:
        tokens = np.frombuffer(p.tokens, "<u4")
        of[p.doc_id].append((p.start, tokens, p.doc_tokens))
        windows[p.sequence_id].append((p.offset, len(tokens)))
    for k, text in enumerate(texts):
        parts = sorted(of[k], key=lambda x: x[0])
        whole = np.concatenate([t for _, t, _ in parts]).tolist()
        assert whole == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [s for s, _, _ in parts] == np.cumsum([0, *(len(t) for _, t, _ in parts)])[:-1].tolist()
        assert {n for _, _, n in parts} == {len(whole)}
    for parts in windows.values():
        end = 0
        for offset, n in sorted(parts):
            assert offset == end
            end += n
        assert end <= 1024
    assert sum(sum(n for _, n in w) < 1024 for w in windows.values()) <= 3  # one for each task


def test_the_level_with_the_smallest_sum_of_squares_is_chosen():
    packer = packing.LevelPacker(10)
    for counts in ([0, 3, 0, 1, 0, 0, 2, 0, 0, 1, 0], [0, 1, 1, 1, 1, 1, 1, 1, 1, 1, 0], [0] * 11):
        packer.counts[:] = counts
        for n in range(1, 10):
            def cost(level):
                after = list(counts)
                after[level] -= level > 0
                after[level + n] += level + n < 10
                return sum(c * c for c in after), -level
            assert packer.level_for(n) == min((x for x in range(11 - n) if x == 0 or counts[x]), key=cost)
